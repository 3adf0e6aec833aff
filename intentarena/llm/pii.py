"""Finding and masking personal data.

Fixed formats (e-mail and IP addresses, card and phone numbers) are matched
directly. They also seed a bootstrap that learns where identifiers stand: these
matches, all identifier-like strings and the words before each form a graph of
patterns and instances. A pattern whose instances are mostly known is trusted, its other
instances become known, and the patterns are scored again, until nothing new
is found. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentarena.llm.tables import stored

# Each format starts where the last match ended or at the border of its run of
# characters. That changes no match and keeps long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
# Shorter runs of digits are no cards, and hold none.
CARD = r"[0-9](?:[ -]?[0-9]){15,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# 8 characters or more with a digit.
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
KINDS = ("email", "ip", "card", "phone")

# Strings that are keys by their shape alone, as further seeds.
KEY_SHAPE = r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]{32,}$"
BEFORE = 40
TRUSTED = 0.8
LEAST_SEEDS = 3

SPAN = "struct<start:int,end:int,value:string>"
MATCH = "struct<start:int,end:int,value:string,before:string>"
# Each step of an aggregation copies its state, so long lists are worked through in blocks.
BLOCK = 256


def _blocks(items: Column) -> Column:
    """``items`` in arrays of up to ``BLOCK``; one empty array if there are none."""
    last = lambda a: F.greatest(F.floor((F.size(a) - 1) / BLOCK), F.lit(0)).cast("int")
    cut = lambda a: F.transform(F.sequence(F.lit(0), last(a)), lambda n: F.slice(a, n * BLOCK + 1, F.lit(BLOCK)))
    return F.flatten(F.transform(F.array(items), cut))


def matches(text: Column, pattern: str) -> Column:
    """(start, end, value, before) of all matches in code points, leftmost first and not overlapping.

    ``before`` holds up to ``BEFORE`` characters that precede the match.
    """
    none = F.array().cast(f"array<{MATCH}>")
    state = lambda at, tail, found: F.struct(at.alias("at"), tail.alias("tail"), found.alias("found"))

    def add(s: Column, m: Column) -> Column:
        begin = s["at"] + F.length(m["gap"])
        end = begin + F.length(m["value"])
        before = F.right(F.concat(s["tail"], m["gap"]), F.lit(BEFORE))
        new = F.struct(begin.alias("start"), end.alias("end"), m["value"].alias("value"), before.alias("before"))
        return state(end, F.right(F.concat(before, m["value"]), F.lit(BEFORE)), F.concat(s["found"], F.array(new)))

    def add_block(s: Column, block: Column) -> Column:
        more = F.aggregate(block, state(s["at"], s["tail"], none), add)
        return F.transform(F.array(more), lambda m: state(m["at"], m["tail"], F.concat(s["found"], m["found"])))[0]

    # The text between matches tells where each one starts; what follows the last has no value.
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(F.split(text, pattern).alias("gap"), values.alias("value")), lambda m: m["value"].isNotNull())
    found = F.aggregate(_blocks(pairs), state(F.lit(0), F.lit(""), none), add_block, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a card number fits."""
    one = lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d, i: one(d.cast("int"), i))
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def formats(text: Column) -> dict[str, Column]:
    """Matches by kind; texts without an ``@``, a digit or a ``+`` skip what needs it."""
    none = F.array().cast(f"array<{MATCH}>")
    digits = text.rlike("[0-9]")
    spans = lambda pattern, fits: F.filter(matches(text, pattern), fits)
    octet = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    card = lambda s: F.length(_digits(s["value"])).between(16, 19) & luhn(_digits(s["value"]))
    return {
        "email": F.when(text.contains("@"), spans(EMAIL, lambda s: F.lit(True))).otherwise(none),
        "ip": F.when(digits, spans(IP, lambda s: s["value"].rlike(rf"^{octet}(\.{octet}){{3}}$"))).otherwise(none),
        "card": F.when(digits, spans(CARD, card)).otherwise(none),
        "phone": F.when(text.contains("+"), spans(PHONE, lambda s: F.length(_digits(s["value"])).between(8, 15))).otherwise(none),
    }


def _with_words(found: Column) -> Column:
    """Matches in lower case with ``patterns``: the one and two words before each."""

    def with_words(s: Column) -> Column:
        before = F.lower(s["before"])
        patterns = F.array(*[F.regexp_extract(before, rf"((?:\S+\s+){{{n}}}[\"'(\[]?)$", 1) for n in (1, 2)])
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lower(s["value"]).alias("value"), F.filter(patterns, lambda p: p != "").alias("patterns"))

    return F.transform(found, with_words)


def _marked(mentions: Column, spans: Column) -> Column:
    """``mentions`` with ``inside``: whether one of ``spans`` overlaps it."""
    overlap = lambda a, start, end: (a["start"] < end) & (a["end"] > start)

    def mark(block: Column) -> Column:
        near = F.filter(spans, lambda s: overlap(s, F.get(block, F.lit(0))["start"], F.try_element_at(block, F.lit(-1))["end"]))
        each = lambda near: F.transform(block, lambda m: m.withField("inside", F.exists(near, lambda s: overlap(s, m["start"], m["end"]))))
        return F.transform(F.array(near), each)[0]

    return F.flatten(F.transform(_blocks(mentions), mark))


def bootstrap(mentions: DataFrame) -> DataFrame:
    """The instances that trusted patterns lead to, seeds included.

    ``mentions`` has instance, pattern and seed, any number of times. A
    pattern is trusted once ``LEAST_SEEDS`` distinct instances and ``TRUSTED``
    of all its instances are known. Known instances only grow, so the loop ends.
    """
    edges = stored(mentions.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "pii-graph")
    known = stored(edges.where("seed").select("instance").distinct(), "pii-known")
    size = known.count()
    while True:
        marked = edges.join(known.withColumn("known", F.lit(1)), "instance", "left")
        scores = marked.groupBy("pattern").agg(F.count("known").alias("known"), (F.count("known") / F.count(F.lit(1))).alias("score"))
        trusted = scores.where((F.col("known") >= LEAST_SEEDS) & (F.col("score") >= TRUSTED)).select("pattern")
        known = stored(known.unionByName(edges.join(trusted, "pattern").select("instance")).distinct(), "pii-known")
        before, size = size, known.count()
        if size == before:
            return known


def find_pii(docs: DataFrame) -> DataFrame:
    """All spans of personal data by document.

    ``docs`` has doc_id and text; null texts are empty. Returns doc_id, the
    spans of each fixed format (email, ip, card, phone) and ``id``: further
    identifiers found by their context, outside of the others. Spans are
    sorted and have start, end (code points, end exclusive) and value. Rows
    that repeat a doc_id should repeat its text too.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", *[c.alias(k) for k, c in formats(text).items()], _with_words(matches(text, IDENTIFIER)).alias("mentions"))
    found = stored(found, "pii-formats")
    marked = _marked(F.col("mentions"), F.concat(*KINDS))
    each = found.where(F.size("mentions") > 0).select("doc_id", F.explode(marked).alias("m")).select("doc_id", "m.*")
    edges = each.select(F.col("value").alias("instance"), F.explode("patterns").alias("pattern"), (F.col("inside") | F.col("value").rlike(KEY_SHAPE)).alias("seed"))
    seeds = found.select(F.explode(_with_words(F.concat(*KINDS))).alias("m")).select(F.col("m.value").alias("instance"), F.explode("m.patterns").alias("pattern"), F.lit(True).alias("seed"))
    known = bootstrap(edges.unionByName(seeds)).withColumnRenamed("instance", "value")
    more = each.where("not inside").join(known, "value").groupBy(F.col("doc_id").alias("found_in"))
    more = more.agg(F.array_sort(F.collect_set(F.struct("start", "end", "value"))).alias("id"))
    out = found.join(more, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
    spans = [F.transform(k, lambda s: s.dropFields("before")).alias(k) for k in KINDS]
    return out.select("doc_id", *spans, F.coalesce("id", F.array().cast(f"array<{SPAN}>")).alias("id"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span (kind, start, end) replaced by its kind in brackets; overlapping spans become one."""
    state = lambda done, out: F.struct(done.alias("done"), out.alias("out"))

    def add_block(whole: Column, block: Column) -> Column:
        first = whole["done"]
        done = F.greatest(first, F.array_max(F.transform(block, lambda s: s["end"])))

        def replaced(part: Column) -> Column:
            def add(s: Column, span: Column) -> Column:
                kept = F.substring(part, s["done"] - first + 1, F.greatest(span["start"] - s["done"], F.lit(0)))
                mark = F.when(span["start"] >= s["done"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
                return state(F.greatest(s["done"], span["end"]), F.concat(s["out"], kept, mark))

            return F.aggregate(block, state(first, F.lit("")), add, lambda s: s["out"])

        part = F.substring(text, first + 1, done - first)
        return state(done, F.concat(whole["out"], F.transform(F.array(part), replaced)[0]))

    rest = lambda s: F.concat(s["out"], F.substring(text, s["done"] + 1, F.length(text)))
    return F.aggregate(_blocks(spans), state(F.lit(0), F.lit("")), add_block, rest)
