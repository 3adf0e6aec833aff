"""Near-duplicate documents: bottom-k sketches find them, whole shingle sets confirm them.

1. One hash function maps a document's shingles to numbers. The smallest 64
   are its sketch. Documents with equal sets form a class, represented by its
   smallest id.
2. Inverted lists hold the classes that retained each value. Two sets with the
   wanted similarity share at least 36 retained values (but for a chance of about
   one in a million), so each class is listed only under its rarest
   64 - 36 + 1 values, and under none that no other class retained.
3. The most typical member of each list leads it. Of documents with the same
   leader, those are left out whose similarity with every other, estimated on
   the sketch of both sets' union, is too low.
4. The rest meet in one cell, where whole sets are compared and only the links
   that join groups are kept.
5. A group too large for one cell is dealt over several. There each member only
   meets the leader. Members that it doesn't hold look for partners by their
   rarest shingles, those outside of the leader's set first: similar sets share
   one of them, pages that only have a template in common don't. The smaller
   groups found this way are compared like the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from intentarena.llm.components import connected_components
from intentarena.llm.tables import stored

RETAINED = 64
SHARED = 36
# Shingles in one cell; a cell's arrays then take a few tens of MB.
CELL = 1_000_000
KNOWN_WORDS = 300_000
# Bytes of shingles handed over at once, unless a single set is larger.
LARGEST_BATCH = 1 << 28
# Groups of up to this many members are thinned out by comparing sketches; of larger ones, all members meet the leader.
THINNED = 4096


class WordHashes(dict):
    """64-bit hashes of words, computed once for each."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of ``width``-word shingles, A-Z lower-cased, words parted by ASCII white space.

    A text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(values):
        return values
    width = min(width, len(values))
    n = len(values) - width + 1
    mixed = np.full(n, width, np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + values[i : i + n]
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(t.as_py(), width, hashes) for t in batch.column(1)]
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([s[:RETAINED].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    pa.array([(s[:RETAINED] >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "digest", "sketch", "brief"],
            )

    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("digest", T.BinaryType()),
            T.StructField("sketch", T.ArrayType(T.LongType())),
            T.StructField("brief", T.BinaryType()),
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def partners(sketches: list[np.ndarray]) -> np.ndarray:
    """Which sketches, each sorted, are near enough to another one for their sets to be similar.

    The smallest values of two sketches together are the sketch of the sets' union.
    The share of them that both hold estimates the sets' similarity.
    """
    sizes = np.array([len(s) for s in sketches])
    values = np.unique(np.concatenate(sketches), return_inverse=True)[1]
    codes = np.full((len(sketches), sizes.max()), values.max() + 1)  # short sketches end in a value that none holds
    codes[np.arange(codes.shape[1]) < sizes[:, None]] = values
    place = np.zeros(values.max() + 2, np.int64)
    places = np.arange(1, codes.shape[1] + 1)
    found = np.zeros(len(sketches), bool)
    for i in range(len(sketches)):
        if not found[i]:
            own = codes[i, : sizes[i]]
            place[own] = places[: sizes[i]]
            near = np.flatnonzero(np.count_nonzero(place[codes], axis=1) >= np.minimum(np.ceil(0.8 * sizes), SHARED))
            theirs = place[codes[near]]
            place[own] = 0
            shared = theirs > 0
            before = np.cumsum(shared, axis=1)
            union = np.minimum(sizes[near] + sizes[i] - before[:, -1], RETAINED)
            both = np.count_nonzero(shared & (places + theirs - before <= RETAINED), axis=1)
            # A union that fits into a sketch is known whole.
            alike = near[both >= np.where(union < RETAINED, np.ceil(0.8 * union), SHARED)]
            alike = alike[alike != i]
            found[alike] = True
            found[i] = len(alike) > 0
    return found


def _with_partners(members: DataFrame, classes: DataFrame) -> DataFrame:
    """(leader, doc_id, n_shingles) of ``members`` that may be linked with another of their leader's.

    The upper half of each retained value is enough here. A leader stays as long as another member does.
    """
    counted = members.join(members.groupBy("leader").agg(F.count(F.lit(1)).alias("n")), "leader").where("n > 1")
    short = counted.where(F.col("n") <= THINNED).join(classes.select("doc_id", "n_shingles", "brief"), "doc_id")

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def thinned(leader, rows):
            rows = [r for r, keep in zip(rows, partners([r[2] for r in rows])) if keep or r[0] == leader] if len(rows) > 1 else []
            rows = rows if len(rows) > 1 else []
            return pa.record_batch([pa.array([leader] * len(rows), pa.int64()), *(pa.array([r[c] for r in rows], pa.int64()) for c in range(2))], names=["leader", "doc_id", "n_shingles"])

        leader, rows = None, []
        for batch in batches:
            for now, doc_id, n, brief in zip(*(batch.column(c).to_pylist() for c in range(4))):
                if now != leader:
                    if rows:
                        yield thinned(leader, rows)
                    leader, rows = now, []
                rows.append((doc_id, n, np.frombuffer(brief, np.uint32)))
        if rows:
            yield thinned(leader, rows)

    gathered = short.select("leader", "doc_id", "n_shingles", "brief").repartition("leader").sortWithinPartitions("leader")
    near = gathered.mapInArrow(thin, "leader long, doc_id long, n_shingles long")
    long = counted.where(F.col("n") > THINNED).join(classes.select("doc_id", "n_shingles"), "doc_id")
    return near.unionByName(long.select("leader", "doc_id", "n_shingles"))


def _cells(classes: DataFrame) -> DataFrame:
    """(leader, doc_id, cell, cells): whom each class has to be compared with."""
    values = classes.select("doc_id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    ranked = (
        values.join(common, "value")
        .groupBy("doc_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("held", "value"))).alias("found"), F.sum("held").alias("typical"))
    )
    shared = F.least(F.ceil(0.8 * F.col("size")), F.lit(SHARED))
    # Values that no other class holds are the rarest and come first.
    listed = F.size("found") - shared + 1
    listed = listed.cast("int")
    entries = ranked.where(listed > 0).select("doc_id", "typical", F.explode(F.slice("found", 1, listed)).alias("f"))
    entries = stored(entries.select("doc_id", "typical", F.col("f.value").alias("value")), "inverted-lists")
    members = _led(entries, "value").select("leader", "doc_id").distinct()
    return _dealt(stored(_with_partners(members, classes), "list-members"))


def _led(entries: DataFrame, *lists: str) -> DataFrame:
    """``entries`` of lists with two or more members, with the most typical one as leader."""
    leaders = entries.groupBy(*lists).agg(F.max_by("doc_id", F.struct("typical", -F.col("doc_id"))).alias("leader"), F.count(F.lit(1)).alias("n"))
    return entries.join(leaders.where("n > 1"), [*lists])


def _dealt(members: DataFrame) -> DataFrame:
    """``members`` (leader, doc_id, n_shingles) dealt over as many cells as each leader's group needs."""
    cells = members.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / CELL).cast("int").alias("cells"))
    cell = F.pmod(F.xxhash64("doc_id"), F.col("cells")).cast("int")
    return members.join(cells, "leader").select("leader", "doc_id", cell.alias("cell"), "cells")


def joining_links(ids: np.ndarray, sets: list[np.ndarray], asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by similar pairs of which one is ``asked``, without listing every pair."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(codes.max() + 1, np.int64)
    group = np.arange(len(ids))
    links = []
    for i in np.flatnonzero(asked):
        if i and group[i] == group[0] and asked.all():
            continue  # pairs with other groups are met from their side
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        both = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        alike = (100 * both >= percent * (sizes + sizes[i] - both)) & (group != group[i])
        for j in np.flatnonzero(alike):
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def rarest_first(own: np.ndarray, leading: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """Shingles by which a set finds all similar ones, how many of them larger sets look for, and how many ``leading`` holds.

    Two sets with ``percent`` % similarity share one of these, also if the smaller
    set only offers the first few. All sets of a group take the same order:
    shingles outside of the ``leading`` set before those in it.
    """
    held = np.isin(own, leading, assume_unique=True)
    n = len(own)
    looked_for = n - -(-percent * n // 100) + 1
    offered = n - -(-2 * percent * n // (100 + percent)) + 1
    return np.concatenate([own[~held], own[held]])[:looked_for], offered, int(held.sum())


LINKS = "u long, v long, leader long"
SEARCHES = f"{LINKS}, joined boolean, n_shingles long, typical long, offered int, rare array<long>"


def _compare(docs: DataFrame, meetings: DataFrame, width: int, percent: int, search: bool = False) -> DataFrame:
    """Links (u, v) among the documents that share a (leader, cell); where u is null, v isn't linked with its leader.

    ``meetings`` has leader, doc_id, cell, cells and asked: pairs without an asked document are left out.
    With ``search``, members of split groups only meet their leader, and each gets a row
    with the shingles by which it finds others: ``joined`` tells whether the leader holds it.
    """
    places = meetings.groupBy("doc_id").agg(F.collect_list(F.struct("leader", "cell", "cells", "asked")).alias("places"))
    # The candidates grow with the corpus, so they are never gathered for a broadcast.
    texts = docs.select("doc_id", "text").join(places.hint("merge"), "doc_id")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        names = ("leader", "cell", "cells", "asked")
        for batch in batches:
            for doc_id, text, places in zip(*(batch.column(c) for c in range(3))):
                shingles, places = shingle_set(text.as_py(), width, hashes).tobytes(), places.as_py()
                step = max(1, LARGEST_BATCH // max(1, len(shingles)))
                for at in range(0, len(places), step):
                    some = places[at : at + step]
                    columns = [pa.array([p[n] for p in some], t) for n, t in zip(names, (pa.int64(), pa.int32(), pa.int32(), pa.bool_()))]
                    yield pa.record_batch([*columns, pa.array([doc_id.as_py()] * len(some), pa.int64()), pa.array([shingles] * len(some), pa.binary())], names=[*names, "doc_id", "shingles"])

    def links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(key, rows):
            leader, _, cells = key
            rows = list({r[0]: r for r in sorted(rows, key=lambda r: r[2])}.values())
            rows.sort(key=lambda r: r[0] != leader)  # most are linked with the leader, and then need no other comparison
            ids, sets = np.array([r[0] for r in rows]), [np.frombuffer(r[1], np.uint64) for r in rows]
            if search and cells > 1:
                return searches(leader, ids[1:], sets[1:], sets[0])
            found = joining_links(ids, sets, np.array([r[2] for r in rows]), percent) if len(rows) > 1 else []
            alone = _not_joined(ids, found, leader) if cells > 1 else []
            return batch_of([(*p, leader) for p in (*found, *((None, i) for i in alone))])

        def searches(leader, ids, sets, leading):
            out = []
            for doc_id, own in zip(ids, sets):
                rare, offered, both = rarest_first(own, leading, percent)
                joined = 100 * both >= percent * (len(own) + len(leading) - both)
                out.append((leader if joined else None, int(doc_id), leader, joined, len(own), both, offered, rare.view(np.int64)))
            return batch_of(out)

        def batch_of(rows):
            return pa.record_batch([pa.array([r[c] if c < len(r) else None for r in rows], f.type) for c, f in enumerate(schema)], schema=schema)

        key, rows = None, []
        for batch in batches:
            for leader, cell, cells, asked, doc_id, shingles in zip(*(batch.column(c).to_pylist() for c in range(6))):
                if (leader, cell, cells) != key:
                    if rows:
                        yield compared(key, rows)
                    key, rows = (leader, cell, cells), []
                rows.append((doc_id, shingles, asked))
        if rows:
            yield compared(key, rows)

    result = SEARCHES if search else LINKS
    schema = to_arrow_schema(T.StructType.fromDDL(result))
    sets = texts.select("doc_id", "text", "places").mapInArrow(sets_of, "leader long, cell int, cells int, asked boolean, doc_id long, shingles binary")
    gathered = sets.repartition("leader", "cell").sortWithinPartitions("leader", "cell")
    return gathered.mapInArrow(links_of, result)


def _meetings(cells: DataFrame) -> DataFrame:
    """Each member in its own cell, and leaders in all cells of their group."""
    members = cells.where("cells = 1 or doc_id <> leader")
    leaders = cells.where("cells > 1 and doc_id = leader").withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    return members.unionByName(leaders).withColumn("asked", F.lit(True))


def _found_by_rare_shingles(searches: DataFrame) -> DataFrame:
    """Smaller groups (as cells) in which members that their leader doesn't hold meet all similar ones."""
    searches = searches.join(searches.where("not joined").select("leader").distinct(), "leader", "left_semi")
    typical = F.when(F.col("joined"), -1).otherwise(F.col("typical")).alias("typical")
    entries = searches.select(F.col("leader").alias("within"), "doc_id", "n_shingles", "joined", typical, "offered", F.posexplode("rare").alias("at", "value"))
    useful = entries.groupBy("within", "value").agg(F.min("joined").alias("settled"), F.min(F.col("at") >= F.col("offered")).alias("unoffered"), F.count(F.lit(1)).alias("n"))
    useful = useful.where("n > 1 and not settled and not unoffered").select("within", "value")
    return _dealt(_led(entries.join(useful, ["within", "value"]), "within", "value").select("leader", "doc_id", "n_shingles").distinct())


def _not_joined(ids: np.ndarray, links: list[tuple[int, int]], leader: int) -> list[int]:
    near = {leader}
    neighbours: dict[int, list[int]] = {}
    for a, b in links:
        neighbours.setdefault(a, []).append(b)
        neighbours.setdefault(b, []).append(a)
    todo = [leader]
    while todo:
        new = [n for n in neighbours.get(todo.pop(), []) if n not in near]
        near.update(new)
        todo += new
    return [int(i) for i in ids if i not in near]


def _links_in_full(docs: DataFrame, cells: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join all similar members of each group; those its leader doesn't hold meet all cells of the group."""
    found = stored(_compare(docs, _meetings(cells), width, percent), "cell-links")
    links = found.where("u is not null").select("u", "v")
    apart = found.where("u is null").select("leader", F.col("v").alias("doc_id"))
    if apart.isEmpty():
        return links
    asked = apart.join(cells, ["leader", "doc_id"]).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    asked = asked.where("other <> cell").select("leader", "doc_id", F.col("other").alias("cell"), "cells", F.lit(True).alias("asked"))
    members = cells.join(apart.select("leader").distinct(), "leader").withColumn("asked", F.lit(False))
    return links.unionByName(_compare(docs, asked.unionByName(members.select(asked.columns)), width, percent).where("u is not null").select("u", "v"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each document's component among links of at least ``percent`` % Jaccard similarity of its shingles.

    ``docs`` has doc_id (long) and text. Returns doc_id, n_shingles,
    component_id (the smallest doc_id that links reach, itself included) and
    kept, true for one document of each component. Texts without words, null
    ones included, are linked with nothing. A row without doc_id is kept and
    has no component. Rows that repeat a doc_id should repeat its text too.
    """
    if percent < 80:
        raise ValueError("sketches are sized for a similarity of 80 % or more")
    sketches = stored(_sketches(docs, width), "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    copies = usable.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    classes = usable.join(copies, "digest").where("doc_id = class_id").dropDuplicates(["doc_id"]).drop("digest", "class_id")

    cells = stored(_cells(classes), "cells")
    found = stored(_compare(docs, _meetings(cells), width, percent, search=True), "cell-links")
    links = found.where("u is not null").select("u", "v")
    searches = found.where("joined is not null").withColumnRenamed("v", "doc_id")
    if not searches.where("not joined").isEmpty():
        links = links.unionByName(_links_in_full(docs, stored(_found_by_rare_shingles(searches), "cells"), width, percent))

    joined = connected_components(links).select(F.col("node").alias("class_id"), "component")
    named = copies.join(joined, "class_id", "left").select("digest", F.coalesce("component", "class_id").alias("component"))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    out = sketches.join(named, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
