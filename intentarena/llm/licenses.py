"""Finding licence statements by exact phrases and by an exact set-similarity join.

Overlapping runs of a text's words are its blocks, every known statement is a
template. Line ends part words like spaces do. A template is found where a window
about as long as itself holds at least ``CONTAINMENT`` of its distinct words.
Blocks that may have such a window are found first:

* length filter: a block with fewer template words than that can't match;
* prefix filter: with words ordered by their frequency in all blocks,
  a match has one of the template's few rarest words;
* positional filter: the place of the first shared word in that order bounds
  how many more can be shared.

Blocks keep only words that occur in some template, so that rows stay small.
A match is dropped where a better one explains the same words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentarena.llm.tables import stored

WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CONTAINMENT = 0.8
# Each block judges the matches that start in so many words of its own, and sees all that overlap them.
OWN = 64
# Looked for last when texts are selected; this changes no result.
COMMON = set("a and any are by copy free in is of or person public the this to under use v version with without 0 1 2 3 4".split())

PHRASES = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]

# Usual statements, by the labels they give.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license version"),
    ("lgpl", "licensed under the gnu lesser general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license version 3"),
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license"),
    ("lgpl", "under the terms of the gnu library general public license as published by the free software foundation either version 2 of the license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license"),
    ("agpl-3", "under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal"),
]
for _short, _long in {"by": "", "by sa": "sharealike ", "by nd": "noderivatives ", "by nc": "noncommercial ", "by nc sa": "noncommercial sharealike ", "by nc nd": "noncommercial noderivatives "}.items():
    _label = f"cc-{_short.replace(' ', '-')}"
    TEMPLATES += [(_label, f"licensed under cc {_short} 4 0"), (_label, f"licensed under a creative commons attribution {_long}4 0 international license")]

# Lines that name licences by identifiers, and the label of each identifier without "-only", "-or-later" or "+".
TAG = "SPDX-License-Identifier:"
IDENTIFIERS = {
    "mit": "mit", "isc": "isc", "apache-2.0": "apache-2", "bsd-2-clause": "bsd", "bsd-3-clause": "bsd", "gpl-2.0": "gpl-2", "gpl-3.0": "gpl-3",
    "lgpl-2.0": "lgpl", "lgpl-2.1": "lgpl", "lgpl-3.0": "lgpl", "agpl-3.0": "agpl-3", "mpl-2.0": "mpl-2", "cc0-1.0": "cc0",
    "cc-by-4.0": "cc-by", "cc-by-sa-4.0": "cc-by-sa", "cc-by-nd-4.0": "cc-by-nd", "cc-by-nc-4.0": "cc-by-nc", "cc-by-nc-sa-4.0": "cc-by-nc-sa", "cc-by-nc-nd-4.0": "cc-by-nc-nd",
}


def tagged_labels(text: Column) -> Column:
    """Labels of the identifiers in a text's licence tags."""
    lines = F.regexp_extract_all(text, F.lit(rf"{TAG}([^\r\n]*)"), F.lit(1))
    names = F.flatten(F.transform(lines, lambda line: F.regexp_extract_all(ascii_lower(line), F.lit("[a-z0-9.-]+"), F.lit(0))))
    known = F.create_map(*[F.lit(x) for pair in IDENTIFIERS.items() for x in pair])
    labels = F.transform(names, lambda name: F.try_element_at(known, F.regexp_replace(name, "-(only|or-later)$", "")))
    return F.when(text.contains(TAG), F.array_compact(labels)).otherwise(F.array().cast("array<string>"))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(spaced: Column, phrase: str) -> Column:
    """(n, first, last) of ``phrase`` in words written as `` w0 w1 ... ``: places and the smallest and largest word index."""
    gaps = F.split(spaced, f" {phrase}(?= )")
    n = (F.size(gaps) - 1).cast("long")
    words = _spaces(spaced) - 1
    last = words - (_spaces(F.element_at(gaps, -1)) - 1) - len(phrase.split())
    found = n > 0
    return F.struct(n.alias("n"), F.when(found, _spaces(gaps[0])).cast("long").alias("first"), F.when(found, last).cast("long").alias("last"))


def _needed(words: int) -> int:
    return math.ceil(words * CONTAINMENT)


def _width(template: str) -> int:
    """Words of a window for ``template``: as many may be foreign to it as it may lack."""
    return math.ceil(len(template.split()) / CONTAINMENT)


def _telling_words(templates: list[tuple[str, str]]) -> list[str]:
    """Words of which every text that matches a template holds at least one."""
    out = set()
    for _, template in templates:
        words = sorted(set(template.split()), key=lambda w: (w in COMMON, -len(w), w))
        out.update(words[: len(words) - _needed(len(words)) + 1])
    return sorted(out)


def _blocks(text: Column, templates: list[tuple[str, str]]) -> Column:
    """Blocks of ``text`` that may match: ``OWN`` words, one widest window before and two after them; foreign words are empty."""
    known = sorted({w for _, t in templates for w in t.split()})
    telling = _telling_words(templates)
    width = max(_width(t) for _, t in templates)
    least = min(_needed(len(set(t.split()))) for _, t in templates)
    listed = lambda words: F.array(*map(F.lit, words))

    def cut(words: Column) -> Column:
        last = F.floor((F.size(words) - width - 1) / OWN).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(words, n * OWN + 1, F.lit(OWN + 3 * width)))

    words = F.concat(F.array_repeat(F.lit(""), width), F.split(ascii_lower(text), GAPS))
    blocks = F.flatten(F.transform(F.array(words), cut))
    usable = F.filter(blocks, lambda b: F.arrays_overlap(b, listed(telling)) & (F.size(F.array_intersect(b, listed(known))) >= least))
    short = F.transform(usable, lambda b: F.transform(b, lambda w: F.when(w.isin(known), w).otherwise("")))
    return F.when(text.rlike(rf"(?i)(?<![a-z0-9])(?:{'|'.join(telling)})"), short).otherwise(F.array().cast("array<array<string>>"))


def _windows(words: Column, template: Column, needed: Column, width: Column, label: Column, starts: int) -> Column:
    """(rank, start, at) of the windows of ``words`` that match; ``at`` has the places of the words held, all from 1."""

    def match(start: Column) -> Column:
        places = lambda window: F.transform(F.array_intersect(template, window), lambda w: start + F.array_position(window, w).cast("int") - 1)
        return F.struct(start.alias("start"), F.transform(F.array(F.slice(words, start, width)), places)[0].alias("at"))

    def ranked(m: Column) -> Column:
        held = F.size(m["at"])
        rank = F.struct((held / F.size(template)).alias("score"), held.alias("held"), (F.array_min(m["at"]) - F.array_max(m["at"])).alias("tight"), label.alias("label"))
        return F.struct(rank.alias("rank"), m["start"].alias("start"), m["at"].alias("at"))

    # A first word that comes again before the match ends is no part of it.
    again = lambda m: F.array_contains(F.slice(words, m["start"] + 1, F.array_max(m["at"]) - m["start"]), F.element_at(words, m["start"]))
    begins = F.filter(F.sequence(F.lit(1), F.least(F.size(words), F.lit(starts))), lambda i: F.array_contains(template, F.element_at(words, i)))
    found = F.filter(F.transform(begins, match), lambda m: F.size(m["at"]) >= needed)
    return F.transform(F.filter(found, lambda m: ~again(m)), ranked)


def _explained(match: Column, matches: Column) -> Column:
    """Whether a better one of ``matches`` has all words of ``match``, or most of them if it lacks some of its template."""
    held = match["rank"]["held"]

    def explains(other: Column) -> Column:
        both = F.size(F.array_intersect(match["at"], other["at"]))
        return (other["rank"] > match["rank"]) & ((both == held) | ((match["rank"]["score"] < 1) & (2 * both > held)))

    return F.exists(matches, explains)


def _found_templates(blocks: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """(block, label, score) of the templates found; ``blocks`` has block, a struct with its ``words``."""
    spark = blocks.sparkSession
    blocks = blocks.withColumn("words", F.array_remove(F.array_distinct("block.words"), ""))
    frequency = blocks.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    rows = [(i, label, _width(text), word) for i, (label, text) in enumerate(templates) for word in dict.fromkeys(text.split())]
    ordered = (
        spark.createDataFrame(rows, "template int, label string, width int, word string")
        .join(frequency, "word", "left")
        .groupBy("template", "label", "width")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("held", F.lit(0)).alias("held"), "word")))["word"].alias("all_words"))
        .withColumn("needed", F.ceil(F.size("all_words") * CONTAINMENT).cast("int"))
    )
    prefixes = ordered.select("*", F.posexplode(F.slice("all_words", F.lit(1), F.size("all_words") - F.col("needed") + 1)).alias("place", "word"))
    sized = blocks.select("*", F.explode("words").alias("word"))
    # One row for each rare word of a template: as short as the list of templates.
    met = sized.join(F.broadcast(prefixes), "word").where(F.size("words") >= F.col("needed"))
    both = F.array_intersect("all_words", "words")
    first_shared = F.array_position("all_words", both[0]) - 1 == F.col("place")
    possible = F.size("all_words") - F.col("place") >= F.col("needed")
    matched = met.where(possible).where(first_shared & (F.size(both) >= F.col("needed")))

    widest = max(_width(t) for _, t in templates)
    windows = _windows(F.col("block.words"), F.col("all_words"), F.col("needed"), F.col("width"), F.col("label"), OWN + 2 * widest)
    matches = matched.select("block", windows.alias("matches")).where(F.size("matches") > 0).groupBy("block").agg(F.flatten(F.collect_list("matches")).alias("matches"))
    own = lambda m: m["start"].between(widest + 1, widest + OWN)
    kept = F.filter("matches", lambda m: own(m) & ~_explained(m, F.col("matches")))
    return matches.select("block", F.explode(kept).alias("m")).select("block", "m.rank.label", "m.rank.score")


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licence labels of every document.

    ``docs`` has doc_id and text; null texts are empty. Words are runs of
    ASCII letters and digits and of all other characters beyond ASCII.
    ``phrases`` and ``templates`` are short lists of lower-case words and their
    labels. Returns doc_id, n_words, n_base (all places of phrases), first_word
    and last_word (their smallest and largest first word, null without any),
    base_labels (of phrases), labels (of phrases, templates and licence tags),
    both distinct, sorted and comma-joined, and score: 1 for a phrase or tag, else the largest
    containment of a template found, else 0. Rows that repeat a doc_id share
    the labels found in any of them.
    """
    text = F.coalesce("text", F.lit(""))
    # A phrase has letters that most texts lack in this order; only the others are written out word by word.
    hints = "|".join(GAPS.join(phrase.split()) for phrase, _ in phrases)
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(ascii_lower(text), GAPS, " ")), F.lit(" "))
    spaced = F.when(text.rlike(f"(?i){hints}"), spaced).otherwise("  ")

    base = docs.select("doc_id", F.regexp_count(text, F.lit(WORDS)).cast("long").alias("n_words"), spaced.alias("spaced"), _blocks(text, templates).alias("blocks"), tagged_labels(text).alias("tagged"))
    places = [phrase_places(F.col("spaced"), phrase) for phrase, _ in phrases]
    base = stored(base.select("doc_id", "n_words", F.array(*places).alias("places"), "blocks", "tagged"), "license-blocks")

    blocks = base.where(F.size("blocks") > 0).select("doc_id", F.explode("blocks").alias("words"))
    found = _found_templates(blocks.select(F.struct("doc_id", "words").alias("block")), templates)
    found = found.groupBy(F.col("block.doc_id").alias("found_in")).agg(F.collect_set("label").alias("more"), F.max("score").alias("contained"))

    names = F.array(*[F.when(F.col("places")[i]["n"] > 0, F.lit(label)) for i, (_, label) in enumerate(phrases)])
    joined = base.join(found, F.col("doc_id").eqNullSafe(F.col("found_in")), "left").withColumn("base", F.array_compact(names))
    n_base = F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + p["n"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return joined.select(
        "doc_id",
        "n_words",
        n_base.alias("n_base"),
        F.array_min(F.col("places")["first"]).alias("first_word"),
        F.array_max(F.col("places")["last"]).alias("last_word"),
        listed(F.col("base")).alias("base_labels"),
        listed(F.concat("base", "tagged", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when((n_base > 0) | (F.size("tagged") > 0), 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"),
    )
