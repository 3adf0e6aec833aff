"""Merkle fingerprints of documents.

A text is a tree: sections (parted by blank lines) hold paragraphs (lines),
paragraphs hold sentences. Each node's hash covers its children's, so equal
roots mean equal texts, and going down into branches that differ leads to the
edit. A fingerprint writes the tree out: ``root:section|section|...``, where a
section is its hash and ``paragraph;paragraph;...``, and a paragraph its hash and
those of its sentences. Only the last are shortened.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

SENTENCE = re.compile(r"[^.!?]*[.!?]*\s*")
LONG_SENTENCE = 200
LISTED = 8


def _hash(children: list[str]) -> str:
    return xxhash.xxh3_64_hexdigest(",".join(children))


def fingerprint(text: str) -> str:
    """The written tree of ``text``; a sentence of over 200 characters counts as several."""
    sections, hashes = [], []
    for section in re.split(r"(?<=\n)(?=\n)", text):
        paragraphs, inner = [], []
        for line in section.splitlines(keepends=True):
            parts = [s[i : i + LONG_SENTENCE] for s in SENTENCE.findall(line) for i in range(0, len(s), LONG_SENTENCE)]
            leaves = [xxhash.xxh3_64_hexdigest(p.encode("utf-8", "surrogatepass")) for p in parts]
            inner.append(_hash(leaves))
            paragraphs.append(f"{inner[-1]}={','.join(h[:LISTED] for h in leaves)}")
        hashes.append(_hash(inner))
        sections.append(f"{hashes[-1]}/{';'.join(paragraphs)}")
    return f"{_hash(hashes)}:{'|'.join(sections)}"


def _root(fingerprint: str) -> str:
    return fingerprint.partition(":")[0]


def _sentences(fingerprint: str) -> Counter[str]:
    paragraphs = re.findall("=([^;|]*)", fingerprint)
    return Counter(h for p in paragraphs for h in p.split(",") if h)


def likeness(a: str, b: str) -> float:
    """The share of sentences that two fingerprints have in common, 0 to 1; equal roots give 1."""
    if _root(a) == _root(b):
        return 1.0
    x, y = _sentences(a), _sentences(b)
    # Other roots over the same sentences: at least one differs beyond its shortened hash, or in its place.
    return 2.0 * ((x & y).total() - (x == y)) / max(1, x.total() + y.total())


def changed_paragraphs(a: str, b: str) -> list[tuple[int, int]]:
    """(section, paragraph) places at which two fingerprints differ, found by descending only where hashes do."""
    if _root(a) == _root(b):
        return []
    sections = [f.partition(":")[2].split("|") for f in (a, b)]
    out = []
    for s in range(max(map(len, sections))):
        hashes, paragraphs = zip(*(own[s].split("/") if s < len(own) else ("", "") for own in sections))
        if hashes[0] != hashes[1]:
            listed = [[p.partition("=")[0] for p in own.split(";")] if own else [] for own in paragraphs]
            out += [(s, i) for i in range(max(map(len, listed))) if listed[0][i : i + 1] != listed[1][i : i + 1]]
    return out


def compare_versions(docs: DataFrame, versions: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The fingerprint of each text and of other versions of it, and how alike they are.

    ``versions`` names columns that hold texts. Returns the key, fingerprint,
    and for each version its fingerprint (``<version>_fingerprint``) and
    ``near_<version>``, their likeness from 0 to 1. Null texts are empty; rows
    are judged one by one, repeated ones too, and other columns are left out.
    """
    names = ["key", "fingerprint", *[f"{v}_fingerprint" for v in versions], *[f"near_{v}" for v in versions]]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=4)(fingerprint)  # versions are often neighbours' texts
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                own, *others = ([] for _ in part.columns[1:])
                for texts in zip(*part.columns[1:]):
                    for prints, value in zip((own, *others), texts):
                        prints.append(known(value.as_py() or ""))
                near = [pa.array(map(likeness, own, other), pa.float64()) for other in others]
                yield pa.record_batch([part.column(0), *(pa.array(p, pa.string()) for p in (own, *others)), *near], names=names)

    kind = docs.schema[key].dataType.simpleString()
    schema = ", ".join([f"key {kind}", *(f"`{n}` {'double' if n.startswith('near_') else 'string'}" for n in names[1:])])
    return docs.select(key, text, *versions).mapInArrow(compare, schema).withColumnRenamed("key", key)
