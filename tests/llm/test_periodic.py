"""Periodic runs of words, against comparing every word with every other. All texts are made up for the tests."""

import random
import re

import pytest

from intentarena.llm import periodic
from intentarena.llm.tables import WORD

SCHEMA = "doc_id long, text string, runs string, collapsed string, n_words int"


def all_runs(words, least):
    shortest = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            begin = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - begin + period
            if length >= max(least, 2 * period):
                shortest.setdefault((begin, length), period)
            at += at == begin
    return sorted(((*place, period) for place, period in shortest.items()), key=lambda r: (r[0], r[2]))


def _texts(rng, n):
    for _ in range(n):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 5])]) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.6:
            start, period = rng.randrange(len(words)), rng.randint(1, 12)
            words = words[:start] + [words[min(start + i % period, len(words) - 1)] for i in range(len(words) - start)]
        yield words * rng.choice([1, 1, 2])


@pytest.mark.parametrize("least", [2, 5, 12])
def test_both_searches_find_all_runs(least):
    for words in _texts(random.Random(least), 1500):
        want = all_runs(words, least)
        assert periodic.periodic_runs(words, least) == want
        ids = [sorted(set(words)).index(w) for w in words]
        width = max(1, least // 2)
        places, _ = periodic._repeated_places(ids, width)
        for found in (periodic._by_diagonals(ids, places.tolist(), width, least), periodic._by_lyndon_roots(ids, least)):
            assert sorted(found, key=lambda r: (r[0], r[2])) == want


def test_odd_texts(spark):
    """Null, empty and long texts, one word repeated often, repeated rows and clashing columns."""
    chant = "\n".join(["go team"] * 8)
    texts = [(1, None), (2, ""), (3, " \t"), (4, "ha " * 20_000), (5, f"We said {chant} and left."), (5, f"We said {chant} and left."), (None, "a b"), (6, "x" * 500_000)]
    docs = spark.createDataFrame([(*t, "r", "c", 1) for t in texts], SCHEMA)
    rows = periodic.collapse_runs(docs).collect()
    found = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in rows), key=str)
    said = (5, 20, [(2, 16, 2)], "We said go team and left.")
    assert found == sorted([(1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 20_000, [(0, 20_000, 1)], "ha"), said, said, (None, 2, [], "a b"), (6, 1, [], "x" * 500_000)], key=str)
    assert periodic.collapse_runs(docs.where("false")).count() == 0


def test_whole_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    found = {r.doc_id: [tuple(x) for x in r.runs] for r in periodic.collapse_runs(docs).collect()}
    texts = {r.doc_id: re.findall(WORD, r.text or "") for r in docs.collect()}
    assert found.keys() == texts.keys()
    for doc_id, words in texts.items():
        if len(words) <= 3000:
            assert found[doc_id] == all_runs(words, 12)
