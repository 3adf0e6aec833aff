"""Records found for results without keys, against trying every assignment. All sentences are made up for the tests."""

import itertools
import random

from pyspark.sql import functions as F

from intentarena.operators import alignment


def _by_trying_all(rows, records):
    ways = [w for w in itertools.combinations(range(len(records)), len(rows)) if all(records[i][0] == r for i, r in zip(w, rows))]
    return [records[column[0]][1] if len(set(column)) == 1 else None for column in zip(*ways)] if ways else [None] * len(rows)


def test_records_are_certain_where_all_assignments_agree(spark, scratch, monkeypatch):
    monkeypatch.setattr(alignment, "STRETCH", 3)
    rng = random.Random(4)
    texts = ["again", "again", "twice", *(f"once {i}" for i in range(4))]
    records = [(100 + i, rng.choice(texts), rng.choice("AAB")) for i in range(13)]
    clean = spark.createDataFrame([(i, text, label, "f", -i) for i, text, label in records], "sample_id long, text string, intent_type string, file_path string, turned int")
    rows, want = [], {}
    for n in range(60):
        kept = [r for r in records if rng.random() < rng.choice((0.4, 0.9))]
        contents = [r[1:] for r in kept]
        for line, (content, found) in enumerate(zip(contents, _by_trying_all(contents, [(r[1:], r[0]) for r in records])), 1):
            rows.append((f"t{n % 3}", f"m{n}", line, *content))
            want[f"m{n}", line] = (found, found is None)
            assert found in (None, kept[line - 1][0])
    rows.append(("t", "strange", 1, "never said", "A"))
    want["strange", 1] = (None, True)
    results = spark.createDataFrame(rows, "run_tag string, model string, line_no long, text string, groundtruth_intent string")
    found = alignment.results_with_sample_ids(results, clean, [F.col("file_path"), F.desc("turned")], scratch).collect()
    assert {(r.model, r.line_no): (r.sample_id, r.ambiguous) for r in found} == want and len(found) == len(rows)
    assert any(x[1] for x in want.values()) and not all(x[1] for x in want.values())
    assert alignment.results_with_sample_ids(results.where("false"), clean, [F.col("sample_id")], f"{scratch}/none").count() == 0
