"""Scale helpers agree with plain sorting, including on a group holding most rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from intentarena.functions.plan import collect_small, dense_sequence, small, top_k


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50)), min_size=1, max_size=120), st.integers(1, 5))
def test_top_k_matches_sorting(spark, rows, k):
    # Group 0 gets extra rows so one group holds most of the data.
    rows = rows + [(0, v) for v in range(60)]
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g int, v int, i int")
    got = {(r.g, r.k): (r.v, r.i) for r in top_k(df, ["g"], [F.desc("v"), F.asc("i")], k, buckets=4).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        ordered = sorted(((v, i) for i, (gg, v) in enumerate(rows) if gg == g), key=lambda x: (-x[0], x[1]))
        for pos, item in enumerate(ordered[:k]):
            want[(g, pos + 1)] = item
    assert got == want


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=4), min_size=1, max_size=60, unique=True), st.integers(1, 6))
def test_dense_sequence_matches_sorting(spark, labels, parts):
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = {r.label: r.code for r in dense_sequence(df, [F.col("label")], "code", start=8, partitions=parts).collect()}
    want = {x: 8 + i for i, x in enumerate(sorted(labels, key=lambda s: s.encode("utf-8")))}
    assert got == want


def test_size_checks(spark):
    df = spark.range(20)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spark.range(100).join(small(df, limit=50), "id")._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan
        plan = spark.range(100).join(small(df, limit=5), "id")._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert len(collect_small(df, limit=20)) == 20
    with pytest.raises(ValueError):
        collect_small(df, limit=19)
