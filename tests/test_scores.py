"""Quality scores on hand-written (truth, prediction) pairs with known values."""

import pytest
from hypothesis import strategies as st

from intentarena.operators import labels

PAIRS = [("1", "1"), ("1", "1"), ("1", "2"), ("2", "2"), ("2", "2"), ("3", "4"), ("3", "3"), ("4", "4"), ("5", "5"), ("5", "X")]


def _scored(spark, pairs, model="m"):
    rows = [(i, "0.9", model, f"f/{model}", i, t, p) for i, (t, p) in enumerate(pairs)]
    return spark.createDataFrame(rows, "row_id long, run_tag string, model string, file_path string, line_no int, truth string, pred string")


def test_unseen_labels_numbered_by_first_appearance(spark):
    rows = [
        (1, "0.9", "b", "f2", 1, "1", "zz"),
        (2, "0.9", "a", "f1", 1, "yy", "1"),
        (3, "0.9", "c", "f3", 1, "1", "ww"),
    ]
    scored = spark.createDataFrame(rows, "row_id long, run_tag string, model string, file_path string, line_no int, truth string, pred string")
    catalog = spark.createDataFrame([(1, "1"), (2, "None")], "code int, label string")
    roster = spark.createDataFrame([("a", 2), ("b", 1)], "model string, model_pos int")
    enc = {r.label: r.code for r in labels.label_encoding(scored, catalog, roster).collect()}
    assert enc == {"1": 1, "zz": 3, "yy": 4, "ww": 5}


labels_st = st.sampled_from(["A", "B", "C", "None", "a ", "Z"])
