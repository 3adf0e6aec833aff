"""Runs within providers' limits, the HTTP backend, and topping up the dataset. Services and rows are made up for the tests."""

import io
import json
import os
import threading
import time

import pytest
from pyspark.sql import functions as F
from intentarena.plans import runs

FINISH = "data: " + json.dumps({"event": "workflow_finished", "data": {"outputs": {"answer": "x"}}})
ESCAPED = FINISH.replace("workflow_finished", "workflow\\u005ffinished")


@pytest.fixture()
def roster(spark):
    rows = [("m1", 0, "p", "classifier"), ("m2", 1, "q", "classifier"), ("m3", 2, "q", "classifier"), ("w", None, "r", "writer")]
    return spark.createDataFrame(rows, "model string, model_pos int, provider string, role string")


def _clean(spark, n):
    return spark.range(n).select(F.col("id").alias("sample_id"), F.concat(F.lit("text "), F.col("id") % 7).alias("text"), F.lit("A").alias("intent_type"))


def _counting_backend(folder):
    """Logs the begin and end of each call to a file of its own; some requests need two calls, some never finish."""

    def backend(request_id, payload):
        begun = time.time()
        tries = len([name for name in os.listdir(folder) if name.startswith(request_id)])
        time.sleep(0.02)
        model = json.loads(payload)["inputs"]["model"]
        with open(f"{folder}/{request_id}-{tries}-{begun}", "w") as log:
            log.write(f"{model} {begun} {time.time()}")
        kind = int(request_id[:4], 16) % 10
        if kind == 0 or (kind == 1 and tries == 0):
            return (500, "busy", "") if kind else (200, None, "data: {}\n")
        return 200, None, iter(["event: x\n", FINISH])

    return backend


class _Response(io.BytesIO):
    status = 200


def test_labels_are_topped_up_to_the_same_number(spark, roster, scratch):
    catalog = spark.createDataFrame([(0, "None", "", [], ""), (1, "A", "", [], ""), (2, "B", "", [], "")], "code int, label string, description string, examples array<string>, prompt_label string")
    clean = spark.createDataFrame([("A",)] * 12 + [("B",)] * 10 + [("b",)] * 20, "intent_type string")

    def writer(request_id, payload):
        inputs = json.loads(payload)["inputs"]
        if inputs["intent_type"] == "B":
            raise ConnectionError("no route")
        answer = json.dumps([{"intent": "x", "text": f"{request_id} {i}"} for i in range(int(inputs["generate_count"]))])
        return 200, None, "data: " + json.dumps({"event": "workflow_finished", "data": {"outputs": {"answer": answer}}})

    run = lambda n: sorted(map(tuple, runs.top_up_dataset(clean, catalog, roster, writer, f"{scratch}/dataset", f"{scratch}/{n}").collect()))
    assert run(1) == [(0, "None", 0, 12, 3), (2, "B", 10, 2, 1)]
    assert spark.read.parquet(f"{scratch}/dataset").groupBy("intent_type").count().collect() == [("None", 15)]
    assert run(2) == [(1, "A", 12, 3, 1), (2, "B", 10, 5, 1)]
    assert [r.code for r in runs.top_up_dataset(clean, catalog, roster, writer, f"{scratch}/dataset", f"{scratch}/3", target=11).collect()] == [2]
