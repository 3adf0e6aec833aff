"""Forecasts, call settings, repaired and published files, resent and continuous runs.

The rows and backends below are made up for the tests.
"""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from intentarena import jobs
from intentarena.operators import dataset, planning, responses
from intentarena.plans import runs
from intentarena.schemas import GEN_CALLS, INTENT_SAMPLES, RESULT_ROWS
from intentarena.sources import files

CATALOG = "code int, label string, description string, examples array<string>, prompt_label string"
ROSTER = "model string, model_pos int, provider string, role string, params map<string,double>"


def stream_body(answer):
    return f"data: {json.dumps({'event': 'workflow_finished', 'data': {'outputs': {'answer': answer}}}, ensure_ascii=False)}\n\n"


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame([(0, "None", "", [], ""), (1, "A", "", [], ""), (2, "B", "", [], "")], CATALOG)


@pytest.fixture()
def roster(spark):
    rows = [("m1", 0, "p", "classifier", {"temperature": 0.9}), ("m2", 1, "q", "classifier", {}), ("w2", None, "p", "writer", {}), ("w1", None, "r", "writer", {"temperature": 0.5, "top_p": 1.0})]
    return spark.createDataFrame(rows, ROSTER)


def test_shifted_fields_are_put_back(spark, scratch):
    rows = [
        (1, "x/verify_dataset/0.9/m/result.csv", 2, "m", "plain", "A", None, None),
        (2, "x/verify_dataset/0.9/m/result.csv", 3, "m", "one", " two", "A", ["B"]),
        (3, "x/verify_dataset/0.5/m/result.csv", 4, "m", "", None, "c ", ["d", None, "B"]),
        (4, "elsewhere/result.csv", 5, "", "no tag", "A", "B", []),
    ]
    fixed = runs.repair_predictions(spark.createDataFrame(rows, RESULT_ROWS), scratch)
    assert sorted(map(tuple, fixed.collect())) == [
        (1, "0.9", "m", "plain", "A", None, False),
        (2, "0.9", "m", "one, two", "A", "B", True),
        (3, "0.5", "m", ",,c ,d", None, "B", True),
        (4, "", "", "no tag", "A", "B", False),
    ]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_repaired_rows_hold_the_same_line(spark, data_root, folder, scratch):
    source = spark.read.schema(RESULT_ROWS).parquet(f"{data_root}/{folder}/result_rows.parquet")
    line = lambda *fields: ",".join(f or "" for f in fields)
    before = {r.row_id: line(r.text, r.predict_intent, r.groundtruth_intent, *(r.overflow or [])) for r in source.collect()}
    fixed = jobs.stored_predictions_repair(spark, f"{data_root}/{folder}", scratch).collect()
    assert {r.row_id: line(r.text, r.predict_intent, r.groundtruth_intent) for r in fixed} == before
    assert len(fixed) == len(before)


def test_published_files_keep_every_character(spark, catalog, scratch):
    texts = ['a,b "c" \\ \\" d', "one\r\ntwo\rthree\nfour five\x0bsix\x85seven", "請　協助 🙂", "null", "NA", "None", '"', "\\", "same", "same", ",", "''", "#x"]
    rows = [(i, "f", i, ["A", "B", "unknown", "null"][i % 4], t, None, None) for i, t in enumerate(texts)]
    clean = dataset.clean_dataset(spark.createDataFrame(rows, INTENT_SAMPLES))
    started = datetime.now(timezone.utc).replace(tzinfo=None) - timedelta(seconds=2)
    back = runs.publish_dataset(clean, catalog, scratch).collect()
    codes = {"A": 1, "B": 2}
    assert Counter((r.code, r.intent_type, r.text) for r in back) == Counter((codes.get(r[3], 0), r[3], r[4]) for r in rows)
    assert all(started < r.generated_at < started + timedelta(minutes=5) for r in back)
    runs.publish_dataset(clean, catalog, scratch)
    assert files.read_dataset_files(spark, f"{scratch}/*/*.csv", zone="UTC").count() == 2 * len(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_published_dataset_equals_the_clean_one(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    samples = spark.read.schema(INTENT_SAMPLES).parquet(f"{root}/intent_samples.parquet")
    back = Counter((r.intent_type, r.text) for r in jobs.dataset_files_publish(spark, root).collect())
    assert back == Counter((r.intent_type, r.text) for r in dataset.clean_dataset(samples).collect())


def test_call_settings_follow_the_serving_model(spark, roster):
    rules = spark.createDataFrame([(1, "is", "m1", "m1"), (2, "contains", "m2", "m2")], "priority int, op string, value string, target string")
    calls = [(1, "0.9", "m1", "verify_dataset"), (1, "0.9", "m1", "verify_dataset"), (2, "0.5", "m1", None), (3, "x", "m1", ""), (4, "0.9", "my-m2", "v"), (5, "0.50", "m1", "gen_dataset"), (6, "1", "other", "v")]
    got = planning.effective_call_settings(spark.createDataFrame(calls, "call_id long, run_tag string, model string, stage string"), rules, roster)
    assert sorted(map(tuple, got.collect())) == [
        (1, "0.9", "classify", "m1", "p", 0.9, None, None, None, True),
        (2, "0.5", "classify", "m1", "p", 0.9, None, None, None, False),
        (3, "x", "classify", "m1", "p", 0.9, None, None, None, None),
        (4, "0.9", "classify", "m2", "q", None, None, None, None, None),
        (5, "0.50", "generate", "w1", "r", 0.5, 1.0, None, None, True),
        (6, "1", "classify", None, None, None, None, None, None, None),
    ]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_forecast_adds_up_the_mean_of_similar_calls(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    band = lambda text: sum(len(text) > top for top in (20, 50, 100, 200))
    texts = {r.call_id: r.text for r in spark.read.parquet(f"{root}/verify_calls.parquet").select("call_id", "text").collect()}
    earlier = {}
    for r in jobs.per_call_costs(spark, root).collect():
        earlier.setdefault(r.model, []).append((band(texts[r.call_id]), float(r.prompt_cost_usd + r.completion_cost_usd)))
    want = {}
    for r in jobs.classification_plan(spark, root).collect():
        costs = earlier.get(r.model, [])
        near = [c for b, c in costs if b == band(r.text)] or [c for _, c in costs]
        n, total = want.get(r.model, (0, 0.0))
        want[r.model] = (n + 1, total + sum(near) / len(near) if near else None)
    got = {r.model: (r.requests, r.forecast_usd) for r in jobs.verification_cost_forecast(spark, root).collect()}
    assert got == {m: (n, None if usd is None else pytest.approx(usd)) for m, (n, usd) in want.items()}


def test_unfinished_generation_is_sent_again_as_logged(spark, catalog, scratch):
    at = lambda minute: datetime(2026, 1, 1, 0, minute)
    rows = [
        (1, "t", "done", "gen_dataset", "5", "A", "q", "w", at(1), None, "reset", None),
        (2, "t", "done", "gen_dataset", "5", "A", "q", "w", at(2), 200, None, stream_body("x")),
        (3, "t", "failed", "gen_dataset", " 5", "A", "old", "w", at(1), 500, "e", None),
        (4, "t", "failed", None, " 5", None, "new", "w", at(3), 200, None, "data: {}\n\n"),
        (5, "t", "hangs", "gen_dataset", "2", "B", "q", "w", at(1), None, "e", None),
    ]
    log, store = f"{scratch}/log", f"{scratch}/dataset"
    spark.createDataFrame(rows, GEN_CALLS).write.parquet(log)

    def backend(request_id, payload):
        if json.loads(payload)["inputs"]["conversation_uid"] == "hangs":
            raise TimeoutError("no data")
        return 200, None, stream_body("first\nsecond")

    sent = {r.conversation_uid: json.loads(r.payload) for r in runs.resend_generation(log, catalog, backend, store, f"{scratch}/1").collect()}
    assert set(sent) == {"failed", "hangs"}
    assert sent["failed"] == {
        "query": "new",
        "inputs": {"conversation_uid": "failed", "stage": None, "generate_count": " 5", "intent_type": None},
        "response_mode": "streaming",
        "user": "trigger_bot",
        "files": [],
        "auto_generate_name": True,
    }
    assert sorted(r.text for r in spark.read.parquet(store).collect()) == ["first", "second"]
    assert [r.conversation_uid for r in runs.resend_generation(log, catalog, backend, store, f"{scratch}/2").collect()] == ["hangs"]
    assert spark.read.parquet(log).count() == len(rows) + 3


def test_answers_are_read_alike_with_and_without_usage(spark):
    bodies = [stream_body('{"intent": "A"}'), stream_body("[]"), stream_body("no JSON"), stream_body('[{"intent": 7}]'), "data: {}\n\n", None]
    calls = spark.createDataFrame([(i, status, body) for i, body in enumerate(bodies) for status in (200, 500, None)], "call_id long, http_status int, body string")
    columns = ["call_id", "status", "answer", "predict_intent", "parse_status"]
    full = responses.digest_rows(calls).where("status != 'unfinished'").select(columns)
    light = responses.answer_rows(calls).where("status != 'unfinished'").select(columns)
    assert sorted(map(str, full.collect())) == sorted(map(str, light.collect())) and light.count() == 16
