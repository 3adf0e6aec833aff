"""Edge-case rules: denominators with failures, finish status, routing, prompts, payloads, empty input.

Texts, model names and responses below are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from intentarena.operators import costs, planning, responses

CALL_SCHEMA = "call_id bigint, run_tag string, sample_id bigint, model string, stage string, text string, groundtruth_intent string, attempt int, sent_at timestamp, logged_at timestamp, http_status int, error string, body string"


def _usage(p, c, lat):
    u = {"prompt_tokens": p, "completion_tokens": c, "prompt_price_unit": "0.000001", "prompt_unit_price": "2.5", "completion_price_unit": "0.000001", "completion_unit_price": "10", "latency": lat}
    return "data: " + json.dumps({"event": "node_finished", "data": {"node_type": "llm", "outputs": {"usage": u}}}) + "\n\n"


def _fin(status="succeeded"):
    return "data: " + json.dumps({"event": "workflow_finished", "data": {"status": status, "outputs": {"answer": '{"intent":"A"}'}}}) + "\n\n"


def test_cost_statistics_count_failures(spark):
    rows = [
        (1, "t", 1, "m", "s", "x", "A", 1, None, None, 200, None, _usage(300, 40, 1.2) + _fin()),
        (2, "t", 2, "m", "s", "x", "A", 1, None, None, 200, None, _usage(340, 60, 0.8) + _fin("failed")),
        (3, "t", 3, "m", "s", "x", "A", 1, None, None, 200, None, "data: {\"event\":\"workflow_started\"}\n\n"),
        (4, "t", 4, "m", "s", "x", "A", 1, None, None, 500, "boom", "oops"),
    ]
    digest = responses.call_digest(spark.createDataFrame(rows, CALL_SCHEMA))
    r = costs.cost_summary(digest).collect()[0]
    got = [r[c] for c in costs.SUMMARY_STATISTICS]
    assert got == pytest.approx([0.0016, 0.001, 0.0026, 0.0004, 0.00025, 0.00065, 0.5, 0.5, 2, 640, 100, 160, 25])
    per = {x.call_id: x for x in costs.per_call_costs(digest).collect()}
    assert set(per) == {1, 2, 3}
    assert per[3].prompt_price_unit is None and per[3].prompt_tokens == 0 and per[3].latency_sec == 0.0


ROUTES = [(1, "is", "gpt-4o", "gpt-4o"), (2, "is", "gpt-4o-mini", "gpt-4o-mini"), (4, "contains", "gemini-2.0-flash", "gemini-2.0-flash"), (7, "contains", "o1", "o1")]


def test_routing_first_matching_rule(spark):
    rules = spark.createDataFrame(ROUTES, "priority int, op string, value string, target string")
    names = ["gpt-4o-mini", "gpt-4o-2024", "gemini-2.0-flash-lite", "o1-mini", "o1-gemini-2.0-flash", "GPT-4O"]
    calls = spark.createDataFrame([(n,) for n in names], "model string")
    got = {r.model: (r.routed_model, r.rule_priority) for r in planning.model_routing(calls, rules).collect()}
    assert got == {
        "gpt-4o-mini": ("gpt-4o-mini", 2),
        "gpt-4o-2024": (None, None),
        "gemini-2.0-flash-lite": ("gemini-2.0-flash", 4),
        "o1-mini": ("o1", 7),
        "o1-gemini-2.0-flash": ("gemini-2.0-flash", 4),
        "GPT-4O": (None, None),
    }


def _catalog(spark):
    rows = [(1, "看{吞吐}量", "d1", ["ex {count}"], "看 {吞吐} 量"), (2, "None", "none of them", ["x"], "None")]
    return spark.createDataFrame(rows, "code int, label string, description string, examples array<string>, prompt_label string")


def test_prompts_insert_values_literally(spark):
    catalog = _catalog(spark)
    plan = spark.createDataFrame([(1, "m", "t {text} \"q\"", "A", "verify_dataset"), (1, "n", "t {text} \"q\"", "A", "verify_dataset")], "sample_id long, model string, text string, groundtruth_intent string, stage string")
    prompts = [r.prompt for r in planning.classification_prompts(plan, catalog).collect()]
    assert prompts[0] == prompts[1]
    assert prompts[0].count('t {text} "q"') == 1 and "看{吞吐}量" in prompts[0] and "d1" in prompts[0] and "None" in prompts[0]
    gen = planning.generation_prompts(planning.generation_plan(catalog, 7, 2), catalog).collect()
    assert len(gen) == 4
    for r in gen:
        assert "7" in r.prompt and "看 {吞吐} 量" in r.prompt and "ex {count}" in r.prompt and "none of them" in r.prompt


def test_payload_round_trip(spark):
    text = '含 "引號", 逗號\n與換行'
    plan = spark.createDataFrame([(1, "m", text, "A", "verify_dataset")], "sample_id long, model string, text string, groundtruth_intent string, stage string")
    body = json.loads(planning.request_payloads(plan).first().payload)
    assert body == {"query": text, "inputs": {"stage": "verify_dataset", "model": "m", "text": text}, "response_mode": "streaming", "user": "verifier_bot", "auto_generate_name": False}


def test_plan_ids_are_stable(spark):
    catalog = _catalog(spark)
    a = {(r.batch, r.code): r.request_id for r in planning.generation_plan(catalog, 5, 2).collect()}
    b = {(r.batch, r.code): r.request_id for r in planning.generation_plan(catalog, 5, 2).collect()}
    assert a == b and len(set(a.values())) == 4


def test_validation_flags_without_truncating(spark):
    calls = spark.createDataFrame(
        [(1, None, "m", "x" * 201), (2, "s" * 49, "m" * 49, "ok"), (3, "verify_dataset", "m", "ok"), (3, "verify_dataset", "m", "ok")],
        "call_id long, stage string, model string, text string",
    )
    got = {r.call_id: (list(r.violations), r.valid) for r in planning.request_validation(calls).collect()}
    assert got == {1: (["stage_missing", "text_too_long"], False), 2: (["stage_too_long", "model_too_long"], False), 3: ([], True)}
    assert calls.filter(F.length("text") == 201).count() == 1
