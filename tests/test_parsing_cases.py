"""Hand-written answers, event streams and labels with known outcomes.

All texts below are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from intentarena.functions.text import normalize_label, strip_code_fence, ustrip
from intentarena.operators import responses


def _sse(*events, raw_lines=()):
    lines = [f"data: {json.dumps(e, ensure_ascii=False)}" for e in events] + list(raw_lines)
    return "event: ping\n\n" + "\n\n".join(lines) + "\n\n"


def _finish(answer):
    return {"event": "workflow_finished", "data": {"status": "succeeded", "outputs": {"answer": answer}}}


def _calls(spark, bodies, status=200):
    rows = [(i + 1, "0.9", i + 1, "m", "verify_dataset", "t", "A", 1, None, None, status, None, b) for i, b in enumerate(bodies)]
    schema = "call_id bigint, run_tag string, sample_id bigint, model string, stage string, text string, groundtruth_intent string, attempt int, sent_at timestamp, logged_at timestamp, http_status int, error string, body string"
    return spark.createDataFrame(rows, schema)


ANSWERS = [
    ('{"intent":"A"}', "A", "ok"),
    ('```json\n{"intent":"A"}\n```', "A", "ok"),
    ('  \n```\n{"intent":"A"}\n```  ', "A", "ok"),
    ('[{"intent":"A"},{"intent":"B"}]', "A", "ok"),
    ('{"intent":"A","intent":"B"}', "B", "ok"),
    ('{"reason":"x"}', "None", "no_intent"),
    ('{"intent":null}', "None", "no_intent"),
    ("{'intent':'A'}", "None", "invalid_json"),
    ('{"intent":"A"} thanks', "None", "invalid_json"),
    ('Sure:\n```json\n{"intent":"A"}\n```', "None", "invalid_json"),
    ("", "None", "invalid_json"),
    ("[]", "None", "wrong_shape"),
    ("12", "None", "wrong_shape"),
    ('"A"', "None", "wrong_shape"),
    ("[1]", "None", "wrong_shape"),
    ('{"intent":12}', "12", "ok"),
    ('{"intent":true}', "true", "ok"),
    ('{"intent":" A "}', " A ", "ok"),
    ('{"intent":NaN}', "None", "invalid_json"),
]


def test_classifier_answers(spark):
    calls = _calls(spark, [_sse(_finish(a)) for a, _, _ in ANSWERS])
    got = {r.call_id: (r.predict_intent, r.parse_status) for r in responses.answer_intents(calls).collect()}
    for i, (answer, pred, status) in enumerate(ANSWERS):
        assert got[i + 1] == (pred, status), answer


def test_event_rules(spark):
    usage = {"event": "node_finished", "data": {"node_type": "llm", "outputs": {"usage": {"prompt_tokens": "300", "completion_tokens": 40, "prompt_price_unit": "0.000001", "prompt_unit_price": "2.5", "completion_price_unit": 0.000001, "completion_unit_price": "10", "latency": 1.2}}}}
    other = {"event": "node_finished", "data": {"node_type": "start", "outputs": {}}}
    late = {"event": "node_finished", "data": {"node_type": "llm", "outputs": {"usage": {"prompt_tokens": 999}}}}
    bodies = [
        _sse(other, usage, _finish('{"intent":"A"}'), late),
        _sse(usage, raw_lines=['data:{"event":"workflow_finished"}', 'data: {"event":"workflow_fin', "data: [1,2]"]),
        None,
        _sse({"event": "node_finished", "data": {"node_type": "llm", "outputs": {}}}, _finish("x")),
        "data: {\"event\":\"workflow_finished\",\"data\":{\"outputs\":{\"answer\":\"{\\\"intent\\\":\\\"B\\\"}\"}}}\r\ndata: {\"event\":\"message_end\"}\r\n",
        _sse({"event": 7, "data": {"node_type": ["llm"]}}),
    ]
    calls = _calls(spark, bodies)
    status = {r.call_id: r.status for r in responses.status_table(calls).collect()}
    assert status == {1: "finished", 2: "unfinished", 3: "unfinished", 4: "finished", 5: "finished", 6: "unfinished"}
    evts = responses.event_lines(calls)
    assert {r.call_id: r.cnt for r in evts.groupBy("call_id").agg(F.count("*").alias("cnt")).collect()} == {1: 4, 2: 1, 4: 2, 5: 2, 6: 1}
    odd = evts.filter("call_id = 6").first()
    assert odd.event is None and odd.node_type is None
    kept = {(r.call_id, r.pos) for r in responses.events_until_finish(calls).collect()}
    assert (1, 3) not in kept and (1, 2) in kept
    use = {(r.call_id, r.pos): r for r in responses.llm_usage_events(calls).collect()}
    assert set(use) == {(1, 1), (2, 0), (4, 0)}
    assert use[(1, 1)].prompt_tokens == 300 and use[(1, 1)].completion_tokens == 40
    assert use[(4, 0)].prompt_tokens == 0 and use[(4, 0)].latency == 0.0
    preds = {r.call_id: (r.predict_intent, r.parse_status) for r in responses.predictions(calls).collect()}
    assert preds[2] == ("None", "unfinished") and preds[3] == ("None", "unfinished") and preds[5] == ("B", "ok")


def test_failed_calls_have_no_prediction(spark):
    calls = _calls(spark, [_sse(_finish('{"intent":"A"}'))], status=500).unionByName(
        _calls(spark, [None], status=None).withColumn("call_id", F.lit(9).cast("bigint"))
    )
    assert responses.predictions(calls).count() == 0
    st = {r.call_id: r.status for r in responses.status_table(calls).collect()}
    assert st == {1: "http_error", 9: "transport_error"}


def test_two_model_events_charge_own_tokens_and_running_totals(spark):
    def u(p, c, lat):
        return {"event": "node_finished", "data": {"node_type": "llm", "outputs": {"usage": {"prompt_tokens": p, "completion_tokens": c, "prompt_price_unit": "0.000001", "prompt_unit_price": "2.5", "completion_price_unit": "0.000001", "completion_unit_price": "10", "latency": lat}}}}

    calls = _calls(spark, [_sse(u(100, 10, 0.5), u(200, 20, 0.7), _finish('{"intent":"A"}'))])
    d = responses.call_digest(calls).collect()[0]
    assert (d.prompt_tokens, d.completion_tokens, d.latency_sec) == (300, 30, 0.7)
    assert float(d.prompt_cost_usd) == 0.00075 and float(d.completion_cost_usd) == 0.0003
    assert float(d.cumulative_prompt_cost_usd) == 0.001 and float(d.cumulative_completion_cost_usd) == 0.0004


def test_strip_and_labels(spark):
    df = spark.createDataFrame(
        [("　 a b\t\n",), ("NA",), (" NA ",), (None,), ("",), ("\x1cx\x1f",), ("```json\n[1]\n```",)], "s string"
    )
    got = [tuple(r) for r in df.select(ustrip(F.col("s")), normalize_label(F.col("s")), strip_code_fence(F.col("s"))).collect()]
    assert got[0] == ("a b", "a b", "a b")
    assert got[1][1] == "None" and got[2][1] == "NA"
    assert got[3][1] == "None" and got[4][1] == "None"
    assert got[5][0] == "x"
    assert got[6][2] == "[1]"


GENERATED = [
    ('[{"intent":"B","text":"x"},{"text":" y "}]', [("A", "x"), ("A", "y")]),
    ('{"text":"x\\ny"}', [("A", "x"), ("A", "y")]),
    ('[{"intent":"A"},{"text":"x"}]', [("A", "x")]),
    ("x\n\ny", [("A", "x"), ("A", "y")]),
    ('{"text":"{\\"intent\\":\\"B\\",\\"text\\":\\"x\\"}"}', [("B", "x")]),
    ('{"text":"12"}', [("A", "12")]),
    ("12", [("A", "12")]),
    ("[]", []),
    ("", []),
    ('```json\n[{"intent":"A","text":"z"}]\n```', [("A", "z")]),
]
