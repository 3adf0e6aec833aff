"""Usage fields that aren't plain numbers; the event lines are made up for the test."""

import json

import pytest

from intentarena.operators import costs, responses
from intentarena.schemas import VERIFY_CALLS


def _calls(spark, usages):
    lines = [json.dumps({"event": "node_finished", "data": {"node_type": "llm", "outputs": {"usage": u}}}) for u in usages]
    values = {"run_tag": "t", "model": "m", "attempt": 1, "http_status": 200}
    rows = [tuple({**values, "call_id": i, "sample_id": i, "body": f"data: {line}\n"}.get(c) for c in VERIFY_CALLS.names) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, VERIFY_CALLS)


@pytest.mark.parametrize(
    "value, tokens, latency",
    [("NaN", 0, 0.0), ("Infinity", 0, 0.0), ("7.0", 7, 7.0), (12.0, 12, 12.0), (99999999999, 99999999999, 99999999999.0), ("1e300", 0, 1e300), ("x", 0, 0.0), (None, 0, 0.0)],
)
def test_usage_value(spark, value, tokens, latency):
    usage = {"prompt_tokens": value, "latency": value, "prompt_price_unit": "0.001", "prompt_unit_price": "2"}
    calls = _calls(spark, [usage, {"prompt_tokens": 5, "latency": 1.5}])
    first, other = sorted(responses.llm_usage_events(calls).collect())
    assert (first.prompt_tokens, first.latency) == (tokens, latency)
    assert (other.prompt_tokens, other.latency) == (5, 1.5)
    digest = responses.call_digest(calls)
    assert {r.call_id: r.prompt_tokens for r in digest.collect()} == {0: tokens, 1: 5}
    assert costs.cost_summary(digest).first().total_prompt_tokens == tokens + 5
    assert responses.running_token_totals(calls).count() == 2
