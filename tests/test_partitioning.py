"""Results do not depend on how the call log is partitioned or ordered."""

import pytest
from pyspark.sql import functions as F

from intentarena.operators import costs, responses
from tests.compare import data_dir


@pytest.mark.parametrize("parts", [1, 7])
def test_summary_and_predictions_ignore_partitioning(spark, parts):
    calls = spark.read.parquet(f"{data_dir('odd')}/verify_calls.parquet")
    shuffled = calls.repartition(parts, F.xxhash64("call_id", F.lit(parts))).sortWithinPartitions(F.rand(parts))
    base = responses.call_digest(calls)
    other = responses.call_digest(shuffled)
    assert sorted(map(tuple, costs.cost_summary(base).collect())) == sorted(map(tuple, costs.cost_summary(other).collect()))
    cols = ["call_id", "predict_intent", "parse_status", "prompt_cost_usd", "completion_cost_usd", "latency_sec"]
    assert sorted(map(tuple, base.select(*cols).collect())) == sorted(map(tuple, other.select(*cols).collect()))
