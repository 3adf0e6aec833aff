"""Smaller verification runs: stated errors hold, and estimates equal plain arithmetic. All results are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from intentarena import jobs
from intentarena.operators import comparison, responses, sampling
from intentarena.sources.tables import Tables

LATEST = "sample_id long, model string, pred string, truth string"


@pytest.fixture(scope="module")
def outcome(spark):
    """200 models classify 4,000 samples; answers on every fourth sample are mostly wrong, and earlier models were split there."""
    samples = spark.range(4000).select(F.col("id").alias("sample_id"), (F.col("id") % 4 == 0).alias("hard"))
    earlier = samples.where("sample_id % 10 > 0").select("sample_id", "hard", F.explode(F.array(F.lit("a"), F.lit("b"))).alias("model"))
    earlier = earlier.select("sample_id", "model", F.when(F.col("hard") & (F.col("model") == "b"), "Y").otherwise("X").alias("pred"), F.lit("X").alias("truth"))
    plan = samples.join(spark.range(200).select(F.concat(F.lit("m"), "id").alias("model")))
    luck = F.pmod(F.xxhash64(F.lit("luck"), "sample_id", "model"), F.lit(1000)) / 1000
    plan = plan.select("sample_id", "model", F.lit("X").alias("truth"), F.when(luck < F.when(F.col("hard"), 0.4).otherwise(0.97), "X").otherwise("Y").alias("pred"))
    chosen, rates = sampling.sample_requests(plan, earlier, margin=0.03)
    full = plan.groupBy("model").agg(F.avg((F.col("pred") == F.col("truth")).cast("int")).alias("full"))
    return chosen, sampling.sampled_accuracy(chosen, rates).join(full, "model").collect()


def test_stated_errors_hold(outcome):
    rows = outcome[1]
    assert len(rows) == 200
    within = sum(r.low <= r.full <= r.high for r in rows) / len(rows)
    assert within >= 0.91  # 95 % promised; 200 models leave an error of 1.5 %
    assert all(r.high - r.low < 2 * 0.04 for r in rows)
    # A plain random sample needs about 530 of the 4,000 requests for an error of 0.03.
    assert all(r.planned == 4000 and r.answered < 450 for r in rows)


def test_models_share_samples(outcome):
    assert outcome[0].select("sample_id").distinct().count() < 450


def test_estimate_equals_plain_arithmetic(spark):
    rates = spark.createDataFrame([("m", "agreed", 100, 0.1), ("m", "split", 50, 0.1), ("n", "agreed", 9, 1.0), ("n", "split", 5, 1.0)], sampling.RATES)
    rows = [("m", "agreed", "X", "X")] * 9 + [("m", "agreed", None, "X")] + [("m", "split", "X", "X")] * 2 + [("m", "split", "Y", "X")] * 3 + [("n", "agreed", "X", "X")] * 9
    got = {r.model: r for r in sampling.sampled_accuracy(spark.createDataFrame(rows, "model string, band string, pred string, truth string"), rates).collect()}
    error = 0
    for size, n, right in ((100, 10, 9), (50, 5, 2)):
        p = (right + 1) / (n + 2)
        error += (size / 150) ** 2 * (1 - n / size) * p * (1 - p) / (n - 1)
    error = 1.959964 * math.sqrt(error)
    m = got["m"]
    assert (m.planned, m.answered) == (150, 15)
    assert (m.accuracy, m.low, m.high) == pytest.approx((110 / 150, 110 / 150 - error, min(1, 110 / 150 + error)))
    assert (got["n"].answered, got["n"].accuracy, got["n"].low, got["n"].high) == (9, None, None, None)


def test_rates_reach_the_margin_with_least_requests():
    sizes, right = [70_000, 30_000], [0.95, 0.6]
    rates = sampling.drawing_rates(sizes, right, 0.02)

    def error(drawn):
        return 1.959964 * math.sqrt(sum(n * p * (1 - p) * (1 / r - 1) for n, p, r in zip(sizes, right, drawn))) / 100_000

    sent = sum(n * r for n, r in zip(sizes, rates))
    assert error(rates) == pytest.approx(0.02, rel=1e-6)
    for step in range(1, 100):  # any other split of as many requests is less exact
        other = [sent * step / 100 / sizes[0], sent * (1 - step / 100) / sizes[1]]
        assert error(other) >= 0.02 * (1 - 1e-6)
    assert sampling.drawing_rates([20, 5], [0.5, 0.9], 0.02) == [1.0, 1.0]


def test_odd_rows(spark):
    latest = spark.createDataFrame([(1, "a", None, "X"), (1, "b", "X", "X"), (2, "a", "X", None), (2, "b", "X", None), (3, "a", "X", "X"), (None, "a", "X", "X")], LATEST)
    assert {r.sample_id: r.band for r in sampling.disagreement_bands(latest).collect()} == {1: "split", 2: "agreed", 3: "unknown", None: "unknown"}
    plan = spark.createDataFrame([(1, "m"), (1, "m"), (7, "m"), (None, "m"), (2, None)], "sample_id long, model string")
    chosen, rates = sampling.sample_requests(plan, latest)
    assert sorted(map(tuple, chosen.collect())) == [(1, "m", "split"), (1, "m", "split"), (7, "m", "unknown")]
    none, rates = sampling.sample_requests(plan.limit(0), latest.limit(0))
    assert none.count() == 0 and sampling.sampled_accuracy(none.select("model", "band", F.lit("X").alias("pred"), F.lit("X").alias("truth")), rates).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_jobs_sample_the_dataset_and_the_log(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    whole = jobs.classification_plan(spark, root).select("sample_id", "model")
    part = jobs.verification_sample_plan(spark, root).select("sample_id", "model")
    assert part.exceptAll(whole).isEmpty() and 0 < part.count() <= whole.count()
    run = comparison.latest_predictions(responses.call_digest(Tables(spark, root).verify_calls), Tables(spark, root).model_roster).where("run_tag = '0.9'")
    right = {}
    for r in run.collect():
        right.setdefault(r.model, []).append(r.pred == r.truth and r.truth is not None)
    found = jobs.sampled_run_accuracy(spark, root).collect()
    assert {r.model for r in found} == set(right)
    for r in found:
        assert r.planned == len(right[r.model]) and r.whole_accuracy == pytest.approx(sum(right[r.model]) / r.planned)
        assert r.answered <= r.planned and r.low <= r.accuracy <= r.high
