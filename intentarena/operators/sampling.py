"""Smaller verification runs: only as many requests as an accuracy with a stated error needs.

Earlier runs show where models disagree, and there a new run learns most. Each
sample belongs to a band: the models agreed on it, they were split, or fewer
than two classified it. Requests are drawn by band, with more from bands whose
earlier answers were less certain, and the bands' results are weighted by size.
A request is drawn if a hash of its sample id is low enough, so drawing needs
no sort, and models classify largely the same samples.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentarena.functions.plan import collect_small

Z95 = 1.959964
# Requests expected from each band of a model; smaller bands are sent whole.
LEAST = 30
# A new model may err where earlier ones agreed, so no band is taken for more certain than this.
LEAST_WRONG = 0.05
RATES = "model string, band string, size long, rate double"


def disagreement_bands(latest: DataFrame) -> DataFrame:
    """sample_id, its band and how many of its answers in ``latest`` were right (``right`` of ``answers``)."""
    seen = latest.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if(F.col("pred") == F.col("truth")).alias("right"),
        F.min("model").eqNullSafe(F.max("model")).alias("alone"),
        (F.min("pred").eqNullSafe(F.max("pred")) & (F.count("pred") == F.count(F.lit(1)))).alias("same"),
    )
    band = F.when(F.col("alone"), "unknown").when(F.col("same"), "agreed").otherwise("split")
    return seen.select("sample_id", band.alias("band"), "answers", "right")


def drawing_rates(sizes: list[int], right: list[float], margin: float) -> list[float]:
    """Share of each band to draw so that the accuracy is known within ``margin`` (95 %) at the least number of requests.

    ``right`` is the share of right answers expected in each band. Bands get
    requests in proportion to size and spread, up to all that they have.
    """
    spread = [math.sqrt(p * (1 - p)) for p in right]
    total = sum(sizes)

    def rates(pull: float) -> list[float]:
        return [min(1.0, max(pull * s, LEAST / n)) for n, s in zip(sizes, spread)]

    def variance(drawn: list[float]) -> float:
        return sum(n * s * s * (1 / r - 1) for n, s, r in zip(sizes, spread, drawn)) / total**2

    low, high = 0.0, 1 / min(spread)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if variance(rates(middle)) > (margin / Z95) ** 2 else (low, middle)
    return rates(high)


def sample_requests(plan: DataFrame, latest: DataFrame, margin: float = 0.02, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The requests of ``plan`` to send, and the rates by which they were drawn.

    ``plan`` has one row for each sample_id and model; ``latest`` has the
    predictions of earlier runs (sample_id, model, pred, truth). The first
    result is ``plan`` with the column band, less the requests not drawn. The
    second has model, band, size (requests planned) and rate. Without earlier
    results every sample is in one band. Requests without a sample_id or model are left out.
    """
    if not 0 < margin < 1:
        raise ValueError("margin must lie between 0 and 1")
    spark = plan.sparkSession
    bands = disagreement_bands(latest)
    shares = bands.groupBy("band").agg((F.sum("right") / F.sum("answers")).alias("right")).collect()  # one row for each band
    expected = {r.band: min(max(r.right, LEAST_WRONG), 1 - LEAST_WRONG) for r in shares}
    planned = plan.where("sample_id is not null and model is not null").join(bands.select("sample_id", "band"), "sample_id", "left")
    planned = planned.withColumn("band", F.coalesce("band", F.lit("unknown")))
    sizes: dict[str, list] = {}
    for r in collect_small(planned.groupBy("model", "band").agg(F.count(F.lit(1)).alias("size"))):
        sizes.setdefault(r.model, []).append((r.band, r["size"]))
    rates = []
    for model, own in sizes.items():
        drawn = drawing_rates([n for _, n in own], [expected.get(band, 0.5) for band, _ in own], margin)
        rates += [(model, band, n, rate) for (band, n), rate in zip(own, drawn)]
    rates = spark.createDataFrame(rates, RATES)
    place = F.pmod(F.xxhash64(F.lit(seed), "sample_id"), F.lit(1 << 40)) / float(1 << 40)
    chosen = planned.join(F.broadcast(rates.select("model", "band", "rate")), ["model", "band"]).where(place < F.col("rate"))
    return chosen.select(*plan.columns, "band"), rates


def sampled_accuracy(results: DataFrame, rates: DataFrame) -> DataFrame:
    """Each model's accuracy over all planned requests, judged by those drawn.

    ``results`` has model, band, pred and truth of the drawn requests that were
    answered. Returns model, planned, answered, accuracy, and low and high,
    between which the accuracy of the whole plan lies with 95 % confidence. A
    missing truth or prediction counts as wrong. Where a band has no answer,
    accuracy and both limits are null.
    """
    found = results.groupBy("model", "band").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("pred") == F.col("truth")).alias("right"))
    bands = rates.join(found, ["model", "band"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    n, size = F.col("n"), F.col("size")
    smooth = (F.col("right") + 1) / (n + 2)
    variance = size * (size - n) * smooth * (1 - smooth) / F.greatest(n - 1, F.lit(1))
    whole = bands.groupBy("model").agg(
        F.sum("size").alias("planned"),
        F.sum("n").alias("answered"),
        F.min(n > 0).alias("complete"),
        F.sum(F.when(n > 0, size * F.col("right") / n)).alias("right"),
        F.sum(F.when(n > 0, variance)).alias("variance"),
    )
    accuracy = F.when(F.col("complete"), F.col("right") / F.col("planned"))
    error = Z95 * F.sqrt("variance") / F.col("planned")
    return whole.select(
        "model",
        "planned",
        "answered",
        accuracy.alias("accuracy"),
        F.when(F.col("complete"), F.greatest(accuracy - error, F.lit(0.0))).alias("low"),
        F.when(F.col("complete"), F.least(accuracy + error, F.lit(1.0))).alias("high"),
    )
