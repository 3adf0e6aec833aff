"""Cost, token and latency reports from the call digest.

All reports start from :func:`intentarena.operators.responses.call_digest`
(one compact row per distinct call) and use Spark's partial aggregation, so
a hot model or day only adds map-side work. Money is summed as exact
decimals; rounding happens once, half away from zero, on the exact sums.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentarena.functions.plan import small
from intentarena.functions.text import length_band
from intentarena.operators.planning import classification_plan, route
from intentarena.operators.responses import CONNECTED, COST_DECIMAL, PRICE_UNIT_DECIMAL, UNIT_PRICE_DECIMAL
from intentarena.session import checkpoint_root

SUMMARY_STATISTICS = (
    "total_prompt_cost_usd",
    "total_completion_cost_usd",
    "total_cost_usd",
    "avg_prompt_cost_usd",
    "avg_completion_cost_usd",
    "avg_cost_usd",
    "avg_latency_sec",
    "success_rate",
    "fail_count",
    "total_prompt_tokens",
    "total_completion_tokens",
    "avg_prompt_tokens",
    "avg_completion_tokens",
)

LATENCY_DECIMAL = "decimal(20,9)"


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.from_utc_timestamp(F.date_trunc("hour", F.to_utc_timestamp(ts, F.current_timezone())), F.current_timezone())


def per_call_costs(digest: DataFrame) -> DataFrame:
    """Per connected call: summed tokens and exact costs, last event's prices and latency."""
    return digest.filter(F.col("status").isin(*CONNECTED)).select(
        "call_id",
        "run_tag",
        "model",
        "prompt_tokens",
        F.col("prompt_price_unit").cast(PRICE_UNIT_DECIMAL).alias("prompt_price_unit"),
        F.col("prompt_unit_price").cast(UNIT_PRICE_DECIMAL).alias("prompt_unit_price"),
        F.col("prompt_cost_usd").cast(COST_DECIMAL).alias("prompt_cost_usd"),
        "completion_tokens",
        F.col("completion_price_unit").cast(PRICE_UNIT_DECIMAL).alias("completion_price_unit"),
        F.col("completion_unit_price").cast(UNIT_PRICE_DECIMAL).alias("completion_unit_price"),
        F.col("completion_cost_usd").cast(COST_DECIMAL).alias("completion_cost_usd"),
        F.col("latency_sec").cast("double").alias("latency_sec"),
    )


def reference_cumulative_costs(digest: DataFrame) -> DataFrame:
    """Per connected call, the cost as charged on running token totals."""
    return digest.filter(F.col("status").isin(*CONNECTED)).select(
        "call_id",
        F.col("cumulative_prompt_cost_usd").cast(COST_DECIMAL).alias("prompt_cost_usd"),
        F.col("cumulative_completion_cost_usd").cast(COST_DECIMAL).alias("completion_cost_usd"),
    )


def _round_div(total: Column, n: Column, digits: int) -> Column:
    return F.round(total / n.cast("decimal(20,0)"), digits).cast("double")


def cost_summary(digest: DataFrame, by: tuple[str, ...] = ("run_tag", "model")) -> DataFrame:
    """The thirteen statistics per group; every distinct call counts in ``n``.

    Failed calls have no cost row but stay in the denominators, so averages
    are sums over cost rows divided by all calls, not ``avg()``.
    """
    sums = digest.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "finished").alias("finished"),
        F.sum("prompt_cost_usd").alias("pc"),
        F.sum("completion_cost_usd").alias("cc"),
        F.sum(F.col("latency_sec").try_cast(LATENCY_DECIMAL)).alias("lat"),
        F.sum("prompt_tokens").alias("pt"),
        F.sum("completion_tokens").alias("ct"),
    )
    n = F.col("n")
    total = F.col("pc") + F.col("cc")
    return sums.select(
        *by,
        "n",
        F.round(F.col("pc"), 6).cast("double").alias("total_prompt_cost_usd"),
        F.round(F.col("cc"), 6).cast("double").alias("total_completion_cost_usd"),
        F.round(total, 6).cast("double").alias("total_cost_usd"),
        _round_div(F.col("pc"), n, 6).alias("avg_prompt_cost_usd"),
        _round_div(F.col("cc"), n, 6).alias("avg_completion_cost_usd"),
        _round_div(total, n, 6).alias("avg_cost_usd"),
        _round_div(F.col("lat"), n, 3).alias("avg_latency_sec"),
        _round_div(F.col("finished").cast("decimal(20,0)"), n, 4).alias("success_rate"),
        (n - F.col("finished")).alias("fail_count"),
        F.col("pt").alias("total_prompt_tokens"),
        F.col("ct").alias("total_completion_tokens"),
        _round_div(F.col("pt").cast("decimal(20,0)"), n, 2).alias("avg_prompt_tokens"),
        _round_div(F.col("ct").cast("decimal(20,0)"), n, 2).alias("avg_completion_tokens"),
    )


def call_cost(digest: DataFrame) -> Column:
    """Unrounded prompt plus completion cost of a call, as a double."""
    return (F.col("prompt_cost_usd") + F.col("completion_cost_usd")).cast("double")


def daily_spend(digest: DataFrame) -> DataFrame:
    """Calls, failures, tokens and spend per UTC day and requested model."""
    return (
        digest.withColumn("day", utc_date(F.col("sent_at")))
        .groupBy("day", "model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("status").isin("transport_error", "http_error")).alias("failed"),
            F.sum("prompt_tokens").alias("prompt_tokens"),
            F.sum("completion_tokens").alias("completion_tokens"),
            F.sum(F.col("prompt_cost_usd") + F.col("completion_cost_usd")).cast("double").alias("cost_usd"),
        )
    )


def failure_rate_by_hour(digest: DataFrame) -> DataFrame:
    agg = (
        digest.withColumn("hour", utc_hour(F.col("sent_at")))
        .groupBy("hour", "model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("status") == "transport_error").alias("transport_errors"),
            F.count_if(F.col("status") == "http_error").alias("http_errors"),
            F.count_if(F.col("status") == "unfinished").alias("unfinished"),
        )
    )
    failures = F.col("transport_errors") + F.col("http_errors") + F.col("unfinished")
    return agg.withColumn("failure_rate", failures / F.col("calls"))


def provider_cost_rollup(digest: DataFrame, rules: list, roster: DataFrame) -> DataFrame:
    """Spend and calls per provider and served model, with subtotals and a grand total.

    The served model is the first matching routing rule, evaluated as an
    expression on each call (``rules`` are the collected rule rows), so no
    join or extra pass over the log is needed; calls no rule matches are
    ``unrouted``. The roster is a size-checked broadcast lookup.
    """
    providers = small(roster.select(F.col("model").alias("routed_model"), "provider"))
    served = (
        digest.withColumn("routed_model", route(F.col("model"), rules)["routed_model"])
        .join(providers, "routed_model", "left")
        .select(
            F.when(F.col("routed_model").isNull(), F.lit("unrouted"))
            .otherwise(F.coalesce(F.col("provider"), F.lit("unknown")))
            .alias("provider"),
            F.coalesce(F.col("routed_model"), F.lit("unrouted")).alias("served_model"),
            (F.col("prompt_cost_usd") + F.col("completion_cost_usd")).alias("cost"),
        )
    )
    return served.rollup("provider", "served_model").agg(
        F.count(F.lit(1)).alias("calls"), F.coalesce(F.sum("cost"), F.lit(0)).cast("double").alias("cost_usd")
    ).select("provider", F.col("served_model").alias("model"), "calls", "cost_usd")


def nearest_rank_percentiles(values: DataFrame, by, value: str, ps: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles: the smallest v with at least p x n values at most v.

    Values are counted per distinct value, and those counts are dealt out by
    value range, so that one group can fill many partitions. The sums of the
    ranges tell which ones hold the wanted ranks; only these are sorted.
    """
    keys = [by] if isinstance(by, str) else list(by)
    checkpoint_root(values.sparkSession)
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    # Range borders come from a sample, so the ranges are written down before they are used twice.
    ranged = counts.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id()).checkpoint()

    group = Window.partitionBy(*keys)
    sums = ranged.groupBy(*keys, "_range").agg(F.sum("_c").alias("_in"))
    sums = sums.withColumn("_before", F.sum("_in").over(group.orderBy("_range")) - F.col("_in")).withColumn("n", F.sum("_in").over(group))
    needs = {f"p{int(round(p * 100))}": F.ceil(F.lit(Decimal(str(p))) * F.col("n")) for p in ps}
    holds_rank = reduce(or_, [(F.col("_before") < need) & (need <= F.col("_before") + F.col("_in")) for need in needs.values()])

    r, s = ranged.alias("r"), sums.where(holds_rank).alias("s")
    same = reduce(and_, [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in (*keys, "_range")])
    running = F.sum("_c").over(Window.partitionBy(*keys, "_range").orderBy(value)) + F.col("_before")
    reached = r.join(s, same).select("r.*", "_before", "n").withColumn("_reached", running)
    ranks = [F.min(F.when(F.col("_reached") >= need, F.col(value))).alias(name) for name, need in needs.items()]
    return reached.groupBy(*keys, "n").agg(*ranks)


def latency_values(digest: DataFrame) -> DataFrame:
    """Latency of connected calls that reported at least one model usage event."""
    return digest.filter(F.col("status").isin(*CONNECTED) & (F.col("usage_events") > 0)).select("model", "latency_sec")


def latency_percentiles(digest: DataFrame) -> DataFrame:
    return nearest_rank_percentiles(latency_values(digest), "model", "latency_sec")


def approx_latency_quantiles(digest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles; rank error at most 1/accuracy of n.

    With the default accuracy the rank error is 0.0001, well inside 0.01.
    """
    q = F.percentile_approx("latency_sec", [0.5, 0.9, 0.99], accuracy)
    return (
        latency_values(digest)
        .groupBy("model")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("model", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def verification_cost_forecast(clean: DataFrame, roster: DataFrame, digest: DataFrame) -> DataFrame:
    """Expected cost of sending every clean sentence to each configured model.

    A request is expected to cost the mean of the model's earlier calls with a
    text of the same length band, or of all its earlier calls if the band has
    none. Both sides are counted per model and band before they are joined.
    """
    band = length_band(F.col("text")).alias("band")
    planned = classification_plan(clean, roster).groupBy("model", "model_pos", band).agg(F.count(F.lit(1)).alias("requests"))
    in_band = (
        digest.filter(F.col("status").isin(*CONNECTED))
        .groupBy("model", band)
        .agg(F.sum(F.col("prompt_cost_usd") + F.col("completion_cost_usd")).cast("double").alias("spent"), F.count(F.lit(1)).alias("calls"))
    )
    overall = in_band.groupBy("model").agg((F.sum("spent") / F.sum("calls")).alias("model_mean"))
    expected = F.coalesce(F.col("spent") / F.col("calls"), F.col("model_mean"))
    return (
        planned.join(in_band, ["model", "band"], "left")
        .join(overall, "model", "left")
        .groupBy("model", "model_pos")
        .agg(F.sum("requests").alias("requests"), F.sum(F.col("requests") * expected).alias("forecast_usd"))
    )


def retry_cost_overhead(digest: DataFrame) -> DataFrame:
    """Spend on calls that were not the final call of their request, per run tag and model.

    A request is (run tag, sample, model, text); its final call has the
    largest (attempt, sent_at, call_id). Both levels are partial aggregations.
    """
    cost = F.col("prompt_cost_usd") + F.col("completion_cost_usd")
    key = F.struct("attempt", "sent_at", "call_id")
    per_request = digest.groupBy("run_tag", "model", "sample_id", "text").agg(
        F.count(F.lit(1)).alias("calls"), F.sum(cost).alias("total"), F.max_by(cost, key).alias("final")
    )
    agg = per_request.groupBy("run_tag", "model").agg(
        F.sum("calls").alias("calls"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("total").cast("double").alias("total_cost_usd"),
        F.sum(F.col("total") - F.col("final")).cast("double").alias("retry_cost_usd"),
    )
    return agg.withColumn(
        "overhead_share", F.when(F.col("total_cost_usd") > 0, F.col("retry_cost_usd") / F.col("total_cost_usd"))
    )


def latency_by_length_band(digest: DataFrame) -> DataFrame:
    """Exact nearest-rank latency percentiles per requested model and request-text length band."""
    vals = digest.filter(F.col("status").isin(*CONNECTED) & (F.col("usage_events") > 0)).select(
        "model", length_band(F.col("text")).alias("band"), "latency_sec"
    )
    return nearest_rank_percentiles(vals, ["model", "band"], "latency_sec")
