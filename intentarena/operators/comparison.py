"""Model comparisons over the classification call log.

Inputs are the call digest (one row per distinct call) and small
configuration tables. Per-sample comparisons first keep each configured
model's latest prediction per (run tag, sample); after that step a sample has
at most one row per configured model, so a hot sample (such as the
connectivity canary) cannot produce an oversized group downstream.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentarena.functions.plan import collect_small, small, top_k
from intentarena.functions.text import NONE_LABEL, length_band, normalize_label
from intentarena.operators import metrics
from intentarena.operators.costs import cost_summary, utc_date
from intentarena.operators.planning import configured_models
from intentarena.operators.responses import CONNECTED

def prediction_rows(digest: DataFrame) -> DataFrame:
    """Connected calls with ``truth`` (logged ground truth) and normalised ``pred``."""
    return digest.filter(F.col("status").isin(*CONNECTED)).withColumn("truth", F.col("groundtruth_intent")).withColumn(
        "pred", normalize_label(F.col("predict_intent"))
    )


def _cost(c1: str = "prompt_cost_usd", c2: str = "completion_cost_usd") -> Column:
    return F.col(c1) + F.col(c2)


def latest_predictions(digest: DataFrame, roster: DataFrame, *more: str) -> DataFrame:
    """Per (run tag, sample, configured model) the prediction with the largest (sent_at, call_id), with ``more`` of its columns."""
    rows = prediction_rows(digest).join(small(configured_models(roster)), "model")
    key = F.struct("sent_at", "call_id")
    return rows.groupBy("run_tag", "sample_id", "model").agg(
        F.max_by(F.struct("pred", "truth", "text", "sent_at", "call_id", *more), key).alias("x")
    ).select("run_tag", "sample_id", "model", "x.pred", "x.truth", "x.text", "x.sent_at", "x.call_id", *[f"x.{c}" for c in more])


def _sample_truth(latest: DataFrame) -> DataFrame:
    """Per (run tag, sample): truth and text of the latest kept row, and the model count."""
    return latest.groupBy("run_tag", "sample_id").agg(
        F.max_by(F.struct("truth", "text"), F.struct("sent_at", "call_id")).alias("x"),
        F.count(F.lit(1)).alias("models"),
    ).select("run_tag", "sample_id", "x.truth", "x.text", "models")


def ensemble_majority_vote(latest: DataFrame) -> DataFrame:
    votes = latest.groupBy("run_tag", "sample_id", "pred").agg(F.count(F.lit(1)).alias("votes"))
    winner = votes.groupBy("run_tag", "sample_id").agg(F.min(F.struct((-F.col("votes")).alias("nv"), F.col("pred").alias("label"))).alias("w"))
    winner = winner.select("run_tag", "sample_id", F.col("w.label").alias("vote_label"), (-F.col("w.nv")).alias("votes"))
    base = _sample_truth(latest)
    return base.join(winner, ["run_tag", "sample_id"]).select(
        "run_tag",
        "sample_id",
        "truth",
        "models",
        "vote_label",
        "votes",
        F.coalesce(F.col("vote_label") == F.col("truth"), F.lit(False)).alias("correct"),
    )


def _pairs(latest: DataFrame) -> DataFrame:
    """One row per (run tag, sample, model pair) with agreement and both correctness flags.

    Correctness is judged against the sample's truth (that of its latest
    kept row). The models of one sample are at most the configured roster, so
    pairing them inside the row is bounded by the roster size squared.
    """
    per_sample = latest.groupBy("run_tag", "sample_id").agg(
        F.collect_list(F.struct("model", "pred")).alias("_ms"),
        F.max_by("truth", F.struct("sent_at", "call_id")).alias("_truth"),
    )
    per_sample = per_sample.select(
        "run_tag",
        F.transform("_ms", lambda m: F.struct(m["model"].alias("model"), m["pred"].alias("pred"), (m["pred"] == F.col("_truth")).alias("right"))).alias("ms"),
    )
    pairs = F.flatten(
        F.transform(
            F.col("ms"),
            lambda a: F.transform(
                F.filter(F.col("ms"), lambda b: b["model"] > a["model"]),
                lambda b: F.struct(
                    a["model"].alias("model_a"),
                    b["model"].alias("model_b"),
                    (a["pred"] == b["pred"]).alias("agree"),
                    F.coalesce(a["right"], F.lit(False)).alias("a_right"),
                    F.coalesce(b["right"], F.lit(False)).alias("b_right"),
                ),
            ),
        )
    )
    return per_sample.select("run_tag", F.explode(pairs).alias("p")).select("run_tag", "p.*")


def model_pair_agreement(latest: DataFrame) -> DataFrame:
    agg = _pairs(latest).groupBy("run_tag", "model_a", "model_b").agg(
        F.count(F.lit(1)).alias("shared"),
        F.count_if("agree").alias("agree"),
        F.count_if(F.col("a_right") & F.col("b_right")).alias("both_correct"),
    )
    return agg.withColumn("agreement", F.col("agree") / F.col("shared"))


def log_factorial(n: Column) -> Column:
    """ln n!, exact up to 20 and by Stirling's series beyond."""
    x = F.greatest(n.cast("double"), F.lit(1.0))
    series = x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * F.pow(x, 3)) + 1 / (1260 * F.pow(x, 5))
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(series)


def binomial_two_sided_p(b: Column, c: Column) -> Column:
    """Exact McNemar p-value: min(1, 2 * P(X <= min(b, c))) for X ~ Binomial(b + c, 1/2).

    The sum starts at its largest term. Those more than five roots of n below
    it are too small to change the result, so large counts need few terms.
    """
    n = b + c
    k = F.least(b, c)
    largest = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) - n * math.log(2))
    terms = F.sequence(F.lit(0).cast("bigint"), F.least(k, F.ceil(5 * F.sqrt(n))).cast("bigint"))
    total = F.aggregate(
        terms,
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda acc, j: F.struct((acc["term"] * (k - j) / (n - k + j + 1)).alias("term"), (acc["sum"] + acc["term"]).alias("sum")),
        lambda acc: acc["sum"],
    )
    return F.least(F.lit(1.0), 2 * largest * total)


def pairwise_mcnemar_test(latest: DataFrame) -> DataFrame:
    agg = _pairs(latest).groupBy("run_tag", "model_a", "model_b").agg(
        F.count_if(F.col("a_right") & ~F.col("b_right")).alias("b"),
        F.count_if(~F.col("a_right") & F.col("b_right")).alias("c"),
    )
    return agg.withColumn("p_value", binomial_two_sided_p(F.col("b"), F.col("c")))


def hardest_samples(latest: DataFrame, k: int = 20) -> DataFrame:
    """Per run tag, the ``k`` samples with the highest error share among configured models."""
    wrong = latest.groupBy("run_tag", "sample_id").agg(
        F.max_by(F.struct("truth", "text"), F.struct("sent_at", "call_id")).alias("x"),
        F.collect_list(F.col("pred")).alias("preds"),
    )
    per_sample = wrong.select(
        "run_tag",
        "sample_id",
        F.col("x.text").alias("text"),
        F.size("preds").cast("bigint").alias("models"),
        F.size(F.filter("preds", lambda p: ~F.coalesce(p == F.col("x.truth"), F.lit(False)))).cast("bigint").alias("wrong"),
    ).withColumn("error_share", F.col("wrong") / F.col("models"))
    order = [F.desc("error_share"), F.desc("wrong"), F.asc("sample_id")]
    ranked = top_k(per_sample, ["run_tag"], order, k, salt=F.xxhash64("sample_id"))
    return ranked.select("run_tag", F.col("k").cast("int").alias("k"), "sample_id", "text", "models", "wrong", "error_share")


def verification_coverage(digest: DataFrame, clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Share of planned (clean) sample ids with a finished call, per run tag and configured model."""
    planned = clean.select("sample_id").distinct()
    planned_n = planned.count()
    done = (
        digest.filter(F.col("status") == "finished")
        .select("run_tag", "model", "sample_id")
        .distinct()
        .join(planned, "sample_id", "left_semi")
        .groupBy("run_tag", "model")
        .agg(F.count(F.lit(1)).alias("covered"))
    )
    models = collect_small(configured_models(roster))
    grid = digest.select("run_tag").distinct().select(
        "run_tag", F.explode(F.array(*[F.lit(m["model"]) for m in models])).alias("model")
    )
    out = grid.join(done, ["run_tag", "model"], "left").select(
        "run_tag", "model", F.lit(planned_n).cast("bigint").alias("planned"), F.coalesce(F.col("covered"), F.lit(0)).cast("bigint").alias("covered")
    )
    return out.withColumn("coverage", F.when(F.col("planned") > 0, F.col("covered") / F.col("planned")))


def retry_outcomes(digest: DataFrame) -> DataFrame:
    """Requests (run tag, sample, model, text) with several calls: first and final status."""
    key = F.struct("attempt", "sent_at", "call_id")
    agg = digest.groupBy("run_tag", "sample_id", "model", "text").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min_by("status", key).alias("first_status"),
        F.max_by("status", key).alias("final_status"),
    )
    return agg.filter(F.col("calls") > 1).withColumn(
        "recovered", (F.col("first_status") != "finished") & (F.col("final_status") == "finished")
    )


def canary_health(digest: DataFrame, canary_id: int = 1) -> DataFrame:
    agg = (
        digest.filter(F.col("sample_id") == canary_id)
        .withColumn("day", utc_date(F.col("sent_at")))
        .groupBy("day", "model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("status") == "finished").alias("finished"),
            F.count_if(
                F.col("status").isin(*CONNECTED) & (F.col("parse_status") == "ok") & (F.col("predict_intent") == NONE_LABEL)
            ).alias("answered_none"),
        )
    )
    return agg.withColumn("health", F.col("answered_none") / F.col("calls"))


def fisher_two_sided(right_a: int, n_a: int, right_b: int, n_b: int) -> float:
    """Fisher's exact test: the probability of all tables with the same margins that are at most as likely.

    Likelihoods are taken relative to the most likely table. Tables further
    than 40 standard deviations from it can't change a double and are left out.
    """
    right, n = right_a + right_b, n_a + n_b
    low, high = max(0, right - n_b), min(right, n_a)
    if low == high:
        return 1.0
    mode = min(high, max(low, (right + 1) * (n_a + 1) // (n + 2)))
    reach = int(40 * (right / n * (n - right) / n * n_a / n * n_b) ** 0.5) + 50
    x = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=float)
    steps = np.log(right - x[:-1]) + np.log(n_a - x[:-1]) - np.log(x[1:]) - np.log(n_b - right + x[1:])
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    logs -= logs.max()
    at = right_a - int(x[0])
    if not 0 <= at < len(x):
        return 0.0
    likely = np.exp(logs)
    return float(min(1.0, likely[logs <= logs[at] + 1e-7].sum() / likely.sum()))


def label_drift(digest: DataFrame, run_a: str = "0.9", run_b: str = "0.5") -> DataFrame:
    """Recall per model and logged label under two run tags, its change, and whether chance could explain it.

    Counting is a partial aggregation; only one row per model and label reaches the test.
    """

    @F.pandas_udf("double")
    def p_value(right_a: pd.Series, n_a: pd.Series, right_b: pd.Series, n_b: pd.Series) -> pd.Series:
        return pd.Series([fisher_two_sided(*map(int, row)) for row in zip(right_a, n_a, right_b, n_b)], dtype=float)

    rows = digest.filter(F.col("status").isin(*CONNECTED) & F.col("groundtruth_intent").isNotNull())
    right = F.coalesce(normalize_label(F.col("predict_intent")) == F.col("groundtruth_intent"), F.lit(False))
    a, b = F.col("run_tag") == run_a, F.col("run_tag") == run_b
    counts = rows.withColumn("right", right).groupBy("model", F.col("groundtruth_intent").alias("label")).agg(
        F.count_if(a).alias("n_a"), F.count_if(a & F.col("right")).alias("correct_a"),
        F.count_if(b).alias("n_b"), F.count_if(b & F.col("right")).alias("correct_b"),
    )
    scored = counts.filter("n_a > 0 and n_b > 0").withColumn("recall_a", F.col("correct_a") / F.col("n_a")).withColumn("recall_b", F.col("correct_b") / F.col("n_b"))
    return scored.select(
        "model", "label", "n_a", "correct_a", "recall_a", "n_b", "correct_b", "recall_b",
        (F.col("recall_b") - F.col("recall_a")).alias("delta"), p_value("correct_a", "n_a", "correct_b", "n_b").alias("p_value"),
    )


def prediction_drift(digest: DataFrame, run_a: str = "0.9", run_b: str = "0.5") -> DataFrame:
    """Total variation distance between a model's predicted-label shares under two run tags."""
    rows = prediction_rows(digest).filter(F.col("run_tag").isin(run_a, run_b))
    per_label = rows.groupBy("model", "pred").agg(
        F.count_if(F.col("run_tag") == run_a).alias("ca"), F.count_if(F.col("run_tag") == run_b).alias("cb")
    )
    totals = per_label.groupBy("model").agg(F.sum("ca").alias("n_a"), F.sum("cb").alias("n_b"))
    joined = per_label.join(totals, "model").filter((F.col("n_a") > 0) & (F.col("n_b") > 0))
    return joined.groupBy("model").agg(
        F.first("n_a").cast("bigint").alias("n_a"),
        F.first("n_b").cast("bigint").alias("n_b"),
        (0.5 * F.sum(F.abs(F.col("ca") / F.col("n_a") - F.col("cb") / F.col("n_b")))).alias("tvd"),
    )


def text_length_accuracy(digest: DataFrame) -> DataFrame:
    rows = prediction_rows(digest).withColumn("band", length_band(F.col("text")))
    return rows.groupBy("run_tag", "model", "band").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("pred") == F.col("truth")).cast("double")).alias("accuracy")
    )


def invented_label_report(digest: DataFrame, catalog: DataFrame) -> DataFrame:
    rows = prediction_rows(digest)
    totals = rows.groupBy("run_tag", "model").agg(F.count(F.lit(1)).alias("_total"))
    labels = small(catalog.select(F.col("label").alias("pred")))
    invented = rows.join(labels, "pred", "left_anti").groupBy("run_tag", "model", F.col("pred").alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return invented.join(totals, ["run_tag", "model"]).select(
        "run_tag", "model", "label", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def parse_failure_breakdown(digest: DataFrame) -> DataFrame:
    outcome = F.when(F.col("status").isin(*CONNECTED), F.col("parse_status")).otherwise(F.col("status"))
    counts = digest.groupBy("run_tag", "model", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    totals = digest.groupBy("run_tag", "model").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, ["run_tag", "model"]).select(
        "run_tag", "model", "outcome", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def cost_per_correct(digest: DataFrame) -> DataFrame:
    rows = digest.withColumn("pred", normalize_label(F.col("predict_intent")))
    agg = digest.groupBy("run_tag", "model").agg(F.sum(_cost()).cast("double").alias("total_cost_usd"))
    correct = rows.filter(F.col("status").isin(*CONNECTED)).groupBy("run_tag", "model").agg(
        F.count_if(F.col("pred") == F.col("groundtruth_intent")).alias("correct")
    )
    out = agg.join(correct, ["run_tag", "model"], "left").withColumn("correct", F.coalesce(F.col("correct"), F.lit(0)).cast("bigint"))
    return out.withColumn("cost_per_correct", F.when(F.col("correct") > 0, F.col("total_cost_usd") / F.col("correct")))


def quality_by_group(digest: DataFrame) -> DataFrame:
    """Accuracy and macro F1 of the call-log predictions per (run tag, model)."""
    counts = metrics.confusion_counts(prediction_rows(digest))
    return metrics.macro_scores(counts).select("run_tag", "model", "accuracy", "f1")


def temperature_sweep(digest: DataFrame, baseline_tag: str = "0.9") -> DataFrame:
    summary = cost_summary(digest).select("run_tag", "model", "avg_cost_usd", "success_rate")
    quality = quality_by_group(digest)
    joined = summary.join(quality, ["run_tag", "model"], "left")
    base = joined.filter(F.col("run_tag") == baseline_tag).select("model", F.col("accuracy").alias("_base"))
    return joined.join(base, "model", "left").select(
        "model", "run_tag", "accuracy", "f1", "avg_cost_usd", "success_rate", (F.col("accuracy") - F.col("_base")).alias("delta_accuracy")
    )


def cost_accuracy_frontier(digest: DataFrame, roster: DataFrame) -> DataFrame:
    """Models of each run tag that no other model beats on both accuracy and average cost.

    Per run tag the candidates are the configured models (a roster-sized
    list), so the dominance test runs on a collected array in the row.
    """
    totals = digest.groupBy("run_tag", "model").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_cost()).alias("_cost")
    )
    acc = metrics.model_accuracy(metrics.confusion_counts(prediction_rows(digest))).select("run_tag", "model", "accuracy")
    pts = (
        totals.join(acc, ["run_tag", "model"])
        .join(small(configured_models(roster)), "model")
        .select("run_tag", "model", "accuracy", (F.col("_cost") / F.col("_n")).cast("double").alias("avg_cost_usd"))
    )
    per_tag = pts.groupBy("run_tag").agg(F.collect_list(F.struct("model", "accuracy", "avg_cost_usd")).alias("all"))
    rows = per_tag.select("run_tag", "all", F.explode("all").alias("me"))
    dominated = F.exists(
        F.col("all"),
        lambda o: (o["model"] != F.col("me.model"))
        & (o["accuracy"] >= F.col("me.accuracy"))
        & (o["avg_cost_usd"] <= F.col("me.avg_cost_usd"))
        & ((o["accuracy"] > F.col("me.accuracy")) | (o["avg_cost_usd"] < F.col("me.avg_cost_usd"))),
    )
    return rows.select("run_tag", "me.model", "me.accuracy", "me.avg_cost_usd", (~dominated).alias("on_frontier"))


def label_routing_policy(digest: DataFrame, roster: DataFrame, catalog: DataFrame, run_tag: str = "0.9", target: float = 0.85) -> DataFrame:
    """Per catalog label, the cheapest configured model whose recall on it reaches ``target``."""
    rows = prediction_rows(digest).filter(F.col("run_tag") == run_tag).join(small(configured_models(roster)), "model")
    labels = small(catalog.select(F.col("label").alias("truth")))
    per = rows.join(labels, "truth").groupBy("truth", "model", "model_pos").agg(
        F.avg((F.col("pred") == F.col("truth")).cast("double")).alias("recall"),
        F.avg(_cost()).cast("double").alias("avg_cost_usd"),
    )
    ok = per.filter(F.col("recall") >= target)
    best = ok.groupBy("truth").agg(
        F.min(F.struct("avg_cost_usd", "model_pos", "model", "recall")).alias("b")
    )
    return (
        catalog.select(F.col("label"))
        .join(best, F.col("label") == F.col("truth"), "left")
        .select("label", F.col("b.model").alias("model"), F.col("b.recall").alias("recall"), F.col("b.avg_cost_usd").alias("avg_cost_usd"))
    )


def heavy_hitters(digest: DataFrame, support: float = 0.01) -> DataFrame:
    """Predicted labels holding at least ``support`` of a run tag's predictions.

    Counting per (run tag, label) is a partial aggregation whose shuffle holds
    one row per distinct label and map task, so exact counts cost no more
    than a sketch here; the estimates are exact.
    """
    rows = prediction_rows(digest)
    counts = rows.groupBy("run_tag", F.col("pred").alias("label")).agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("run_tag").agg(F.sum("c").alias("n_total"))
    return counts.join(totals, "run_tag").filter(F.col("c") >= F.lit(support) * F.col("n_total")).select(
        "run_tag", "label", F.col("c").cast("double").alias("est_count"), F.col("n_total").cast("bigint").alias("n_total")
    )


def error_audit_sample(digest: DataFrame, seed: int = 7, per_cell: int = 5) -> DataFrame:
    """Up to ``per_cell`` misclassified calls per (run tag, model, truth, pred), chosen by seeded hash."""
    rows = prediction_rows(digest).filter(F.col("pred") != F.col("truth"))
    rank = F.xxhash64(F.lit(seed), F.col("call_id"))
    picked = top_k(
        rows.select("call_id", "run_tag", "model", "truth", "pred", "text").withColumn("_h", rank),
        ["run_tag", "model", "truth", "pred"],
        [F.col("_h"), F.col("call_id")],
        per_cell,
        salt=F.col("_h"),
    )
    return picked.select("call_id", "run_tag", "model", "truth", "pred", "text")


def model_cascades(digest: DataFrame, roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accuracy and cost of asking one model, and a second only where the first finds no intent.

    One row per run tag and ordered pair of models over the samples that both
    classified. A sample is passed on if the first label is ``None`` or not in
    the catalog. A sample has at most one row per configured model, so the
    pairs built on its row are bounded by the roster.
    """
    labels = [r["label"] for r in collect_small(catalog.select("label")) if r["label"] != NONE_LABEL]
    latest = latest_predictions(digest, roster, "prompt_cost_usd", "completion_cost_usd")
    passed = ~F.col("pred").isin(labels) if labels else F.lit(True)
    judged = latest.withColumn("m", F.struct("model", "pred", "truth", passed.alias("passed_on"), _cost().alias("cost")))
    answers = judged.groupBy("run_tag", "sample_id").agg(F.collect_list("m").alias("ms"))
    pairs = answers.select("run_tag", F.explode("ms").alias("a"), "ms").select("run_tag", "a", F.explode("ms").alias("b")).where("a.model <> b.model")
    standing = F.when(F.col("a.passed_on"), F.col("b.pred")).otherwise(F.col("a.pred"))
    cost = F.col("a.cost") + F.when(F.col("a.passed_on"), F.col("b.cost")).otherwise(F.lit(0))
    return pairs.groupBy("run_tag", F.col("a.model").alias("first_model"), F.col("b.model").alias("second_model")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if("a.passed_on").alias("passed_on"),
        (F.count_if(standing == F.col("a.truth")) / F.count(F.lit(1))).alias("accuracy"),
        (F.sum(cost).cast("double") / F.count(F.lit(1))).alias("avg_cost_usd"),
    )
