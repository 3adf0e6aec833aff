"""Statistical views of model quality: bootstrap intervals, consensus truth, a text baseline.

All three are Spark jobs over the call log or the dataset: per-row work is
vectorised expressions, and every aggregation is partial (map-side) so a
hot sample, label or model only adds map work.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentarena.functions.plan import BROADCAST_ROW_LIMIT, collect_small, small
from intentarena.operators.comparison import prediction_rows
from intentarena.session import checkpoint_root


def _uniform(*cols: Column) -> Column:
    """A deterministic pseudo-uniform value in [0, 1) from a hash of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 31)).cast("double") / float(1 << 31)


def _poisson1(u: Column, kmax: int = 12) -> Column:
    """Poisson(1) draw by inverting its cumulative distribution at ``u``."""
    expr = None
    cum = 0.0
    for k in range(kmax):
        cum += math.exp(-1.0) / math.factorial(k)
        expr = F.when(u < cum, F.lit(k)) if expr is None else expr.when(u < cum, F.lit(k))
    return expr.otherwise(F.lit(kmax))


def bootstrap_accuracy(digest: DataFrame, replicates: int = 200, seed: int = 11, level: float = 0.95) -> DataFrame:
    """Accuracy per (run tag, model) with a percentile bootstrap interval.

    Samples are the resampling unit (all calls of one sample move together),
    using the Poisson bootstrap: each sample gets an independent Poisson(1)
    weight per replicate from a seeded hash, so replicates are computed in
    one pass without materialising resampled tables. Rows are first reduced
    to one per (run tag, model, sample).
    """
    rows = prediction_rows(digest)
    per_sample = rows.groupBy("run_tag", "model", "sample_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("pred") == F.col("truth")).alias("c")
    )
    reps = per_sample.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b"))
    w = _poisson1(_uniform(F.lit(seed), F.col("b"), F.col("run_tag"), F.col("sample_id")))
    weighted = reps.withColumn("w", w).groupBy("run_tag", "model", "b").agg(
        F.sum(F.col("w") * F.col("n")).alias("wn"), F.sum(F.col("w") * F.col("c")).alias("wc")
    )
    acc_b = weighted.filter(F.col("wn") > 0).withColumn("acc", F.col("wc") / F.col("wn"))
    alpha = (1.0 - level) / 2
    bounds = acc_b.groupBy("run_tag", "model").agg(
        F.percentile("acc", F.array(F.lit(alpha), F.lit(1 - alpha))).alias("q"), F.count(F.lit(1)).alias("replicates")
    )
    point = per_sample.groupBy("run_tag", "model").agg(
        F.sum("n").alias("n"), (F.sum("c") / F.sum("n")).alias("accuracy"), F.count(F.lit(1)).alias("samples")
    )
    return point.join(bounds, ["run_tag", "model"]).select(
        "run_tag", "model", "n", "samples", "accuracy", F.col("q")[0].alias("ci_low"), F.col("q")[1].alias("ci_high"), "replicates"
    )


def consensus_truth(
    latest: DataFrame,
    catalog: DataFrame,
    iterations: int = 10,
    smoothing: float = 0.5,
    suspect_at: float = 0.9,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Dawid-Skene estimate of each sample's true label from all models' latest predictions.

    Each model has a confusion profile P(predicted l | true j) and classes a
    prior; EM alternates between per-sample posteriors over catalog labels
    and re-estimated profiles until no posterior moves by more than
    ``tolerance``. ``converged`` is false if that took more than ``iterations`` rounds. Profiles (models x labels x
    labels) are small and broadcast after a size check; posteriors are
    checkpointed every iteration to cut the lineage. Samples with the same
    votes have the same posterior, so each set of votes is computed once and
    weighs as many samples as share it. A sample is ``suspect`` when the estimate
    differs from its dataset label with posterior at least ``suspect_at``.
    """
    spark = latest.sparkSession
    checkpoint_root(spark)
    labels = [r["label"] for r in collect_small(catalog.select("label", "code").orderBy("code"))]
    k = len(labels)
    samples = (
        latest.groupBy("run_tag", "sample_id")
        .agg(
            F.max_by("truth", F.struct("sent_at", "call_id")).alias("dataset_label"),
            F.count(F.lit(1)).alias("models"),
            F.array_sort(F.collect_list(F.struct("model", F.col("pred").alias("l")))).alias("votes"),
        )
        .checkpoint()
    )
    alike = samples.groupBy("run_tag", "votes").agg(F.count(F.lit(1)).alias("n")).withColumn("voted", F.monotonically_increasing_id()).checkpoint()
    obs = alike.select("run_tag", "voted", "n", F.inline("votes")).checkpoint()
    arr = F.array(*[F.lit(x) for x in labels])
    # Start from a smoothed vote share over catalog labels.
    post = (
        obs.select("run_tag", "voted", "n", "l", F.explode(arr).alias("j"))
        .groupBy("run_tag", "voted", "n", "j")
        .agg(F.sum(F.when(F.col("l") == F.col("j"), 1.0).otherwise(0.0)).alias("v"))
        .withColumn("t", (F.col("v") + smoothing) / (F.sum("v").over(_by_votes()) + smoothing * k))
        .select("run_tag", "voted", "n", "j", "t")
        .checkpoint()
    )
    # Iteration-invariant inputs: distinct outcomes per run tag, and each
    # observation paired with every candidate true label.
    outcomes = obs.select("run_tag", "l").distinct().groupBy("run_tag").agg(F.count(F.lit(1)).alias("nl")).checkpoint()
    cand = obs.select("run_tag", "voted", "n", "model", "l", F.explode(arr).alias("j")).checkpoint()
    # Model profiles have at most (distinct run tag, model, observed label) x k
    # rows; check that bound once instead of sizing each iteration's tables.
    profile_rows = obs.select("run_tag", "model", "l").distinct().count() * k
    bounded = profile_rows <= BROADCAST_ROW_LIMIT

    def lookup(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if bounded else df

    converged = False
    for _ in range(iterations):
        prior = post.groupBy("run_tag", "j").agg((F.sum(F.col("t") * F.col("n")) / F.sum("n")).alias("p"))
        joint = obs.drop("n").join(post, ["run_tag", "voted"]).groupBy("run_tag", "model", "j", "l").agg(F.sum(F.col("t") * F.col("n")).alias("s"))
        mass = joint.groupBy("run_tag", "model", "j").agg(F.sum("s").alias("sj"))
        profile = (
            joint.join(mass, ["run_tag", "model", "j"])
            .join(outcomes, "run_tag")
            .select("run_tag", "model", "j", "l", F.log((F.col("s") + smoothing) / (F.col("sj") + smoothing * F.col("nl"))).alias("lp"))
        )
        floor = mass.join(outcomes, "run_tag").select(
            "run_tag", "model", "j", F.log(F.lit(smoothing) / (F.col("sj") + smoothing * F.col("nl"))).alias("lp0")
        )
        scored = (
            cand.join(lookup(profile), ["run_tag", "model", "j", "l"], "left")
            .join(lookup(floor), ["run_tag", "model", "j"], "left")
            .groupBy("run_tag", "voted", "n", "j")
            .agg(F.sum(F.coalesce(F.col("lp"), F.col("lp0"))).alias("ll"))
            .join(lookup(prior), ["run_tag", "j"])
            .withColumn("ll", F.col("ll") + F.log(F.col("p")))
        )
        mx = F.max("ll").over(_by_votes())
        previous = post
        post = (
            scored.withColumn("e", F.exp(F.col("ll") - mx))
            .withColumn("t", F.col("e") / F.sum("e").over(_by_votes()))
            .select("run_tag", "voted", "n", "j", "t")
            .checkpoint()
        )
        moved = (
            post.join(previous.select("run_tag", "voted", "j", F.col("t").alias("_t0")), ["run_tag", "voted", "j"])
            .agg(F.max(F.abs(F.col("t") - F.col("_t0"))).alias("d"))
            .first()["d"]
        )
        converged = moved is None or moved < tolerance
        if converged:
            break
    best = post.groupBy("run_tag", "voted").agg(F.max_by("j", "t").alias("estimated_label"), F.max("t").alias("posterior"))
    found = samples.join(alike.join(best, ["run_tag", "voted"]), ["run_tag", "votes"])
    suspect = (F.col("estimated_label") != F.col("dataset_label")) & (F.col("posterior") >= suspect_at)
    columns = ("run_tag", "sample_id", "dataset_label", "models", "estimated_label", "posterior")
    return found.select(*columns).withColumn("suspect", suspect).withColumn("converged", F.lit(converged))


def _by_votes():
    return Window.partitionBy("run_tag", "voted")


def _grams(text: Column, n: int) -> Column:
    """Character n-grams of ``text`` (lower-cased), as an array."""
    t = F.lower(text)
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(t) - n + 1, F.lit(1))), lambda i: F.substring(t, i, n))


def ngram_baseline(records: DataFrame, catalog: DataFrame, test_mod: int = 5, canary_id: int = 1) -> DataFrame:
    """Character uni- and bi-gram naive Bayes trained on the dataset, scored on held-out records.

    Records whose label is a catalog label are used, the canary excluded;
    ``sample_id % test_mod == 0`` are held out. The score of label j is
    log prior + sum over grams of count x log((n_jg + 1) / (T_j + V)); the
    sum splits into a per-label constant and a join over grams the label has
    seen, so unseen grams never need a row.
    """
    cat = catalog.select(F.col("label").alias("truth"))
    recs = records.filter(F.col("sample_id") != canary_id).select("sample_id", F.col("intent_type").alias("truth"), "text")
    recs = recs.join(small(cat), "truth")
    grams = recs.select("sample_id", "truth", F.explode(F.concat(_grams(F.col("text"), 1), _grams(F.col("text"), 2))).alias("g"))
    train = grams.filter(F.col("sample_id") % test_mod != 0)
    test = grams.filter(F.col("sample_id") % test_mod == 0)
    # The trained counts feed several size checks and the scoring join;
    # checkpointing keeps them from being recomputed from the raw texts.
    checkpoint_root(records.sparkSession)
    counts = train.groupBy("truth", "g").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = counts.groupBy("truth").agg(F.sum("n").alias("tj"))
    vocab = counts.select("g").distinct().count()
    docs = recs.filter(F.col("sample_id") % test_mod != 0).groupBy("truth").agg(F.count(F.lit(1)).alias("dj"))
    ndocs = docs.agg(F.sum("dj")).first()[0] or 1
    label_const = totals.join(docs, "truth").select(
        F.col("truth").alias("label"), F.log(F.col("dj") / F.lit(ndocs)).alias("lprior"), F.log(F.col("tj") + F.lit(vocab)).alias("lnorm")
    )
    tg = test.groupBy("sample_id", "truth", "g").agg(F.count(F.lit(1)).alias("c"))
    size = tg.groupBy("sample_id", "truth").agg(F.sum("c").alias("m"))
    model = small(counts.select(F.col("truth").alias("label"), "g", "n"))
    seen = tg.join(model, "g").groupBy("sample_id", "label").agg(
        F.sum(F.col("c") * F.log(F.col("n") + 1)).alias("hit")
    )
    consts = collect_small(label_const)
    per_label = F.array(
        *[F.struct(F.lit(r["label"]).alias("label"), F.lit(r["lprior"]).alias("lprior"), F.lit(r["lnorm"]).alias("lnorm")) for r in consts]
    )
    scores = (
        size.select("sample_id", "truth", "m", F.inline(per_label))
        .join(seen, ["sample_id", "label"], "left")
        .withColumn("score", F.col("lprior") - F.col("m") * F.col("lnorm") + F.coalesce(F.col("hit"), F.lit(0.0)))
    )
    return scores.groupBy("sample_id", "truth").agg(F.max_by("label", F.struct("score", F.col("label"))).alias("pred"))


def lasting_bounds(n: int, correct: int, miss: float = 0.05) -> tuple[float, float]:
    """The accuracies that ``correct`` of ``n`` independent predictions don't speak against.

    An accuracy stays while its likelihood is at least ``miss`` times the mean
    likelihood of all accuracies. By Ville's inequality the chance that the
    true one is ever left out, at any ``n``, is at most ``miss``.
    """
    wrong = n - correct
    least = math.log(miss) + math.lgamma(correct + 1) + math.lgamma(wrong + 1) - math.lgamma(n + 2)

    def stays(p: float) -> bool:
        return (correct * math.log(p) if correct else 0.0) + (wrong * math.log1p(-p) if wrong else 0.0) >= least

    def border(inside: float, outside: float) -> float:
        for _ in range(100):
            middle = (inside + outside) / 2
            inside, outside = (middle, outside) if stays(middle) else (inside, middle)
        return inside

    best = correct / n if n else 0.5
    return (border(best, 0.0) if correct else 0.0), (border(best, 1.0) if wrong else 1.0)


def with_lasting_bounds(totals: DataFrame) -> DataFrame:
    """``totals`` (one row a group, with n and correct) with the bounds ``low`` and ``high`` of accuracy."""

    @F.pandas_udf("low double, high double")
    def bounds(n: pd.Series, correct: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([lasting_bounds(*pair) for pair in zip(n.tolist(), correct.tolist())], columns=["low", "high"])

    return totals.withColumn("_b", bounds("n", "correct")).select(*totals.columns, "_b.low", "_b.high")
