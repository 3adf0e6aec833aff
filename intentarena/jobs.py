"""Runnable jobs: each takes a session and the folder holding the input tables.

Every function here reads the tables it needs with declared schemas, applies
the library's operators and returns a DataFrame. Jobs that also store
results (partitioned tables, quarantine, ledgers) write under the session's
shared checkpoint folder unless an output folder is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentarena.operators import comparison as C
from intentarena.operators import costs, dataset, difficulty, generation, labels, metrics, planning, quality, responses, sampling
from intentarena.plans import cache, reports, runs
from intentarena.functions.plan import collect_small
from intentarena.functions.text import normalize_label
from intentarena.session import configure
from intentarena.sources import store, stored
from intentarena.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    configure(spark)
    return Tables(spark, root)


def _digest(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """The per-call digest of the classification log; ``where`` selects log rows before anything is parsed."""
    calls = _t(spark, root).verify_calls
    if where is not None:
        return responses.call_digest(calls.filter(where))
    return cache.cached(spark, "verify_calls_digest", f"{root.rstrip('/')}/verify_calls.parquet", lambda: responses.call_digest(calls))


def _stored_digest(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The digest as a stored table, for jobs that read it more than once: the log is parsed a single time.

    With ``columns``, only what these need is parsed and stored.
    """
    digest = _digest(spark, root).select(*columns or "*")
    return digest if cache.enabled(spark) else store.materialize(digest, runs.fresh_dir(spark, "digest"))


# ---- response log --------------------------------------------------------


def call_status(spark: SparkSession, root: str) -> DataFrame:
    return responses.status_table(_t(spark, root).verify_calls)


def response_event_lines(spark: SparkSession, root: str) -> DataFrame:
    return responses.event_lines(_t(spark, root).verify_calls)


def events_until_finish(spark: SparkSession, root: str) -> DataFrame:
    return responses.events_until_finish(_t(spark, root).verify_calls)


def llm_usage_events(spark: SparkSession, root: str) -> DataFrame:
    return responses.llm_usage_events(_t(spark, root).verify_calls)


def running_token_totals(spark: SparkSession, root: str) -> DataFrame:
    return responses.running_token_totals(_t(spark, root).verify_calls)


def final_answers(spark: SparkSession, root: str) -> DataFrame:
    return responses.final_answers(_t(spark, root).verify_calls)


def answer_intents(spark: SparkSession, root: str) -> DataFrame:
    return responses.answer_intents(_t(spark, root).verify_calls)


def predictions_from_call_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores predictions, per-call costs and statistics by run tag and model; returns the stored predictions."""
    calls = _t(spark, root).verify_calls
    path = out or runs.fresh_dir(spark, "predictions_from_call_log")
    return runs.record_predictions(calls, path, digest=_stored_digest(spark, root))["predictions"]


def request_validation(spark: SparkSession, root: str) -> DataFrame:
    return planning.request_validation(_t(spark, root).verify_calls)


# ---- costs -----------------------------------------------------------------


def per_call_costs(spark: SparkSession, root: str) -> DataFrame:
    return costs.per_call_costs(_digest(spark, root))


def reference_cumulative_costs(spark: SparkSession, root: str) -> DataFrame:
    return costs.reference_cumulative_costs(_digest(spark, root))


def cost_summary_by_model(spark: SparkSession, root: str) -> DataFrame:
    return costs.cost_summary(_digest(spark, root))


def daily_spend_by_model(spark: SparkSession, root: str) -> DataFrame:
    return costs.daily_spend(_digest(spark, root))


def failure_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return costs.failure_rate_by_hour(_digest(spark, root))


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return costs.latency_percentiles(_digest(spark, root))


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return costs.approx_latency_quantiles(_digest(spark, root))


def provider_cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    rules = collect_small(t.route_rules)
    return costs.provider_cost_rollup(_digest(spark, root), rules, t.model_roster)


def cost_per_correct_prediction(spark: SparkSession, root: str) -> DataFrame:
    return C.cost_per_correct(_stored_digest(spark, root))


def cost_accuracy_frontier(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    digest = _stored_digest(spark, root, "run_tag", "model", "status", "groundtruth_intent", "predict_intent", "prompt_cost_usd", "completion_cost_usd")
    return C.cost_accuracy_frontier(digest, t.model_roster)


def verification_cost_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return costs.verification_cost_forecast(dataset.clean_dataset(t.intent_samples), t.model_roster, _digest(spark, root))


# ---- routing and planning ----------------------------------------------------


def model_routing(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return planning.model_routing(t.verify_calls, t.route_rules)


def routing_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return planning.routing_audit(t.verify_calls, t.route_rules)


def stage_routing(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return planning.stage_routing(t.gen_calls, t.verify_calls)


def effective_call_settings(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return planning.effective_call_settings(t.verify_calls, t.route_rules, t.model_roster)


def configured_model_filter(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return planning.configured_model_filter(t.verify_calls, t.model_roster)


def generation_plan(spark: SparkSession, root: str, count: int = 5, batches: int = 1) -> DataFrame:
    return planning.generation_plan(_t(spark, root).intent_catalog, count, batches)


def generation_prompts(spark: SparkSession, root: str, count: int = 5, batches: int = 1) -> DataFrame:
    t = _t(spark, root)
    return planning.generation_prompts(planning.generation_plan(t.intent_catalog, count, batches), t.intent_catalog)


def _plan(t: Tables) -> DataFrame:
    return planning.classification_plan(dataset.clean_dataset(t.intent_samples), t.model_roster)


def classification_plan(spark: SparkSession, root: str) -> DataFrame:
    return _plan(_t(spark, root))


def classification_prompts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return planning.classification_prompts(_plan(t), t.intent_catalog)


def request_payloads(spark: SparkSession, root: str) -> DataFrame:
    return planning.request_payloads(_plan(_t(spark, root)))


# ---- dataset -------------------------------------------------------------------


def dataset_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes clean records and a quarantine table; returns the stored clean records."""
    return runs.ingest_dataset(_t(spark, root).intent_samples, out or runs.fresh_dir(spark, "dataset_ingest"))


def dataset_files_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Adds the clean dataset to a folder of CSV files by label code; returns the new files' records."""
    t = _t(spark, root)
    path = out or runs.fresh_dir(spark, "dataset_files_publish")
    return runs.publish_dataset(dataset.clean_dataset(t.intent_samples), t.intent_catalog, path)


def label_code_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return labels.label_code_lookup(t.intent_samples, t.intent_catalog)


def dataset_label_balance(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dataset.label_balance(dataset.clean_dataset(t.intent_samples), t.intent_catalog)


# ---- generation log --------------------------------------------------------------


def _gen_digest(spark: SparkSession, root: str) -> DataFrame:
    return generation.generation_digest(_t(spark, root).gen_calls)


def generated_sentences(spark: SparkSession, root: str) -> DataFrame:
    return generation.generated_sentences(_gen_digest(spark, root)).drop("sent_at")


def generation_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return generation.generation_run_summary(_gen_digest(spark, root))


def generation_yield(spark: SparkSession, root: str) -> DataFrame:
    return generation.generation_yield(_gen_digest(spark, root))


# ---- stored predictions and reports ------------------------------------------------


def stored_predictions_load(spark: SparkSession, root: str) -> DataFrame:
    return stored.stored_predictions_load(_t(spark, root).result_rows)


def stored_predictions_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores earlier predictions with fields that unquoted commas shifted put back; returns the stored rows."""
    return runs.repair_predictions(_t(spark, root).result_rows, out or runs.fresh_dir(spark, "stored_predictions_repair"))


def label_normalization(spark: SparkSession, root: str) -> DataFrame:
    return labels.label_normalization(_t(spark, root).result_rows)


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return stored.scored_rows(_t(spark, root).result_rows)


def label_universe(spark: SparkSession, root: str) -> DataFrame:
    return labels.label_universe(_scored(spark, root))


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_counts(_scored(spark, root))


def per_label_scores(spark: SparkSession, root: str) -> DataFrame:
    return metrics.per_label_scores(metrics.confusion_counts(_scored(spark, root)))


def model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.model_accuracy(metrics.confusion_counts(_scored(spark, root)))


def macro_scores(spark: SparkSession, root: str) -> DataFrame:
    return metrics.macro_scores(metrics.confusion_counts(_scored(spark, root)))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return metrics.leaderboard(metrics.macro_scores(metrics.confusion_counts(_scored(spark, root))))


def confusion_top_pairs(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_mistakes(metrics.confusion_counts(_scored(spark, root)))


def label_encoding(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return labels.label_encoding(stored.scored_rows(t.result_rows), t.intent_catalog, t.model_roster)


def dense_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    scored = stored.scored_rows(t.result_rows)
    enc = labels.label_encoding(scored, t.intent_catalog, t.model_roster)
    return metrics.dense_confusion(metrics.confusion_counts(scored), labels.label_universe(scored), enc)


def confusion_heat_flags(spark: SparkSession, root: str) -> DataFrame:
    return metrics.heat_flags(dense_confusion_matrix(spark, root))


def cost_report_parse(spark: SparkSession, root: str) -> DataFrame:
    return stored.cost_report_parse(_t(spark, root).ledger_lines)


def cost_comparison_wide(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the comparison with values cut to six significant digits; returns the stored table."""
    t = _t(spark, root)
    wide = stored.cost_comparison_wide(stored.cost_report_parse(t.ledger_lines), t.model_roster, costs.SUMMARY_STATISTICS)
    path = out or runs.fresh_dir(spark, "cost_comparison_wide")
    return runs.materialize(store.six_significant(wide, list(costs.SUMMARY_STATISTICS)), path)


def cost_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    lines = t.ledger_lines
    return stored.cost_ledger_reconciliation(lines, stored.cost_report_parse(lines))


# ---- call-log comparisons ------------------------------------------------------------


def _latest(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return C.latest_predictions(_digest(spark, root), t.model_roster)


def ensemble_majority_vote(spark: SparkSession, root: str) -> DataFrame:
    return C.ensemble_majority_vote(_latest(spark, root))


def model_pair_agreement(spark: SparkSession, root: str) -> DataFrame:
    return C.model_pair_agreement(_latest(spark, root))


def pairwise_mcnemar_test(spark: SparkSession, root: str) -> DataFrame:
    return C.pairwise_mcnemar_test(_latest(spark, root))


def hardest_samples(spark: SparkSession, root: str) -> DataFrame:
    return C.hardest_samples(_latest(spark, root))


def verification_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return C.verification_coverage(_digest(spark, root), dataset.clean_dataset(t.intent_samples), t.model_roster)


def retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return C.retry_outcomes(_digest(spark, root))


def canary_health(spark: SparkSession, root: str) -> DataFrame:
    return C.canary_health(_digest(spark, root, F.col("sample_id") == 1))


def prediction_drift_between_runs(spark: SparkSession, root: str, run_a: str = "0.9", run_b: str = "0.5") -> DataFrame:
    return C.prediction_drift(_digest(spark, root, F.col("run_tag").isin(run_a, run_b)), run_a, run_b)


def per_label_drift_between_runs(spark: SparkSession, root: str, run_a: str = "0.9", run_b: str = "0.5") -> DataFrame:
    """Change in recall per model and label between two run tags, with Fisher's exact test."""
    return C.label_drift(_digest(spark, root, F.col("run_tag").isin(run_a, run_b)), run_a, run_b)


def text_length_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return C.text_length_accuracy(_digest(spark, root))


def invented_label_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return C.invented_label_report(_digest(spark, root), t.intent_catalog)


def parse_failure_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return C.parse_failure_breakdown(_digest(spark, root))


def temperature_sweep_comparison(spark: SparkSession, root: str) -> DataFrame:
    return C.temperature_sweep(_stored_digest(spark, root))


def label_routing_policy(spark: SparkSession, root: str, run_tag: str = "0.9", target: float = 0.85) -> DataFrame:
    t = _t(spark, root)
    return C.label_routing_policy(_digest(spark, root, F.col("run_tag") == run_tag), t.model_roster, t.intent_catalog, run_tag, target)


def approx_predicted_label_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return C.heavy_hitters(_digest(spark, root))


def approx_distinct_texts_per_model(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct calls (the digest has one row per call) and a HyperLogLog++ count of texts."""
    return _digest(spark, root).groupBy("run_tag", "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.approx_count_distinct("text", 0.01).cast("double").alias("distinct_texts"),
    )


def stratified_error_audit_sample(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    return C.error_audit_sample(_digest(spark, root), seed)


def resume_unfinished_calls(spark: SparkSession, root: str, run_tag: str = "0.9") -> DataFrame:
    """Planned requests of ``run_tag`` still lacking a finished call (what a resumed run sends)."""
    t = _t(spark, root)
    return runs.missing_requests(_plan(t), t.verify_calls, run_tag)


# ---- stored outputs and merges ------------------------------------------------------------


def cost_ledger_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes request rows and statistics as quoted CSV by run tag and model; returns the stored rows."""
    calls = _t(spark, root).verify_calls
    return runs.export_cost_ledger(calls, out or runs.fresh_dir(spark, "cost_ledger_export"), digest=_stored_digest(spark, root))


def experiment_evaluation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    path = out or runs.fresh_dir(spark, "experiment_evaluation")
    return runs.evaluate_experiment(t.result_rows, t.ledger_lines, t.model_roster, t.intent_catalog, path)


def metric_long_series(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    board = runs.configured_leaderboard(t.result_rows, t.model_roster)
    wide = stored.cost_comparison_wide(stored.cost_report_parse(t.ledger_lines), t.model_roster, costs.SUMMARY_STATISTICS)
    return runs.metric_series(board, store.six_significant(wide, list(costs.SUMMARY_STATISTICS)))


def predictions_partition_overwrite(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    path = out or runs.fresh_dir(spark, "predictions_partition_overwrite")
    new_rows = _digest(spark, root).filter(F.col("status").isin(*responses.CONNECTED))
    runs.seed_predictions(stored.stored_predictions_load(t.result_rows), path)
    return runs.overwrite_prediction_partitions(new_rows, path)


def dataset_from_generation_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Appends generated sentences to a dataset store by code and writes the run summary."""
    t = _t(spark, root)
    path = out or runs.fresh_dir(spark, "dataset_from_generation_log")
    rows = runs.append_generated(t.gen_calls, t.intent_catalog, f"{path}/dataset", path)
    return rows.select("call_id", "seq", "intent_type", "text", "code", "generated_at")


# ---- statistical views -------------------------------------------------------------------------


def bootstrap_accuracy_intervals(spark: SparkSession, root: str, replicates: int = 200, seed: int = 11) -> DataFrame:
    return quality.bootstrap_accuracy(_digest(spark, root), replicates, seed)


def consensus_truth_estimation(spark: SparkSession, root: str, iterations: int = 10) -> DataFrame:
    t = _t(spark, root)
    latest = C.latest_predictions(_stored_digest(spark, root), t.model_roster)
    return quality.consensus_truth(latest, t.intent_catalog, iterations)


def ngram_intent_baseline(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.ngram_baseline(dataset.clean_dataset(t.intent_samples), t.intent_catalog).select("sample_id", "truth", "pred")


# ---- further reports ---------------------------------------------------------------------------


def retry_cost_overhead(spark: SparkSession, root: str) -> DataFrame:
    return costs.retry_cost_overhead(_digest(spark, root))


def latency_by_length_band(spark: SparkSession, root: str) -> DataFrame:
    return costs.latency_by_length_band(_digest(spark, root))


def dataset_length_limits(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dataset.length_limit_exposure(dataset.clean_dataset(t.intent_samples), t.intent_catalog)


def label_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    ds = dataset.clean_dataset(t.intent_samples).select(F.col("intent_type").alias("label"))
    preds = C.prediction_rows(_digest(spark, root)).select(F.col("pred").alias("label"))
    return labels.spelling_variants(ds, preds, t.intent_catalog)


def unrouted_request_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return planning.unrouted_requests(_digest(spark, root), t.route_rules)


def model_cascade_simulation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return C.model_cascades(_digest(spark, root), t.model_roster, t.intent_catalog)


def verification_sample_plan(spark: SparkSession, root: str, margin: float = 0.02, seed: int = 7) -> DataFrame:
    """The classification requests that suffice to know each model's accuracy within ``margin``, judged by all logged runs."""
    t = _t(spark, root)
    latest = C.latest_predictions(_stored_digest(spark, root), t.model_roster)
    return sampling.sample_requests(_plan(t), latest, margin, seed)[0]


def sampled_run_accuracy(spark: SparkSession, root: str, run_tag: str = "0.9", margin: float = 0.02, seed: int = 7) -> DataFrame:
    """What a smaller run would have told about ``run_tag``, beside the accuracy of the whole run; the other runs show where models disagree."""
    t = _t(spark, root)
    latest = C.latest_predictions(_stored_digest(spark, root), t.model_roster)
    run = latest.where(F.col("run_tag") == run_tag)
    drawn, rates = sampling.sample_requests(run, latest.where(F.col("run_tag") != run_tag), margin, seed)
    right = F.coalesce(F.col("pred") == F.col("truth"), F.lit(False)).cast("int")
    return sampling.sampled_accuracy(drawn, rates).join(run.groupBy("model").agg(F.avg(right).alias("whole_accuracy")), "model")


def misspelt_label_matches(spark: SparkSession, root: str) -> DataFrame:
    """Labels in the dataset, in new and in stored predictions that are one or two edits from a catalog label."""
    t = _t(spark, root)
    used = dataset.clean_dataset(t.intent_samples).select(F.col("intent_type").alias("label"))
    used = used.unionByName(C.prediction_rows(_digest(spark, root)).select(F.col("pred").alias("label")))
    both = stored.scored_rows(t.result_rows).select(F.explode(F.array("truth", "pred")).alias("label"))
    return labels.misspelt_labels(used.unionByName(both), t.intent_catalog)


def difficulty_adjusted_accuracy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Also stores every sample's difficulty under ``out``; the column ``converged`` tells whether the fit settled."""
    t = _t(spark, root)
    latest = C.latest_predictions(_digest(spark, root), t.model_roster)
    return difficulty.difficulty_adjusted_accuracy(latest, out or runs.fresh_dir(spark, "difficulty"))


def scores_after_run_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scores the stored predictions, then merges the log's runs one after another; replaced rows no longer count."""
    path = out or runs.fresh_dir(spark, "scores")
    old = stored.scored_rows(_t(spark, root).result_rows).withColumn("model", stored.model_of(F.col("file_path")))
    reports.merge_scores(old, f"{path}/counts")
    new = C.prediction_rows(_digest(spark, root)).select("run_tag", "model", normalize_label(F.col("truth")).alias("truth"), "pred")
    store.write_partitioned(new, f"{path}/new", ["run_tag", "model"])
    arrived = spark.read.schema(new.schema).parquet(f"{path}/new")
    for run in collect_small(arrived.select("run_tag").distinct()):
        reports.merge_scores(arrived.where(F.col("run_tag") == run.run_tag), f"{path}/counts")
    return reports.current_scores(spark, f"{path}/counts")


def comparison_report_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes ``<run tag>/summary.csv`` (costs) and ``<run tag>/model_metrics_summary.csv`` (quality); returns what the files hold."""
    t = _t(spark, root)
    path = out or runs.fresh_dir(spark, "comparison-reports")
    wide = stored.cost_comparison_wide(stored.cost_report_parse(t.ledger_lines), t.model_roster, costs.SUMMARY_STATISTICS)
    cost_columns, quality_columns = list(costs.SUMMARY_STATISTICS), list(runs.QUALITY_METRICS)
    reports.write_report_files(store.six_significant(wide, cost_columns), ["model_pos", "model"], path, "summary.csv")
    reports.write_report_files(runs.configured_leaderboard(t.result_rows, t.model_roster), ["rank", "model"], path, "model_metrics_summary.csv")
    read = [reports.read_report_files(spark, path, *file) for file in (("summary.csv", cost_columns), ("model_metrics_summary.csv", quality_columns))]
    return read[0].unionByName(read[1])
