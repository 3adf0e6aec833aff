"""Runs that store results: ingest, verification, ledgers, evaluation, merges.

Each run materialises its parsed input once (a written table under the
output folder) and derives every output from that table, so expensive
parsing, and above all model calls, are never repeated by later actions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intentarena.functions.plan import small
from intentarena.operators import costs, dataset, generation, labels, metrics, planning, responses
from intentarena.operators.inference import Backend, run_inference
from intentarena.schemas import GEN_CALLS, VERIFY_CALLS
from intentarena.session import work_dir
from intentarena.sources import files, store, stored
from intentarena.sources.store import materialize

PREDICTION_COLUMNS = ["call_id", "run_tag", "model", "sample_id", "text", "groundtruth_intent", "predict_intent", "parse_status"]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint root."""
    return work_dir(spark, f"{name}/{uuid.uuid4().hex}")


# ---- dataset ---------------------------------------------------------------


def ingest_dataset(samples: DataFrame, out: str) -> DataFrame:
    """Write clean records to ``out/clean`` and dropped ones to ``out/quarantine``."""
    spark = samples.sparkSession
    clean = dataset.clean_dataset(samples)
    store.write_table(clean, f"{out}/clean")
    store.write_table(dataset.quarantined_dataset(samples), f"{out}/quarantine")
    return spark.read.schema(clean.schema).parquet(f"{out}/clean")


def publish_dataset(clean: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Add clean records to ``root`` as ``<label code>/<UTC write time>.csv`` files; returns them as read back.

    Spark writes the files to a staging folder beside ``root``; each is then
    moved under a name that no earlier file has.
    """
    spark = clean.sparkSession
    staging = f"{root.rstrip('/')}_staging/{uuid.uuid4().hex}"
    coded = labels.attach_code(clean, catalog, "intent_type", "code").select("intent_type", "text", "code")
    store.append_partitioned(coded, staging, ["code"], "csv")
    written = _hadoop_path(spark, staging, lambda fs, p: _move_by_write_time(spark, fs, p, root.rstrip("/")))
    _hadoop_path(spark, staging, lambda fs, p: fs.delete(p, True))
    if not written:
        return spark.createDataFrame([], "code int, intent_type string, text string, generated_at timestamp")
    back = files.read_dataset_files(spark, written, zone="UTC")
    code = F.regexp_extract("file_path", r"([0-9]+)/[^/]+$", 1).cast("int")
    return back.select(code.alias("code"), "intent_type", "text", "generated_at")


def _move_by_write_time(spark: SparkSession, fs, staging, root: str) -> list[str]:
    """Move the files of ``staging/code=<code>`` to ``root/<code>/<yyyyMMddHHmmssffffff>.csv``; returns the new paths."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    moved, micros = [], 0
    for folder in fs.listStatus(staging):
        if not folder.isDirectory():
            continue
        target = f"{root}/{folder.getPath().getName().removeprefix('code=')}"
        fs.mkdirs(path(target))
        for file in fs.listStatus(folder.getPath()):
            micros = max(micros + 1, file.getModificationTime() * 1000)
            while fs.exists(path(name := f"{target}/{datetime(1970, 1, 1) + timedelta(microseconds=micros):%Y%m%d%H%M%S%f}.csv")):
                micros += 1
            if not fs.rename(file.getPath(), path(name)):
                raise OSError(f"could not move {file.getPath()} to {name}")
            moved.append(name)
    return moved


# ---- predictions, costs and statistics from a call log ---------------------------


def prediction_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("call_id", T.LongType()),
            T.StructField("sample_id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("groundtruth_intent", T.StringType()),
            T.StructField("predict_intent", T.StringType()),
            T.StructField("parse_status", T.StringType()),
            T.StructField("run_tag", T.StringType()),
            T.StructField("model", T.StringType()),
        ]
    )


def record_predictions(calls: DataFrame, out: str, digest: DataFrame | None = None) -> dict[str, DataFrame]:
    """Store predictions, per-call costs and per-model statistics of a call log.

    All three tables are partitioned by ``run_tag`` and ``model`` and replace
    only the partitions present in ``calls``; a malformed answer or event line
    becomes a parse status, never an error. ``digest`` may pass an already
    stored digest of ``calls``; otherwise it is computed and stored under
    ``out``. Returns the stored tables.
    """
    spark = calls.sparkSession
    if digest is None:
        digest = materialize(responses.call_digest(calls), f"{out}/_digest")
    preds = digest.filter(F.col("status").isin(*responses.CONNECTED)).select(*PREDICTION_COLUMNS)
    store.write_partitioned(preds, f"{out}/predictions", ["run_tag", "model"])
    store.write_partitioned(costs.per_call_costs(digest), f"{out}/call_costs", ["run_tag", "model"])
    store.write_partitioned(costs.cost_summary(digest), f"{out}/cost_summary", ["run_tag", "model"])
    stored_preds = store.read_stored(spark, f"{out}/predictions", prediction_schema()).select(*PREDICTION_COLUMNS)
    return {"digest": digest, "predictions": stored_preds}


def ledger_rows(digest: DataFrame) -> DataFrame:
    """Per-call cost rows in the legacy ten-column layout, with costs at nine decimals."""
    c = costs.per_call_costs(digest)

    def dec_text(col: str) -> F.Column:
        s = F.col(col).cast("string")
        return F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")).otherwise(s)

    return c.select(
        "call_id",
        "run_tag",
        "model",
        "prompt_tokens",
        dec_text("prompt_price_unit").alias("prompt_price_unit"),
        dec_text("prompt_unit_price").alias("prompt_unit_price"),
        store.nine_decimals(F.col("prompt_cost_usd")).alias("prompt_cost_usd"),
        "completion_tokens",
        dec_text("completion_price_unit").alias("completion_price_unit"),
        dec_text("completion_unit_price").alias("completion_unit_price"),
        store.nine_decimals(F.col("completion_cost_usd")).alias("completion_cost_usd"),
        store.nine_decimals(F.col("latency_sec")).alias("latency_sec"),
    )


LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("prompt_tokens", T.LongType()),
        T.StructField("prompt_price_unit", T.StringType()),
        T.StructField("prompt_unit_price", T.StringType()),
        T.StructField("prompt_cost_usd", T.StringType()),
        T.StructField("completion_tokens", T.LongType()),
        T.StructField("completion_price_unit", T.StringType()),
        T.StructField("completion_unit_price", T.StringType()),
        T.StructField("completion_cost_usd", T.StringType()),
        T.StructField("latency_sec", T.StringType()),
        T.StructField("run_tag", T.StringType()),
        T.StructField("model", T.StringType()),
    ]
)


def export_cost_ledger(calls: DataFrame, out: str, digest: DataFrame | None = None) -> DataFrame:
    """Write request rows and the 13 statistics as two quoted CSV tables by run tag and model."""
    spark = calls.sparkSession
    if digest is None:
        digest = materialize(responses.call_digest(calls), f"{out}/_digest")
    store.write_partitioned(ledger_rows(digest), f"{out}/requests", ["run_tag", "model"], fmt="csv")
    store.write_partitioned(costs.cost_summary(digest), f"{out}/statistics", ["run_tag", "model"], fmt="csv")
    back = store.read_stored(spark, f"{out}/requests", LEDGER_SCHEMA, fmt="csv")
    return back.select(
        "call_id", "run_tag", "model", "prompt_tokens", "prompt_price_unit", "prompt_unit_price", "prompt_cost_usd",
        "completion_tokens", "completion_price_unit", "completion_unit_price", "completion_cost_usd", "latency_sec",
    )


# ---- evaluation of stored results -------------------------------------------------------


QUALITY_METRICS = ("accuracy", "precision", "recall", "f1")
COST_SERIES = (
    "success_rate",
    "avg_latency_sec",
    "total_prompt_cost_usd",
    "total_completion_cost_usd",
    "total_cost_usd",
    "avg_prompt_tokens",
    "avg_completion_tokens",
)


def configured_leaderboard(result_rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Leaderboard over stored rows, restricted to configured models (ranks as computed over all)."""
    scored = stored.scored_rows(result_rows)
    board = metrics.leaderboard(metrics.macro_scores(metrics.confusion_counts(scored)))
    configured = small(planning.configured_models(roster).select("model"))
    return board.join(configured, "model", "left_semi").select("run_tag", "model", *QUALITY_METRICS, "rank")


def metric_series(board: DataFrame, wide: DataFrame) -> DataFrame:
    """Long ``(metric, run_tag, model, value)`` rows for charts; missing values are left out."""
    q = board.unpivot(["run_tag", "model"], list(QUALITY_METRICS), "metric", "value")
    c = wide.select("run_tag", "model", *[F.col(m).cast("double").alias(m) for m in COST_SERIES]).unpivot(
        ["run_tag", "model"], list(COST_SERIES), "metric", "value"
    )
    return q.unionByName(c).filter(F.col("value").isNotNull()).select("metric", "run_tag", "model", F.col("value").cast("double"))


def evaluate_experiment(result_rows: DataFrame, ledger_lines: DataFrame, roster: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Report step: leaderboard, cost comparison, dense matrices, chart series, malformed rows.

    Writes ``out/cost_comparison`` (six significant digits), ``out/leaderboard``
    (full precision), ``out/confusion`` (partitioned by run tag and model),
    ``out/metric_series`` and ``out/malformed``; returns the stored leaderboard.
    """
    spark = result_rows.sparkSession
    loaded = stored.stored_predictions_load(result_rows)
    store.write_table(loaded.filter("malformed"), f"{out}/malformed")
    scored = stored.scored_rows(result_rows)
    counts = materialize(metrics.confusion_counts(scored), f"{out}/_counts")
    board = metrics.leaderboard(metrics.macro_scores(counts))
    configured = small(planning.configured_models(roster).select("model"))
    board = board.join(configured, "model", "left_semi").select("run_tag", "model", *QUALITY_METRICS, "rank")
    store.write_table(board, f"{out}/leaderboard")
    wide = stored.cost_comparison_wide(stored.cost_report_parse(ledger_lines), roster, costs.SUMMARY_STATISTICS)
    store.write_table(store.six_significant(wide, list(costs.SUMMARY_STATISTICS)), f"{out}/cost_comparison")
    enc = labels.label_encoding(scored, catalog, roster)
    dense = metrics.dense_confusion(counts, labels.label_universe(scored), enc)
    store.write_partitioned(dense, f"{out}/confusion", ["run_tag", "model"])
    stored_board = spark.read.parquet(f"{out}/leaderboard")
    stored_wide = spark.read.parquet(f"{out}/cost_comparison")
    store.write_table(metric_series(stored_board, stored_wide), f"{out}/metric_series")
    return stored_board


# ---- merging new runs into stored predictions --------------------------------------------------


MERGED_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("src_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("predict_intent", T.StringType()),
        T.StructField("groundtruth_intent", T.StringType()),
        T.StructField("run_tag", T.StringType()),
        T.StructField("model", T.StringType()),
    ]
)


def seed_predictions(stored_rows: DataFrame, path: str) -> None:
    """Start a predictions table from rows loaded out of earlier result files; an existing table stays as it is."""
    if exists(stored_rows.sparkSession, path):
        return
    old = stored_rows.select(
        F.lit("stored").alias("origin"), F.col("row_id").alias("src_id"), "text", "predict_intent", "groundtruth_intent",
        "run_tag", F.col("path_model").alias("model"),
    )
    store.write_partitioned(old, path, ["run_tag", "model"])


def overwrite_prediction_partitions(new_rows: DataFrame, path: str) -> DataFrame:
    """Merge a new run into a predictions table: each (run tag, model) in it replaces that pair's rows.

    Only the new rows are written, with dynamic partition overwrite, so all
    other pairs keep theirs. Returns what a reader then sees.
    """
    spark = new_rows.sparkSession
    new = new_rows.select(
        F.lit("new").alias("origin"), F.col("call_id").alias("src_id"), "text", "predict_intent", "groundtruth_intent",
        "run_tag", "model",
    )
    store.write_partitioned(new, path, ["run_tag", "model"])
    back = store.read_stored(spark, path, MERGED_SCHEMA)
    return back.select("origin", "src_id", "run_tag", "model", "text", "predict_intent", "groundtruth_intent")


def repair_predictions(result_rows: DataFrame, out: str) -> DataFrame:
    """Store all earlier prediction rows with shifted fields put back, by run tag and model; returns them as stored."""
    fixed = stored.repaired_predictions(result_rows)
    store.write_partitioned(fixed, out, ["run_tag", "model"])
    back = store.read_stored(result_rows.sparkSession, out, fixed.schema)
    # A folder name can't be empty, so an empty value reads back as null.
    return back.select([F.coalesce(c, F.lit("")).alias(c) if c in ("run_tag", "model") else F.col(c) for c in fixed.columns])


# ---- call log upsert ---------------------------------------------------------------------------

PARTS_PER_DAY = 8


def upsert_calls(batch: DataFrame, table: str, key: str = "call_id") -> None:
    """Merge a batch of call records into a stored table keyed by ``key``.

    The table is partitioned by send date. Only new records are written, so
    merging a batch again changes nothing. Where a batch brings another record
    for a stored key, that one gives way, and only the dates of such records
    are rewritten, through a staging table, so the table is never read while
    overwritten.
    """
    spark = batch.sparkSession
    mark, names = F.xxhash64(*batch.columns), [c for c in batch.columns if c != key]
    fresh = batch.withColumn("_day", F.coalesce(F.to_date("sent_at"), F.lit("1970-01-01").cast("date")))
    if not fresh.groupBy(key).agg(F.min("_day").alias("a"), F.max("_day").alias("b")).where("a < b").isEmpty():
        fresh = fresh.dropDuplicates([key])
    read = lambda days: spark.read.schema(fresh.schema).parquet(table).filter(F.col("_day").isin(list(days)))
    rows, rewritten = fresh.withColumn("_held", F.lit(False)), set()
    if exists(spark, table):
        held = read(r["_day"] for r in fresh.select("_day").distinct().collect())  # one row for each calendar day
        marks = held.select(key, mark.alias("_old"), F.col("_day").alias("_was"))
        changed = fresh.select(key, "_day", mark.alias("_new")).join(marks, key).where("_new != _old")
        rewritten = {day for r in changed.select("_day", "_was").distinct().collect() for day in r}
        # A changed record is no new one, even if it moves to another day.
        known = held.select(key, "_day").unionByName(changed.select(key, "_day")) if rewritten else held.select(key, "_day")
        rows = rows.unionByName(known.withColumn("_held", F.lit(True)), allowMissingColumns=True)
    # Records travel once: the same exchange finds copies and gathers each day's rows for its files.
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(PARTS_PER_DAY))).repartition("_day", "_part")
    once = dealt.groupBy("_day", "_part", key).agg(F.max("_held").alias("_held"), F.first(F.struct(*names)).alias("_row")).where("NOT _held")
    once.select(key, "_row.*", "_day").write.mode("append").option("compression", "zstd").partitionBy("_day").parquet(table)
    if rewritten:
        keys = changed.select(key).distinct()
        merged = read(rewritten).join(keys, key, "left_anti").unionByName(fresh.dropDuplicates([key]).join(keys, key, "left_semi"))
        staging = f"{table.rstrip('/')}_staging/{uuid.uuid4().hex}"
        store.write_partitioned(materialize(merged, staging), table, ["_day"])
        _hadoop_path(spark, staging, lambda fs, p: fs.delete(p, True))


def read_calls(spark: SparkSession, table: str) -> DataFrame:
    schema = T.StructType(list(VERIFY_CALLS.fields) + [T.StructField("_day", T.DateType())])
    return spark.read.schema(schema).parquet(table).drop("_day")


def _hadoop_path(spark: SparkSession, path: str, use):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return use(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p)


def exists(spark: SparkSession, path: str) -> bool:
    return _hadoop_path(spark, path, lambda fs, p: fs.exists(p))


# ---- sending requests --------------------------------------------------------------------------------


CALLS_PER_TASK = 1000  # what a lost task has to send again, at most
GENERATE_TIMEOUT, CLASSIFY_TIMEOUT = 90, 60


def store_responses(
    requests: DataFrame, backend: Backend, path: str, partitions: int | None = None, mode: str = "append", timeout: float | None = CLASSIFY_TIMEOUT,
    layout: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Call the backend once per request and write the responses, in ``layout`` if given; returns the stored responses.

    Everything downstream reads the stored table, so the service is called
    exactly once per request per run (task retries aside).
    """
    tasks = partitions or max(requests.sparkSession.sparkContext.defaultParallelism, -(-requests.count() // CALLS_PER_TASK))
    answered = run_inference(requests, backend, tasks, timeout=timeout)
    answered = layout(answered) if layout else answered
    answered.write.mode(mode).parquet(path)
    return requests.sparkSession.read.schema(answered.schema).parquet(path)


def verification_requests(clean: DataFrame, roster: DataFrame, rules: DataFrame, run_tag: str) -> DataFrame:
    """Planned classification requests with routing, payload, a stable call id and the serving model's parameters.

    ``violations`` names declared input limits that a request breaks. It is
    information only: every request is sent, with its whole text.
    """
    plan = planning.classification_plan(clean, roster)
    rule_rows = planning.collect_small(rules)
    routed = plan.withColumn("payload", planning.payload_column()).withColumn("route", planning.route(F.col("model"), rule_rows))
    routed = routed.withColumn("routed_model", F.col("route.routed_model"))
    settings = roster.groupBy(F.col("model").alias("routed_model")).agg(F.any_value("params").alias("params"))
    routed = routed.join(small(settings), "routed_model", "left")
    rid = F.sha2(F.concat_ws("|", F.lit("verify"), F.lit(run_tag), F.col("sample_id"), F.col("model")), 256)
    return routed.select(
        rid.alias("request_id"),
        F.abs(F.xxhash64(rid)).alias("call_id"),
        F.lit(run_tag).alias("run_tag"),
        "sample_id",
        "model",
        "stage",
        "text",
        "groundtruth_intent",
        "payload",
        "routed_model",
        "params",
        planning.request_violations(F.col("stage"), F.col("model"), F.col("text")).alias("violations"),
    )


def _as_call_log(answered: DataFrame) -> DataFrame:
    """Responses in the call-log layout (one row per call)."""
    return answered.select(
        "call_id", "run_tag", "sample_id", "model", "stage", "text", "groundtruth_intent",
        F.lit(1).alias("attempt"), F.current_timestamp().alias("sent_at"), F.current_timestamp().alias("logged_at"),
        F.col("http_status").cast("int"), "error", "body",
    )


def verify_models(samples: DataFrame, roster: DataFrame, rules: DataFrame, backend: Backend, out: str, run_tag: str = "0.9", partitions: int | None = None) -> dict[str, DataFrame]:
    """End to end: every clean sentence to every configured model, then stored results.

    Writes ``out/calls`` (the raw call log), ``out/predictions``,
    ``out/call_costs`` and ``out/cost_summary``.
    """
    clean = dataset.clean_dataset(samples)
    reqs = materialize(verification_requests(clean, roster, rules, run_tag), f"{out}/_requests")
    calls = store_responses(reqs, backend, f"{out}/calls", partitions, mode="overwrite", layout=_as_call_log)
    return record_predictions(calls, out)


def generation_requests(catalog: DataFrame, roster: DataFrame, count: int, batches: int) -> DataFrame:
    return writer_requests(planning.generation_plan(catalog, count, batches), catalog, roster)


def writer_requests(plan: DataFrame, catalog: DataFrame, roster: DataFrame) -> DataFrame:
    """The requests of a generation plan, with the writer model's name, prompt and payload."""
    plan = plan.withColumn("prompt", planning.generation_prompt_column(catalog))
    writer = planning.collect_small(roster.filter(F.col("role") == "writer").select("model"))
    model = writer[0]["model"] if writer else None
    named = plan.withColumn("query", F.col("prompt")).withColumn("conversation_uid", F.col("request_id"))
    return named.select(
        "request_id", "batch", "code", "intent_type", "generate_count", "stage", "prompt",
        F.lit(model).alias("model"), planning.generation_payload_column().alias("payload"),
    )


def generate_dataset(catalog: DataFrame, roster: DataFrame, backend: Backend, dataset_store: str, out: str, count: int = 5, batches: int = 1, partitions: int | None = None) -> DataFrame:
    """End to end: ask the writer model for sentences per label and append them to the dataset store.

    One failed call does not stop the others; it yields no sentences and a
    summary row with ``success`` false.
    """
    reqs = generation_requests(catalog, roster, count, batches)
    return send_generation(reqs, catalog, backend, dataset_store, out, partitions)


def send_generation(requests: DataFrame, catalog: DataFrame, backend: Backend, dataset_store: str, out: str, partitions: int | None = None) -> DataFrame:
    """Send generation requests once each and append the sentences they return; returns this batch's sentences."""
    sent = store_responses(requests, backend, f"{out}/_responses", partitions, mode="overwrite", timeout=GENERATE_TIMEOUT)
    log = sent.select(
        F.abs(F.xxhash64("request_id")).alias("call_id"), F.lit("generated").alias("run_tag"),
        F.col("request_id").alias("conversation_uid"), "stage", F.col("generate_count").cast("string").alias("generate_count"),
        "intent_type", F.col("prompt").alias("query"), "model", F.current_timestamp().alias("sent_at"),
        F.col("http_status").cast("int"), "error", "body",
    )
    calls = materialize(log, f"{out}/calls")
    return append_generated(calls, catalog, dataset_store, out)


def top_up_dataset(
    clean: DataFrame, catalog: DataFrame, roster: DataFrame, backend: Backend, dataset_store: str, out: str, target: int | None = None, count: int = 5, partitions: int | None = None
) -> DataFrame:
    """Ask the writer model for the sentences that labels lack to reach ``target`` records.

    ``target`` is by default the number of records of the fullest label.
    Sentences that earlier runs added to ``dataset_store`` count, so a rerun asks
    only for what is still missing. Returns the labels that were short, as they
    were before: code, intent_type, records, missing and requests.
    """
    spark = clean.sparkSession
    held = clean.select("intent_type")
    if exists(spark, dataset_store):
        held = held.unionByName(spark.read.schema("intent_type string").parquet(dataset_store).select("intent_type"))
    counts = held.groupBy("intent_type").agg(F.count(F.lit(1)).alias("records"))
    labelled = catalog.select("code", F.col("label").alias("intent_type")).join(counts, "intent_type", "left").na.fill(0, ["records"])
    wanted = F.lit(target).cast("long") if target is not None else F.max("records").over(Window.partitionBy(F.lit(0)))  # one row a label
    short = labelled.withColumn("missing", wanted - F.col("records")).where("missing > 0")
    short = materialize(short.select("code", "intent_type", "records", "missing", F.ceil(F.col("missing") / count).alias("requests")), f"{out}/missing")
    rid = F.sha2(F.concat_ws("|", F.lit("top up"), "code", "records", "batch", F.lit(count)), 256)
    plan = short.withColumn("batch", F.explode(F.sequence(F.lit(1), F.col("requests")))).select(
        F.col("batch").cast("int").alias("batch"), "code", "intent_type", F.lit(count).alias("generate_count"), F.lit(planning.GENERATION_STAGE).alias("stage"), rid.alias("request_id")
    )
    send_generation(materialize(writer_requests(plan, catalog, roster), f"{out}/_requests"), catalog, backend, dataset_store, out, partitions)
    return short


def append_generated(gen_calls: DataFrame, catalog: DataFrame, dataset_store: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Generated sentences with codes appended to the dataset store by code; summary written.

    Earlier batches in the store are kept; sentences are neither capped nor
    deduplicated. ``fmt="csv"`` writes quoted CSV folders per code, the
    legacy dataset layout. Returns this batch's rows.
    """
    digest = materialize(generation.generation_digest(gen_calls), f"{out}/_gen_digest")
    rows = generation.dataset_rows(digest, catalog)
    batch = materialize(rows, f"{out}/_batch")
    # Dataset files have the label and the sentence as their first two columns.
    store.append_partitioned(batch.select("intent_type", "text", "code") if fmt == "csv" else batch, dataset_store, ["code"], fmt)
    store.write_table(generation.generation_run_summary(digest), f"{out}/summary")
    return batch


def resend_generation(call_log: str, catalog: DataFrame, backend: Backend, dataset_store: str, out: str, partitions: int | None = None) -> DataFrame:
    """Send generation requests without a finished call again, exactly as logged.

    The responses are appended to the call log and their sentences to the
    dataset store. Returns the requests that were missing; a rerun lists only
    what is missing then. ``out/calls`` keeps this run's responses, from which
    :func:`append_generated` can add the sentences if the run stops before it.
    """
    spark = catalog.sparkSession
    missing = generation.unfinished_requests(spark.read.schema(GEN_CALLS).parquet(call_log))
    # The id follows from the last try, so a repeated task sends the same one.
    rid = F.sha2(F.concat_ws("|", F.lit("resend"), "conversation_uid", "call_id"), 256)
    todo = materialize(missing.select("*", rid.alias("request_id"), planning.generation_payload_column().alias("payload")), f"{out}/_requests")
    sent = store_responses(todo, backend, f"{out}/_responses", partitions, mode="overwrite", timeout=GENERATE_TIMEOUT)
    answered = sent.withColumn("call_id", F.abs(F.xxhash64("request_id"))).withColumn("sent_at", F.current_timestamp())
    calls = materialize(answered.select(GEN_CALLS.names), f"{out}/calls")
    calls.write.mode("append").parquet(call_log)
    append_generated(calls, catalog, dataset_store, out)
    return todo.select("conversation_uid", "payload")


def resume(plan: DataFrame, call_log: str, run_tag: str, backend: Backend, partitions: int | None = None) -> DataFrame:
    """Send only planned requests that lack a finished call in the log, then append their responses.

    Returns the requests that were still missing. Running it again after
    another stop lists and sends only what is still missing.
    """
    spark = plan.sparkSession
    logged = read_calls_or_empty(spark, call_log)
    missing = missing_requests(plan, logged, run_tag, keep_plan_columns=True)
    tried = logged.filter(F.col("run_tag") == run_tag).groupBy("sample_id", "model").agg(F.max("attempt").alias("tried"))
    missing = missing.join(tried, ["sample_id", "model"], "left")
    pending = f"{call_log.rstrip('/')}_pending/{uuid.uuid4().hex}"
    todo = materialize(
        missing.select(
            F.sha2(F.concat_ws("|", F.lit("verify"), F.lit(run_tag), "sample_id", "model", F.expr("uuid()")), 256).alias("request_id"),
            "sample_id", "model", "text", "groundtruth_intent", "stage", (F.coalesce("tried", F.lit(0)) + 1).cast("int").alias("attempt"),
        ),
        f"{pending}/requests",
    )
    reqs = todo.withColumn("payload", planning.payload_column())
    answered = store_responses(reqs, backend, f"{pending}/responses", partitions).select(
        F.abs(F.xxhash64("request_id")).alias("call_id"), F.lit(run_tag).alias("run_tag"), "sample_id", "model", "stage",
        "text", "groundtruth_intent", "attempt", F.current_timestamp().alias("sent_at"),
        F.current_timestamp().alias("logged_at"), F.col("http_status").cast("int"), "error", "body",
    )
    answered.write.mode("append").parquet(call_log)
    return todo.select("sample_id", "model")


def read_calls_or_empty(spark: SparkSession, path: str) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(VERIFY_CALLS).parquet(path)
    return spark.createDataFrame([], VERIFY_CALLS)


def missing_requests(plan: DataFrame, calls: DataFrame, run_tag: str, keep_plan_columns: bool = False) -> DataFrame:
    """Planned (sample_id, model) pairs without a finished call under ``run_tag`` for that exact model name.

    The finished pairs are made distinct before the anti join, so a sample
    with many calls (a hot canary) adds one row to the join, not thousands.
    """
    done = (
        responses.answer_digest(calls.filter(F.col("run_tag") == run_tag), ("model", "sample_id"))
        .filter(F.col("status") == "finished")
        .select("sample_id", "model")
        .distinct()
    )
    rows = plan if keep_plan_columns else plan.select("sample_id", "model")
    return rows.join(done, ["sample_id", "model"], "left_anti")
