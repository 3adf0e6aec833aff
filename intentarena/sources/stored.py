"""Stored outputs of earlier runs: prediction rows and two-section cost reports.

Both were written per run tag and model under
``.../verify_dataset/<run_tag>/<model>/``; the path carries the run tag and
model, which are recovered from ``file_path``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentarena.functions.plan import small
from intentarena.functions.text import normalize_label, sql_normalize_label, sql_strip, ustrip

PATH_PATTERN = r"verify_dataset/([^/]+)/([^/]+)"

# A decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The aggregate section starts at the first line that, stripped, is one or
# more '=' followed later by the word aggregate, in any case.
MARKER_PATTERN = r"(?i)^=+.*aggregate"


def run_tag_of(path: Column) -> Column:
    return F.regexp_extract(path, PATH_PATTERN, 1)


def model_of(path: Column) -> Column:
    return F.regexp_extract(path, PATH_PATTERN, 2)


def stored_predictions_load(rows: DataFrame) -> DataFrame:
    """Stored prediction rows with run tag and model from the path and a shift flag.

    Files were written without quoting, so a comma in the text moved fields
    into ``overflow``; such rows are ``malformed``.
    """
    return rows.select(
        "row_id",
        run_tag_of(F.col("file_path")).alias("run_tag"),
        model_of(F.col("file_path")).alias("path_model"),
        "model",
        "text",
        "predict_intent",
        "groundtruth_intent",
        (F.col("overflow").isNotNull() & (F.size(F.col("overflow")) > 0)).alias("malformed"),
    )


def scored_rows(rows: DataFrame) -> DataFrame:
    """Well-formed stored rows with normalised labels, grouped by run tag and model."""
    malformed = F.col("overflow").isNotNull() & (F.size(F.col("overflow")) > 0)
    return rows.filter(~malformed).select(
        "row_id",
        run_tag_of(F.col("file_path")).alias("run_tag"),
        "model",
        "file_path",
        "line_no",
        normalize_label(F.col("groundtruth_intent")).alias("truth"),
        normalize_label(F.col("predict_intent")).alias("pred"),
    )


def repaired_predictions(rows: DataFrame) -> DataFrame:
    """Stored prediction rows with the fields that unquoted commas shifted put back.

    The last two pieces of a shifted line are its labels; everything before
    them is the text, commas included.
    """
    pieces = F.concat(F.array("text", "predict_intent", "groundtruth_intent"), F.col("overflow"))
    shifted = F.coalesce(F.size("overflow") > 0, F.lit(False))
    text = F.array_join(F.slice(pieces, F.lit(1), F.size(pieces) - 2), ",", "")
    return rows.select(
        "row_id",
        run_tag_of(F.col("file_path")).alias("run_tag"),
        "model",
        F.when(shifted, text).otherwise(F.col("text")).alias("text"),
        F.when(shifted, F.get(pieces, F.size(pieces) - 2)).otherwise(F.col("predict_intent")).alias("predict_intent"),
        F.when(shifted, F.get(pieces, F.size(pieces) - 1)).otherwise(F.col("groundtruth_intent")).alias("groundtruth_intent"),
        shifted.alias("repaired"),
    )


def cost_report_parse(lines: DataFrame) -> DataFrame:
    """Metric name and value rows from the aggregate section of every cost report.

    Lines after a file's first marker line are stripped, split at the first
    comma and kept when the value is a number; a repeated metric keeps the
    value of its last line. Files without a marker give no rows. The marker
    position per file is a partial aggregation over that file's lines.
    """
    stripped = lines.select("file_path", "line_no", ustrip(F.col("line")).alias("s"))
    markers = stripped.filter(F.col("s").rlike(MARKER_PATTERN)).groupBy("file_path").agg(F.min("line_no").alias("_marker"))
    body = stripped.join(markers, "file_path").filter((F.col("line_no") > F.col("_marker")) & (F.length("s") > 0))
    parts = body.filter(F.col("s").contains(",")).select(
        "file_path",
        "line_no",
        ustrip(F.substring_index(F.col("s"), ",", 1)).alias("metric"),
        ustrip(F.expr("substr(s, instr(s, ',') + 1)")).alias("raw"),
    )
    numeric = parts.filter(F.col("raw").rlike(NUMBER_PATTERN)).withColumn("value", F.col("raw").try_cast("double"))
    last = numeric.groupBy("file_path", "metric").agg(F.max_by("value", "line_no").alias("value"))
    return last.select(
        "file_path", run_tag_of(F.col("file_path")).alias("run_tag"), model_of(F.col("file_path")).alias("model"), "metric", "value"
    )


def cost_comparison_wide(parsed: DataFrame, roster: DataFrame, statistics: tuple[str, ...]) -> DataFrame:
    """One row per stored (run tag, configured model) with the statistics as columns.

    When a pair has several report files, the greatest ``file_path`` supplies
    the values; a statistic it lacks is null. The pivot values are the fixed
    statistic names, so Spark needs no extra pass to find them.
    """
    configured = roster.filter(F.col("model_pos").isNotNull()).select("model", "model_pos")
    latest = parsed.groupBy("run_tag", "model").agg(F.max("file_path").alias("file_path"))
    chosen = parsed.join(latest, ["run_tag", "model", "file_path"]).filter(F.col("metric").isin(*statistics))
    wide = chosen.groupBy("run_tag", "model").pivot("metric", list(statistics)).agg(F.first("value"))
    out = latest.join(wide, ["run_tag", "model"], "left").join(small(configured), "model")
    return out.select("run_tag", "model", "model_pos", *[F.col(s).cast("double").alias(s) for s in statistics])


def cost_ledger_reconciliation(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Reported totals of each cost report against sums of its own request lines.

    Request lines are those after the header and before the first empty line;
    fields 2 and 6 are token counts, 5 and 9 costs.
    """
    first_blank = (
        lines.filter(F.length(ustrip(F.col("line"))) == 0).groupBy("file_path").agg(F.min("line_no").alias("_blank"))
    )
    req = lines.join(first_blank, "file_path", "left").filter(
        (F.col("line_no") > 1) & (F.col("_blank").isNull() | (F.col("line_no") < F.col("_blank")))
    )
    fields = F.split(F.col("line"), ",")
    sums = req.select(
        "file_path",
        F.get(fields, 1).try_cast("decimal(38,10)").alias("pt"),
        F.get(fields, 5).try_cast("decimal(38,10)").alias("ct"),
        F.get(fields, 4).try_cast("decimal(38,12)").alias("pc"),
        F.get(fields, 8).try_cast("decimal(38,12)").alias("cc"),
    ).groupBy("file_path").agg(
        F.sum("pt").alias("total_prompt_tokens"),
        F.sum("ct").alias("total_completion_tokens"),
        F.round(F.sum("pc"), 6).alias("total_prompt_cost_usd"),
        F.round(F.sum("cc"), 6).alias("total_completion_cost_usd"),
    )
    metrics = ["total_prompt_tokens", "total_completion_tokens", "total_prompt_cost_usd", "total_completion_cost_usd"]
    long = sums.select(
        "file_path",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("recomputed")) for m in metrics])).alias("x"),
    ).select("file_path", "x.metric", "x.recomputed")
    reported = parsed.filter(F.col("metric").isin(*metrics)).select("file_path", "metric", F.col("value").alias("reported"))
    joined = reported.join(long, ["file_path", "metric"], "left").withColumn(
        "recomputed", F.coalesce(F.col("recomputed"), F.lit(0.0))
    )
    return joined.withColumn("matches", F.abs(F.col("reported") - F.col("recomputed")) <= F.lit(0.000001 + 1e-12)).select(
        "file_path", "metric", "reported", "recomputed", "matches"
    )


# Reference SQL (DuckDB) for tests: the same results stated relationally.
_SQL_PATH = "'verify_dataset/([^/]+)/([^/]+)'"

STORED_PREDICTIONS_LOAD_SQL = f"""
SELECT row_id,
       regexp_extract(file_path, {_SQL_PATH}, 1) AS run_tag,
       regexp_extract(file_path, {_SQL_PATH}, 2) AS path_model,
       model, text, predict_intent, groundtruth_intent,
       coalesce(len(overflow) > 0, false) AS malformed
FROM result_rows
"""

def _scored_sql() -> str:
    return f"""
SELECT row_id, regexp_extract(file_path, {_SQL_PATH}, 1) AS run_tag, model, file_path, line_no,
       {sql_normalize_label('groundtruth_intent')} AS truth,
       {sql_normalize_label('predict_intent')} AS pred
FROM result_rows
WHERE NOT coalesce(len(overflow) > 0, false)
"""


SCORED_ROWS_SQL = _scored_sql()


def _cost_report_sql() -> str:
    s = sql_strip("line")
    return f"""
WITH stripped AS (SELECT file_path, line_no, {s} AS s FROM ledger_lines),
markers AS (
  SELECT file_path, min(line_no) AS marker FROM stripped
  WHERE regexp_matches(s, '^=+.*(?i:aggregate)') GROUP BY file_path),
body AS (
  SELECT b.file_path, b.line_no, b.s FROM stripped b JOIN markers m USING (file_path)
  WHERE b.line_no > m.marker AND length(b.s) > 0 AND strpos(b.s, ',') > 0),
parts AS (
  SELECT file_path, line_no,
         {sql_strip("substr(s, 1, strpos(s, ',') - 1)")} AS metric,
         {sql_strip("substr(s, strpos(s, ',') + 1)")} AS raw
  FROM body),
numeric AS (
  SELECT file_path, line_no, metric, CAST(raw AS DOUBLE) AS value FROM parts
  WHERE regexp_full_match(raw, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
SELECT file_path,
       regexp_extract(file_path, {_SQL_PATH}, 1) AS run_tag,
       regexp_extract(file_path, {_SQL_PATH}, 2) AS model,
       metric, arg_max(value, line_no) AS value
FROM numeric GROUP BY file_path, metric
"""


COST_REPORT_PARSE_SQL = _cost_report_sql()
