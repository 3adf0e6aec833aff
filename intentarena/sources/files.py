"""Readers for the legacy file layouts, producing the tables' schemas.

* ``dataset/<code>/<timestamp>.csv``: header ``intent_type,text``, quoted
  CSV that may hold commas, quotes and line breaks inside fields.
* ``verify_dataset/<run_tag>/<model>/result.csv``: four columns written
  without quoting, so a comma in a text shifts fields into ``overflow``.
* ``verify_dataset/<run_tag>/<model>/cost.csv``: ten-column request lines,
  a blank line, a marker line and ``name,value`` statistics.

Multi-line CSV and whole-file reads cannot be split inside a file, so their
parallelism comes from the number of files; each file is one task's work.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intentarena.sources.store import CSV_READ

DATASET_CSV = T.StructType([T.StructField("intent_type", T.StringType()), T.StructField("text", T.StringType()), T.StructField("extra", T.StringType())])


def _lines(spark: SparkSession, pattern: str) -> DataFrame:
    """``file_path``, 1-based ``line_no`` and ``line`` of every text file matching ``pattern``."""
    whole = spark.read.text(pattern, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), "value")
    return whole.select(
        "file_path", F.posexplode(F.split(F.regexp_replace("value", r"(\r\n|\r|\n)\z", ""), r"\r\n|\r|\n")).alias("pos", "line")
    ).select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_dataset_files(spark: SparkSession, pattern: str | list[str], zone: str = "") -> DataFrame:
    """Dataset rows from CSV files (``<root>/*/*.csv``), with lineage and a stable id.

    The label comes from the first column, never the directory. A record's
    ``sample_id`` is a hash of its file and position among the file's rows,
    so identical sentences in one file stay separate records; ``line_no`` is
    that position plus one (the header is 1), counting records, not physical
    lines, since a quoted field may span lines. ``zone`` is the time zone of
    the file names, if not the session's.
    """
    # Multi-line CSV files are never split, so each file is read by one task
    # in file order and the increasing id orders its rows; it is used only for
    # that order, never as an identity.
    rows = (
        spark.read.schema(DATASET_CSV)
        .options(**CSV_READ)
        .option("mode", "PERMISSIVE")
        .csv(pattern)
        .select("*", F.col("_metadata.file_path").alias("file_path"), F.monotonically_increasing_id().alias("_order"))
    )
    # The file name is the time to the microsecond: yyyyMMddHHmmss + 6 digits.
    ts = F.regexp_replace(
        F.regexp_extract(F.col("file_path"), r"(\d{20})\.csv$", 1),
        r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})(\d{6})$",
        f"$1-$2-$3 $4:$5:$6.$7{zone}",
    )
    pos = F.row_number().over(Window.partitionBy("file_path").orderBy("_order"))
    return rows.select(
        F.abs(F.xxhash64("file_path", pos)).alias("sample_id"),
        "file_path",
        (pos + 1).cast("int").alias("line_no"),
        "intent_type",
        "text",
        "extra",
        F.try_to_timestamp(ts).alias("generated_at"),
    )


def read_result_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Stored prediction rows from unquoted ``result.csv`` files, fields beyond four in ``overflow``."""
    lines = _lines(spark, pattern).filter((F.col("line_no") > 1) & (F.length("line") > 0))
    f = F.split(F.col("line"), ",")
    return lines.select(
        F.abs(F.xxhash64("file_path", "line_no")).alias("row_id"),
        "file_path",
        "line_no",
        F.get(f, 0).alias("model"),
        F.get(f, 1).alias("text"),
        F.get(f, 2).alias("predict_intent"),
        F.get(f, 3).alias("groundtruth_intent"),
        F.when(F.size(f) > 4, F.slice(f, 5, 1 << 20)).alias("overflow"),
    )


def read_ledger_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Raw lines of ``cost.csv`` reports, as the ledger-lines table."""
    return _lines(spark, pattern)


def read_result_folders(spark: SparkSession, root: str, archives: str = "", run_tags: list[str] | None = None, models: list[str] | None = None) -> DataFrame:
    """Numbered lines of all files in ``root/<archives>/verify_dataset/<run tag>/<model>/``.

    ``archives`` may be a pattern such as ``archive/*``. Folders of other run
    tags or models than those asked for are not opened. A line ends with LF or
    CR LF and keeps everything else. Files may be of any size: they are read in
    pieces, whose line counts then number the lines. ``file_path`` starts below ``root``.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [f.getPath() for f in fs.globStatus(path("/".join(filter(None, [root, archives, "verify_dataset/*/*"])))) or [] if f.isDirectory()]
    wanted = lambda name, names: names is None or name in names
    folders = [str(f) for f in found if wanted(f.getName(), models) and wanted(f.getParent().getName(), run_tags)]
    if not folders:
        return spark.createDataFrame([], "file_path string, run_tag string, model string, line_no long, line string")
    # Names may hold characters that mean something in a path pattern.
    escaped = [re.sub(r"([\[\]{}*?\\\\])", r"\\\1", folder) for folder in folders]
    read = spark.read.option("lineSep", "\n").text(escaped)
    pieces = read.select(
        F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", r"\r\z", "").alias("line")
    )
    before = Window.partitionBy("uri").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("uri", "piece").agg(F.count(F.lit(1)).alias("lines")).select("uri", "piece", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("uri", "piece").orderBy("at"))
    numbered = pieces.withColumn("own", own).join(sizes, ["uri", "piece"])
    # Local paths are written with one slash or three.
    decoded = lambda uri: F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^file:/+", "file:/")
    top = decoded(F.lit(fs.makeQualified(path(root)).toUri().toString()))
    below = F.substring_index(decoded(F.col("uri")), "verify_dataset/", -1)
    file_path = F.expr("substring(path, top_length + 2)")
    return numbered.withColumn("path", decoded(F.col("uri"))).withColumn("top_length", F.length(top)).select(
        file_path.alias("file_path"),
        F.split(below, "/")[0].alias("run_tag"),
        F.split(below, "/")[1].alias("model"),
        (F.col("earlier") + F.col("own")).alias("line_no"),
        "line",
    )
