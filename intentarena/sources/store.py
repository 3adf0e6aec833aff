"""Writers for stored results, and readers that see exactly what was written.

* Partitioned Parquet tables, replaced per partition (dynamic overwrite) so
  a rerun of one (run tag, model) leaves the others untouched.
* CSV files with quoting, so commas, quotes and line breaks in texts survive
  a round trip (legacy prediction files were written unquoted).
* Append-only tables for the dataset store and the call log.

Partition columns are read back with the declared string type: a run tag
such as ``0.9`` would otherwise come back as a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ = {"header": "true", "multiLine": "true", "escape": '"', "encoding": "UTF-8"}


MAX_RECORDS_PER_FILE = 5_000_000


def cluster_for_write(df: DataFrame, by: list[str]) -> DataFrame:
    """Gather rows by the partition columns before a partitioned write, in tasks of similar size.

    Without it every task writes one file for each partition value it holds.
    A rebalancing exchange lets Spark split a partition that holds much of the
    table over as many tasks as its size needs.
    """
    columns = ", ".join(f"`{c}`" for c in by)
    return df.sparkSession.sql(f"SELECT /*+ REBALANCE({columns}) */ * FROM {{rows}}", rows=df)


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; others keep their files."""
    writer = (
        cluster_for_write(df, by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*by)
    )
    if fmt == "csv":
        writer.options(**CSV_WRITE).csv(path)
    else:
        writer.parquet(path)


def append_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Add rows to a partitioned table, keeping everything already there."""
    writer = cluster_for_write(df, by).write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*by)
    if fmt == "csv":
        writer.options(**CSV_WRITE).csv(path)
    else:
        writer.parquet(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE).csv(path)
    else:
        writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and return a DataFrame reading the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored table with its declared schema (partition columns included)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_READ).csv(path)
    return reader.parquet(path)


def six_significant(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cut values to six significant digits (``%.6g``), kept as numbers."""
    return df.select(
        *[
            F.when(F.col(c).isNotNull(), F.format_string("%.6g", F.col(c)).cast("double")).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def nine_decimals(c) -> F.Column:
    """Decimal text with exactly nine decimals, rounded half away from zero."""
    return F.round(c.cast("decimal(38,18)"), 9).cast("decimal(38,9)").cast("string")
