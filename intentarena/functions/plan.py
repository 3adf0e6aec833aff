"""Plan helpers: size-checked broadcast and a distributed dense sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentarena.session import checkpoint_root

# Lookup tables (label catalog, model roster, routing rules) are broadcast only
# after their row count is checked against this bound.
BROADCAST_ROW_LIMIT = 100_000


def small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else ``df`` unchanged.

    Configuration tables are tiny, but their size is checked rather than
    assumed; beyond the bound the planner picks a shuffle join instead.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def dense_sequence(df: DataFrame, order: list[Column], name: str, start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without a single-task window.

    Rows are range-partitioned on the ordering, numbered inside each partition,
    and shifted by the row counts of earlier partitions; that offset table has
    one row per partition, so broadcasting it is bounded by the partition count.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    ranged = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    # Range bounds come from sampling; checkpointing pins one partition
    # assignment for both the offsets and the rows that use them.
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(name, (F.col("_offset") + F.col("_local") + (start - 1)).cast("int"))
    return out.drop("_part", "_local", "_offset")


def collect_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> list:
    """Collect a lookup table to the driver after checking its size.

    Used for configuration tables (catalog, roster, rules) that become array
    literals or prompt text; raises rather than pulling an unbounded table.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"lookup table has more than {limit} rows; refusing to collect it")
    return rows


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int, name: str = "k", buckets: int = 64, salt: Column | None = None) -> DataFrame:
    """The first ``k`` rows per group in ``order``, numbered ``1..k`` in column ``name``.

    A group may hold a large share of all rows, so the ranking is done in two
    rounds: first within ``buckets`` salted sub-groups (each keeps its own top
    ``k``), then over at most ``k * buckets`` survivors per group. No task ever
    sorts a whole hot group. ``salt`` defaults to a hash of all columns.
    """
    salt_col = salt if salt is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_bucket", F.pmod(salt_col, F.lit(buckets)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy(*order)))
    survivors = local.filter(F.col("_r") <= k).drop("_r", "_bucket")
    ranked = survivors.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.filter(F.col(name) <= k)
