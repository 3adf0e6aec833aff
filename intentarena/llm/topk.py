"""Exact nearest neighbours by inner product, in tiles.

Vectors are packed into tiles. Every query tile meets every tile of the
searched vectors exactly once; a matrix product scores the pair and a partial
selection keeps the best few per query. Spark merges these short lists, first
within tasks and then across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE = 4096
LANES_PER_CORE = 8
EXACT = 2.0**53


def quantised(vectors: DataFrame, key: str, vector: str, scale: int = 1024) -> DataFrame:
    """(vec_id, components): each component as ``floor(scale * x)``; rows that are null or hold a null or non-finite one are left out."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    parts = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(F.col(key).alias("vec_id"), parts.alias("components"))


def _tiles(vectors: DataFrame) -> DataFrame:
    """One row per tile: ids and components as bytes; vectors of different lengths never share a tile."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            widths = np.asarray(batch.column(1).value_lengths())
            flat, ends = np.asarray(batch.column(1).flatten()), np.cumsum(widths)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                for part in np.array_split(rows, -(-len(rows) // TILE)):
                    matrix = flat[(ends[part] - width)[:, None] + np.arange(width)]
                    yield pa.record_batch([pa.array([int(width)], pa.int32()), pa.array([ids[part].tobytes()]), pa.array([matrix.tobytes()])], names=["width", "ids", "matrix"])

    return vectors.mapInArrow(pack, "width int, ids binary, matrix binary")


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of the ``k`` best per query in one tile, ties to smaller ids, a query's own id left out."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    bound = max(1, queries.shape[1]) * float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0))
    if bound < EXACT:
        scores = (queries @ rows.T).astype(np.int64)
    else:  # too large for exact doubles
        scores = queries.astype(np.int64) @ rows.astype(np.int64).T
    out = []
    for q, row in zip(query_ids, scores):
        others = np.flatnonzero(ids != q)
        row = row[others]
        if len(row) > k:
            least = np.partition(row, len(row) - k)[len(row) - k]
            keep = np.concatenate([np.flatnonzero(row > least), np.flatnonzero(row == least)[:k]])[:k]
        else:
            keep = np.arange(len(row))
        out.append((np.full(len(keep), q), ids[others[keep]], row[keep]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.empty(0, np.int64),) * 3


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest integer inner products for each query.

    Both tables have vec_id and components (whole numbers as doubles). A row
    with the query's own vec_id is no candidate; vectors of another length
    aren't either. Repeated candidate rows count once each, a repeated query
    once. Returns query_id, rank (from 1), vec_id and score; without vectors
    there are no rows.
    """
    spark = queries.sparkSession
    # Every lane gets a copy of the queries, so there are no more of them than keep the cores busy.
    lanes = min(int(spark.conf.get("spark.sql.shuffle.partitions")), LANES_PER_CORE * spark.sparkContext.defaultParallelism)
    lane = F.pmod(F.xxhash64("ids"), F.lit(lanes))
    # Each tile of vectors goes to one lane, each query tile to all of them.
    searched = _tiles(vectors).withColumn("lane", lane.cast("int"))
    asked = _tiles(queries.dropDuplicates(["vec_id"])).select(
        "width", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, qi, q, i, m = (batch.column(c)[row].as_py() for c in range(5))
                qi, i = np.frombuffer(qi, np.int64), np.frombuffer(i, np.int64)
                found = best_of_tile(qi, np.frombuffer(q).reshape(len(qi), width), i, np.frombuffer(m).reshape(len(i), width), k)
                yield pa.record_batch([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    # Spark takes tiles for small rows and would send all copies of the queries through the driver.
    met = searched.join(asked.hint("merge"), ["lane", "width"]).select("width", "query_ids", "queries", "ids", "matrix")
    found = met.mapInArrow(score, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
