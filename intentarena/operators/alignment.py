"""Finding the dataset records of results that carry no key, only the dataset's order.

A sentence that occurs once in the dataset names its record and is an anchor.
Rows between two anchors can only belong to records between them, so each such
stretch is solved on its own: the earliest and the latest record that a row can
have are found in one pass from either side, and where they agree the record is
certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentarena.functions.plan import collect_small, dense_sequence
from intentarena.sources.store import materialize

STRETCH = 4096


def last_known(df: DataFrame, value: str, by: list[str], order: str, name: str) -> DataFrame:
    """The last non-null ``value`` up to each row of its group, in ``order`` (whole numbers).

    A group may hold much of the table: rows are judged in stretches, and what
    a stretch ends with is carried on in a table with one row for each.
    """
    cut = df.withColumn("_stretch", F.floor(F.col(order) / STRETCH))
    within = Window.partitionBy(*by, "_stretch").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = cut.groupBy(*by, "_stretch").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_end"))
    carried = ends.select(*by, "_stretch", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    known = F.coalesce(F.last(value, ignorenulls=True).over(within), F.col("_carried"))
    return cut.join(carried, [*by, "_stretch"]).withColumn(name, known).drop("_stretch", "_carried")


def certain_records(rows: list, records: list[tuple]) -> list:
    """For each of ``rows`` the id of the only record it can have, else None; ``records`` has (content, id), both in order."""

    def first_fits(rows: list, records: list[tuple]) -> list | None:
        found, at = [], 0
        for row in rows:
            while at < len(records) and records[at][0] != row:
                at += 1
            if at == len(records):
                return None
            found.append(records[at][1])
            at += 1
        return found

    earliest, latest = first_fits(rows, records), first_fits(rows[::-1], records[::-1])
    if earliest is None:
        return [None] * len(rows)
    return [a if a == b else None for a, b in zip(earliest, latest[::-1])]


def _solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Solves one stretch after another; its records come before its rows."""
    columns = ["run_tag", "model", "line_no", "text", "groundtruth_intent", "sample_id"]
    now, records, rows = None, [], []

    def solve() -> pd.DataFrame:
        ids = certain_records([row[3:5] for row in rows], records)
        return pd.DataFrame([(*row, found) for row, found in zip(rows, ids)], columns=columns, dtype=object)

    for batch in batches:
        solved = []
        for run_tag, model, after, is_row, place, text, label, sample_id in zip(*(batch[c].tolist() for c in batch.columns)):
            if (run_tag, model, after) != now:
                solved.append(solve())
                now, records, rows = (run_tag, model, after), [], []
            if is_row:
                rows.append((run_tag, model, place, text, label))
            else:
                records.append(((text, label), sample_id))
        yield pd.concat(solved or [pd.DataFrame(columns=columns)])
    yield solve()


def results_with_sample_ids(results: DataFrame, clean: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Result rows with the ``sample_id`` of their dataset record, null and ``ambiguous`` where several fit.

    ``results`` has run_tag, model, line_no, text and groundtruth_intent; the
    rows of a run tag and model follow the ``order`` of the dataset's records
    (sample_id, text, intent_type), some of which may be missing. Rows that fit
    no record get none. A stretch of the dataset without any sentence that
    occurs once is solved in one task. ``out`` keeps intermediate tables.
    """
    run, content = ["run_tag", "model"], ["text", "groundtruth_intent"]
    numbered = dense_sequence(clean.withColumnRenamed("intent_type", "groundtruth_intent"), order, "place").select("sample_id", *content, F.col("place").cast("long").alias("place"))
    numbered = materialize(numbered, f"{out}/numbered")
    counts = numbered.groupBy(*content).agg(F.count(F.lit(1)).alias("times"), F.min("place").alias("anchor"), F.min("sample_id").alias("anchor_id"))
    known = results.join(counts.where("times = 1").drop("times"), content, "left")
    rows = materialize(last_known(known, "anchor", run, "line_no", "after"), f"{out}/rows")

    # Only sentences that occur again are in doubt. They stand between other anchors for each run.
    runs = collect_small(rows.select(*run).distinct())
    each = F.explode(F.array(*[F.struct(*[F.lit(r[c]).alias(c) for c in run]) for r in runs]).cast("array<struct<run_tag:string,model:string>>"))
    repeated = numbered.join(counts.where("times > 1").select(*content), content).withColumn("_run", each).select("_run.*", "place", *content, "sample_id", F.lit(None).cast("long").alias("anchor"))
    anchors = rows.where("anchor is not null").select(*run, F.col("anchor").alias("place"), "anchor")
    records = last_known(repeated.unionByName(anchors, allowMissingColumns=True), "anchor", run, "place", "after").where("anchor is null")

    after = F.coalesce("after", F.lit(-1).cast("long")).alias("after")
    doubtful = rows.where("anchor is null").select(*run, after, F.lit(True).alias("is_row"), F.col("line_no").cast("long").alias("place"), *content, F.lit(0).cast("long").alias("sample_id"))
    both = records.select(*run, after, F.lit(False).alias("is_row"), "place", *content, "sample_id").unionByName(doubtful)
    dealt = both.repartition(*run, "after").sortWithinPartitions(*run, "after", "is_row", "place")
    solved = dealt.mapInPandas(_solved, "run_tag string, model string, line_no long, text string, groundtruth_intent string, sample_id long")
    certain = rows.where("anchor is not null").select(*run, F.col("line_no").cast("long").alias("line_no"), *content, F.col("anchor_id").alias("sample_id"))
    return certain.unionByName(solved).withColumn("ambiguous", F.col("sample_id").isNull())
