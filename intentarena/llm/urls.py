"""Judging URLs by host and path rules with a sort-merge range join.

A host written backwards (``net.example.blog.``) turns "this host and all its
subdomains" into an interval of sorted keys. URLs and rules are sorted together
by that key; one sweep per task keeps the rules whose interval is open on a
stack. A task starts with the rules that earlier tasks left open, so one host
may be spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentarena.llm.tables import stored


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def judge_urls(urls: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    ``rules`` has host, path (beginning with ``/``) and verdict. A rule fits
    its host and all subdomains where the URL's path begins with the rule's.
    Of rules for the same place, ``block`` wins. Rules with a null or empty
    host, and those without a verdict, fit nothing. Returns the key, host, path, rule (host and path, null
    if none fits) and verdict (``default`` if none fits). A null URL or one
    without ``://`` has an empty host and path.
    """
    parts = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = urls.select(F.col(key).cast("long").alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.lit(None).cast("string").alias("verdict"))
    given = rules.where("host <> '' and verdict is not null").groupBy("host", F.coalesce("path", F.lit("")).alias("path")).agg(F.max("verdict").alias("verdict"))
    entries = given.select(F.lit(None).cast("long").alias("id"), "host", "path", "verdict").unionByName(wanted)
    is_url = F.col("verdict").isNull()
    spread = F.xxhash64("id", "path")  # a host with many URLs fills several tasks
    entries = entries.withColumn("host_key", host_key(F.col("host"))).withColumn("is_url", is_url).withColumn("spread", spread)
    order = ["host_key", "is_url", "spread"]
    # Stored, so that every later pass sees the same rows in the same tasks.
    ranges = entries.repartitionByRange(parts, *order).withColumn("task", F.spark_partition_id())
    ranges = stored(ranges, "url-ranges")

    # Rules open at a task's first key: those of its host and parent hosts that lie in earlier tasks.
    begins = ranges.groupBy("task").agg(F.min("host_key").alias("first"))
    labels = F.split("first", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    begins = begins.where("first <> ''").select(F.col("task").alias("later"), F.explode(above).alias("host_key"))
    open_rules = ranges.where("not is_url").join(begins, "host_key").where("task < later").select(F.col("later").alias("task"), "id", "host", "path", "verdict", "host_key", "is_url", "spread")
    swept = ranges.unionByName(open_rules).repartitionById(parts, F.col("task")).sortWithinPartitions("task", *order)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, active = None, []
        for batch in batches:
            out = []
            for now, host_key, id_, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                if now != task:
                    task, active = now, []
                while active and not host_key.startswith(active[-1][0]):
                    active.pop()
                if verdict is not None:
                    active.append((host_key, path, host + path, verdict))
                    continue
                fits = [(len(name), len(above), name, said) for above, start, name, said in active if path.startswith(start)]
                out.append((id_, host, path, *(max(fits)[2:] if fits else (None, default))))
            yield pa.record_batch([pa.array([r[c] for r in out], pa.int64() if c == 0 else pa.string()) for c in range(5)], names=["id", "host", "path", "rule", "verdict"])

    judged = swept.select("task", "host_key", "id", "host", "path", "verdict").mapInArrow(sweep, "id long, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", key)
