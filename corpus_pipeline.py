"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and
returns a DataFrame; all but the last keep the columns of ``documents``.
``run`` stores each step's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentarena.llm import mixing, near, packing, pii, toxicity
from intentarena.llm.jobs import VOCABULARY
from intentarena.llm.tables import read, stored, word_count


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't reject."""
    model = toxicity.fit(docs, read(spark, folder, "labels", "doc_id", "toxic"))
    return docs.where(~toxicity.toxicity(F.col("text"), F.col("lang"), model)["toxic"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles; of rows with one doc_id, one."""
    removed = near.near_duplicates(docs).where("not kept").select("doc_id")
    kept = docs.join(removed.distinct(), "doc_id", "left_anti").select(docs.columns)
    nameless = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return kept.withColumn("_nameless", nameless).dropDuplicates(["doc_id", "_nameless"]).drop("_nameless")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    # The text's hash keeps rows apart that have no id or share one.
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = pii.find_pii(docs.select(key.alias("doc_id"), "text"))
    named = lambda kind: F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))
    kinds = [named(kind) for kind in (*pii.KINDS, "id")]
    spans = found.select("doc_id", F.array_sort(F.concat(*kinds)).alias("_spans")).where(F.size("_spans") > 0).dropDuplicates(["doc_id"])
    joined = docs.join(spans.withColumnRenamed("doc_id", "_found_in"), key.eqNullSafe(F.col("_found_in")), "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(pii.masked(F.col("text"), F.col("_spans")))
    return joined.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    sized = docs.select(F.col("doc_id").alias("key"), "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(docs, mixing.mixing_plan(sized), "doc_id", "source")
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix_copies")))
    return mixed.select(*docs.columns, copies.alias("_copy")).drop("_copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every piece, and the sequence and offset where it goes."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; the last one's rows are returned."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
