"""The labelled sentence dataset: cleaning, quarantine and label balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intentarena.functions.text import sql_strip, ustrip
from intentarena.operators.labels import attach_code


def _stripped_records(samples: DataFrame) -> DataFrame:
    """One row per sample_id (repeated records are copies) with stripped label and text."""
    return samples.select(
        "sample_id",
        "file_path",
        "line_no",
        ustrip(F.col("intent_type")).alias("intent_type"),
        ustrip(F.col("text")).alias("text"),
    ).dropDuplicates(["sample_id"])


def _has(c: str):
    return F.col(c).isNotNull() & (F.length(F.col(c)) > 0)


def clean_dataset(samples: DataFrame) -> DataFrame:
    """Records whose stripped label and stripped text are both non-empty.

    The label comes from the label column, never from the directory; copies
    of a sentence under other sample ids are all kept.
    """
    return _stripped_records(samples).filter(_has("intent_type") & _has("text"))


def quarantined_dataset(samples: DataFrame) -> DataFrame:
    """Dropped records with the reason: ``missing_label`` or ``missing_text``."""
    recs = _stripped_records(samples)
    reason = F.when(~_has("intent_type"), F.lit("missing_label")).when(~_has("text"), F.lit("missing_text"))
    return recs.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def label_balance(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records, distinct sentences and share per label code."""
    coded = attach_code(clean, catalog, "intent_type", "code")
    per_code = coded.groupBy("code").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("text").alias("distinct_texts")
    )
    # One row per catalog code, so the global window below is over a handful of rows.
    total = F.sum("records").over(Window.partitionBy())
    return per_code.select("code", "records", "distinct_texts", (F.col("records") / total).alias("share"))


def _ingest_sql() -> str:
    return f"""
SELECT DISTINCT sample_id, file_path, line_no, {sql_strip('intent_type')} AS intent_type, {sql_strip('text')} AS text
FROM intent_samples
WHERE length({sql_strip('intent_type')}) > 0 AND length({sql_strip('text')}) > 0
"""


DATASET_INGEST_SQL = _ingest_sql()

DATASET_LABEL_BALANCE_SQL = f"""
WITH clean AS ({DATASET_INGEST_SQL}),
coded AS (
  SELECT c.*, coalesce(k.code, (SELECT code FROM intent_catalog WHERE label = 'None')) AS code
  FROM clean c LEFT JOIN intent_catalog k ON c.intent_type = k.label),
per AS (SELECT code, count(*) AS records, count(DISTINCT text) AS distinct_texts FROM coded GROUP BY code)
SELECT code, records, distinct_texts, records / sum(records) OVER () AS share FROM per
"""


def length_limit_exposure(clean: DataFrame, catalog: DataFrame, limit: int = 200) -> DataFrame:
    """Per label code: records, how many exceed the classifier's input limit, and the longest.

    Such requests are sent whole, but break a limit that the classifier
    declares, so their answers deserve a look.
    """
    coded = attach_code(clean, catalog, "intent_type", "code")
    n = F.length("text")
    return coded.groupBy("code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(n > limit).alias("over_limit"),
        F.max(n).alias("max_length"),
    ).withColumn("over_share", F.col("over_limit") / F.col("records"))
