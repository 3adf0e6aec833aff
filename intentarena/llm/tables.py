"""Reading corpus tables and storing intermediate ones where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentarena.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's checkpoint folder and read back.

    This cuts lineage: losing an executor afterwards costs no recomputation
    of what was written. Folders are new for each call and may be cleared
    once the application has ended.
    """
    path = f"{work_dir(df.sparkSession, name)}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
