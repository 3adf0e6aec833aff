"""Corpus jobs: each takes (spark, folder) and returns a DataFrame over whole tables of that folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentarena.llm import licenses, mixing, near, packing, passages, pii, topk, toxicity, urls, warc
from intentarena.llm.tables import read, stored, word_count
from intentarena.session import work_dir

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
VOCABULARY = "byte_bpe_50k.tiktoken"


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix in which sources weigh 1, 2, 3, 1, ... and none is read more than three times."""
    sized = read(spark, folder, "documents", "doc_id", "source", "text").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = stored(sized, "document-sizes")
    plan = mixing.mixing_plan(sized.select(F.col("doc_id").alias("key"), "source", "size"))
    mixed = mixing.mix(sized, plan, "doc_id", "source")
    return mixed.select("doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"), (F.col("size") * F.col("mix_copies")).alias("taken"))


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens, with a checksum of its token ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    packed = packing.pack_documents(read(spark, folder, "documents", "doc_id", "text"), vocabulary)
    length = (F.length("ids") / 4).cast("long")
    return packed.select("doc_id", "piece", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The longest host and path rule that fits each page's URL, and whether it blocks or allows the page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read(spark, folder, "pages", "page_id", "url"), rules)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, by exact phrases and by likeness to known statements."""
    return licenses.scan_licenses(read(spark, folder, "documents", "doc_id", "text"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 25 words or more that an earlier document, or an earlier place of their own, holds too."""
    return passages.remove_repeats(read(spark, folder, "documents", "doc_id", "text"), passages.SENTENCE, least_words=25)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest integer inner product for every hundredth vector."""
    vectors = topk.quantised(read(spark, folder, "embeddings", "vec_id", "embedding"), "vec_id", "embedding")
    return topk.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a classifier trained on labels that aren't held out."""
    docs = read(spark, folder, "documents", "doc_id", "text", "lang")
    labels = read(spark, folder, "labels", "doc_id", "toxic").where(~held_out(F.col("doc_id")))
    model = toxicity.fit(docs, labels)
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), toxicity.toxicity(F.col("text"), F.col("lang"), model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= toxicity.DECISION).cast("int").alias("predicted"), "t.threshold", "t.toxic")


def _listed(kind: str, spans: str | Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_pii(read(spark, folder, "documents", "doc_id", "text"))
    base = F.concat(*[_listed(k, k) for k in pii.KINDS])
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(F.concat(base, _listed("id", "id")), ",").alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 80 % or more of their two-word shingles; one of each is kept."""
    return near.near_duplicates(read(spark, folder, "documents", "doc_id", "text"), width=2)


def archived_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Pages written to web archives under ``out`` (else a new shared folder), equal payloads once, and read back."""
    out = out or f"{work_dir(spark, 'web-archives')}-{uuid.uuid4().hex}"
    pages = read(spark, folder, "pages", "page_id", "url", "html")
    warc.write_archives(pages, out)
    records = warc.read_archives(spark, out)
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "problem")
