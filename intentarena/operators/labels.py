"""Label handling: normalisation, catalog codes, label universes and encodings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentarena.functions.plan import collect_small, dense_sequence, small
from intentarena.functions.text import NONE_LABEL, label_or_none, normalize_label, sql_strip
from intentarena.sources.stored import SCORED_ROWS_SQL


def label_normalization(stored: DataFrame) -> DataFrame:
    """Stored labels: missing-value tokens become ``None``, others are stripped."""
    return stored.select(
        "row_id",
        normalize_label(F.col("groundtruth_intent")).alias("truth"),
        normalize_label(F.col("predict_intent")).alias("pred"),
    )


def none_code(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("label") == NONE_LABEL).select(F.col("code").alias("_none_code"))


def label_code_lookup(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every distinct dataset record with its stripped label and catalog code.

    Unknown labels take the code of ``None``. The catalog is a small lookup
    table, so both joins are broadcast.
    """
    records = samples.select("sample_id", label_or_none(F.col("intent_type")).alias("label")).dropDuplicates(["sample_id"])
    return attach_code(records, catalog, "label", "code")


def attach_code(df: DataFrame, catalog: DataFrame, label_col: str, code_col: str) -> DataFrame:
    """Add the catalog code of ``label_col`` (exact match), defaulting to the code of ``None``."""
    cat = small(catalog.select(F.col("label").alias("_label"), F.col("code").alias("_code")))
    default = collect_small(none_code(catalog))
    none = default[0]["_none_code"] if default else None
    joined = df.join(cat, df[label_col] == cat["_label"], "left")
    return joined.withColumn(code_col, F.coalesce(F.col("_code"), F.lit(none).cast("int"))).drop("_label", "_code")


def attach_label(df: DataFrame, catalog: DataFrame, code_col: str, label_col: str) -> DataFrame:
    """Add the catalog label of ``code_col``, defaulting to ``None`` for unknown codes."""
    cat = small(catalog.select(F.col("code").alias("_code"), F.col("label").alias("_label")))
    joined = df.join(cat, df[code_col] == cat["_code"], "left")
    return joined.withColumn(label_col, F.coalesce(F.col("_label"), F.lit(NONE_LABEL))).drop("_code", "_label")


def label_universe(scored: DataFrame, by: tuple[str, ...] = ("run_tag", "model")) -> DataFrame:
    """Distinct labels per group, seen as truth or prediction."""
    sides = scored.select(*by, F.col("truth").alias("label")).unionByName(scored.select(*by, F.col("pred").alias("label")))
    return sides.distinct()


def label_encoding(scored: DataFrame, catalog: DataFrame, roster: DataFrame) -> DataFrame:
    """Numeric code per label seen in any group.

    Catalog labels keep their codes. Other labels are numbered after the
    largest catalog code in order of first appearance: the model's configured
    position (unconfigured models last, then by name), truth before
    prediction, then file path and line number. The minimum key per label is
    a partial aggregation; only distinct unseen labels are then ordered.
    """
    pos = small(roster.select("model", "model_pos").filter(F.col("model_pos").isNotNull()))
    rows = scored.join(pos, "model", "left")

    def key(side: int):
        return F.struct(
            F.col("model_pos").isNull().alias("unconfigured"),
            F.coalesce(F.col("model_pos"), F.lit(0)).alias("model_pos"),
            F.col("model").alias("model"),
            F.lit(side).alias("side"),
            F.col("file_path").alias("file_path"),
            F.col("line_no").alias("line_no"),
        )

    sides = rows.select(F.col("truth").alias("label"), key(0).alias("k")).unionByName(
        rows.select(F.col("pred").alias("label"), key(1).alias("k"))
    )
    first_seen = sides.groupBy("label").agg(F.min("k").alias("k"))
    cat = catalog.select("label", "code")
    known = first_seen.join(small(cat), "label", "inner").select("label", "code")
    unseen = first_seen.join(small(cat.select("label")), "label", "left_anti")
    max_code = catalog.agg(F.max("code").alias("m")).first()["m"] or 0
    numbered = dense_sequence(unseen, [F.col("k")], "code", start=max_code + 1).select("label", "code")
    return known.unionByName(numbered)


def _encoding_sql() -> str:
    return f"""
WITH scored AS ({SCORED_ROWS_SQL}),
keyed AS (
  SELECT s.*, r.model_pos FROM scored s LEFT JOIN (SELECT model, model_pos FROM model_roster WHERE model_pos IS NOT NULL) r USING (model)),
sides AS (
  SELECT truth AS label, model_pos IS NULL AS unconf, coalesce(model_pos, 0) AS mp, model, 0 AS side, file_path, line_no FROM keyed
  UNION ALL
  SELECT pred, model_pos IS NULL, coalesce(model_pos, 0), model, 1, file_path, line_no FROM keyed),
firsts AS (
  SELECT label, min((unconf, mp, model, side, file_path, line_no)) AS k FROM sides GROUP BY label),
unseen AS (SELECT * FROM firsts WHERE label NOT IN (SELECT label FROM intent_catalog))
SELECT label, code FROM intent_catalog WHERE label IN (SELECT label FROM firsts)
UNION ALL
SELECT label, CAST((SELECT max(code) FROM intent_catalog) + row_number() OVER (ORDER BY k) AS INTEGER) FROM unseen
"""


LABEL_ENCODING_SQL = _encoding_sql()


def _label_code_sql() -> str:
    s = sql_strip("intent_type")
    return f"""
WITH recs AS (SELECT DISTINCT sample_id, CASE WHEN {s} IS NULL OR length({s}) = 0 THEN 'None' ELSE {s} END AS label FROM intent_samples)
SELECT r.sample_id, r.label, coalesce(c.code, (SELECT code FROM intent_catalog WHERE label = 'None')) AS code
FROM recs r LEFT JOIN intent_catalog c ON r.label = c.label
"""


LABEL_CODE_LOOKUP_SQL = _label_code_sql()


def folded(c):
    """A label with all white space removed and case folded, to spot spelling variants."""
    return F.lower(F.regexp_replace(c, r"(?U)[\s\x1c-\x1f]+", ""))


def spelling_variants(dataset_labels: DataFrame, predicted_labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Labels that are not catalog labels but equal one after folding case and white space.

    ``dataset_labels`` and ``predicted_labels`` have a ``label`` column (one
    row per occurrence). Counting is a partial aggregation; only distinct
    labels meet the (size-checked, broadcast) catalog.
    """
    seen = (
        dataset_labels.select(F.lit("dataset").alias("source"), "label")
        .unionByName(predicted_labels.select(F.lit("prediction").alias("source"), "label"))
        .groupBy("source", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cat = small(catalog.select(F.col("label").alias("catalog_label"), folded(F.col("label")).alias("_f")))
    exact = small(catalog.select("label"))
    variants = seen.join(exact, "label", "left_anti").withColumn("_f", folded(F.col("label")))
    return variants.join(cat, "_f").select("source", "label", "catalog_label", "n")


def _without_one(text: Column) -> Column:
    """Every text that deleting one character of ``text`` gives."""
    cut = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), cut)).otherwise(F.array().cast("array<string>"))


def _shortened(text: Column) -> Column:
    """``text`` with up to two characters deleted; two texts within two edits share one of these."""
    once = _without_one(text)
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _without_one))))


def misspelt_labels(labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Labels that are no catalog label, but one or two edits away from one, with how often they are used.

    ``labels`` has one ``label`` per use. Candidates meet in an index of texts
    with up to two characters deleted, so labels are never compared with the
    whole catalog; the true distance is then computed.
    """
    known = catalog.select(F.col("label").alias("catalog_label")).where("catalog_label is not null").distinct()
    used = labels.where("label is not null").groupBy("label").agg(F.count(F.lit(1)).alias("uses"))
    others = used.join(small(known), F.col("label") == F.col("catalog_label"), "left_anti")
    longest = known.agg(F.coalesce(F.max(F.length("catalog_label")), F.lit(0))).first()[0]
    near = others.where(F.length("label") <= longest + 2).select("label", "uses", F.explode(_shortened(F.col("label"))).alias("part"))
    index = known.select("catalog_label", F.explode(_shortened(F.col("catalog_label"))).alias("part"))
    met = near.join(index, "part").select("label", "catalog_label", "uses").distinct()
    return met.withColumn("distance", F.levenshtein("label", "catalog_label")).where("distance <= 2").select("label", "catalog_label", "distance", "uses")
