"""Mixing corpus sources to target weights without repeating any source too often.

Targets are found by capped water-filling: the budget is shared by weight,
sources that would need more than ``max_epochs`` passes stop there, and what
they leave is shared among the others until none is above its cap. A source
then takes every document ``floor(target / size)`` times, and once more those
whose seeded hash falls below a cut chosen so that its total lands on the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from intentarena.functions.plan import dense_sequence
from intentarena.llm.tables import stored

# A source's documents are dealt over this many hash slots; the fractional
# repetition ends at a slot border, so a large source meets its target to 0.1 %.
SLOTS = 1024


def slot(key: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(SLOTS)).cast("int")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, 1, ... for (source, total) rows by source name, null last."""
    numbered = dense_sequence(sources, [F.col("source").asc_nulls_last()], "n", start=0)
    return numbered.select("source", "total", (F.col("n") % cycle + 1).cast("double").alias("weight"))


def water_level(sources: DataFrame, budget: float) -> float:
    """The amount per unit of weight that spends ``budget`` when sources stop at their ``cap``.

    Each pass is one aggregation over the sources; a pass only ever adds capped sources.
    """
    level, capped = 0.0, -1
    while True:
        full = F.col("cap") <= F.col("weight") * level
        row = sources.agg(
            F.count(F.when(full, 1)).alias("n"),
            F.sum(F.when(full, F.col("cap"))).alias("spent"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if row.n == capped or not row.weight:
            return level if row.weight else float("inf")
        level, capped = (budget - (row.spent or 0.0)) / row.weight, row.n


def mixing_plan(sizes: DataFrame, weights=cyclic_weights, max_epochs: int = 3, budget: float | None = None, seed: int = 17) -> DataFrame:
    """How often each source's documents are taken.

    ``sizes`` has ``key``, ``source`` and ``size`` (null counts as 0); a null
    source is a source of its own. ``weights`` turns (source, total) rows into
    (source, total, weight) rows. ``budget`` defaults to the sum of all sizes.
    Returns source, source_size, target, whole and cut: documents are taken
    ``whole`` times, and once more where their slot is below ``cut``. An empty
    table gives an empty plan; a source without words gets target 0.
    """
    slots = stored(
        sizes.groupBy("source", slot(F.col("key"), seed).alias("slot")).agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size")),
        "mixing-slots",
    )
    sources = weights(slots.groupBy("source").agg(F.sum("size").alias("total")))
    sources = stored(sources.withColumn("cap", F.col("total") * float(max_epochs)), "mixing-sources")
    if budget is None:
        budget = float(sources.agg(F.sum("total")).first()[0] or 0)
    target = F.least("cap", F.col("weight") * water_level(sources, budget))
    sources = sources.select("source", F.col("total").alias("source_size"), F.when(F.col("total") > 0, target).otherwise(0.0).alias("target"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    s, t = slots.alias("s"), sources.alias("t")
    running = F.sum("s.size").over(Window.partitionBy("t.source").orderBy("s.slot"))
    reached = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select("t.*", F.col("s.slot"), running.alias("reached"))
    nearest = F.struct(F.abs(F.col("reached") - F.col("rest")).alias("off"), (F.col("slot") + 1).alias("cut"))
    nothing = F.struct(F.col("rest").alias("off"), F.lit(0).alias("cut"))
    return reached.groupBy("source", "source_size", "target", "whole").agg(F.least(F.min(nearest), F.min(nothing))["cut"].alias("cut"))


def mix(docs: DataFrame, plan: DataFrame, key: str, source: str, seed: int = 17) -> DataFrame:
    """``docs`` with the columns of its source's plan and ``copies``, all prefixed ``mix_``.

    Rows with the same key are taken equally often.
    """
    p = plan.select(*[F.col(c).alias(f"mix_{c}") for c in plan.columns])
    joined = docs.join(p, docs[source].eqNullSafe(p["mix_source"])).drop("mix_source")
    more = slot(docs[key], seed) < F.col("mix_cut")
    return joined.withColumn("mix_copies", F.col("mix_whole") + more.cast("int"))
