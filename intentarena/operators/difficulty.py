"""Accuracy that allows for how hard each model's samples were.

Each model has an ability and each sample a difficulty; the chance that the
model is right is the logistic function of their difference. Both are drawn
towards 0, so there is one best fit. Samples with the same results have the
same difficulty and are counted, not repeated. Every Newton step is one pass
over those counts: tasks fit the difficulties to the abilities so far and sum
what the next step needs, a small matrix for each run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentarena.sources.store import materialize

STEPS, TOLERANCE = 50, 1e-9


def _chance(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fitted_difficulties(present: np.ndarray, right: np.ndarray, ability: np.ndarray) -> np.ndarray:
    """The best difficulty of each row's sample; ``present`` and ``right`` have a column for each model."""
    most = present.sum(1)
    low, high = -most - 0.0, most + 0.0
    for _ in range(60):
        middle = (low + high) / 2
        rising = ((right - _chance(ability - middle[:, None])) * present).sum(1) + middle > 0
        low, high = np.where(rising, low, middle), np.where(rising, middle, high)
    return (low + high) / 2


def _matrices(batch: pd.DataFrame, models: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    present, right = np.zeros((2, len(batch), len(models)))
    for row, results in enumerate(batch["results"]):
        for result in results:
            column = models[result["model"]]
            present[row, column], right[row, column] = 1, result["correct"]
    return present, right


def difficulty_adjusted_accuracy(latest: DataFrame, out: str) -> DataFrame:
    """Accuracy of each model as if it had classified every sample of its run.

    ``latest`` has one row per run tag, sample and model with pred and truth.
    Returns run_tag, model, n, accuracy, adjusted_accuracy and converged.
    ``out/difficulties`` keeps every sample's fitted difficulty. The models of
    a run must be few: abilities are fitted on the driver.
    """
    spark = latest.sparkSession
    result = F.struct("model", (F.col("pred") == F.col("truth")).cast("int").alias("correct"))
    samples = materialize(latest.groupBy("run_tag", "sample_id").agg(F.sort_array(F.collect_list(result)).alias("results")), f"{out}/results")
    patterns = materialize(samples.groupBy("run_tag", "results").agg(F.count(F.lit(1)).alias("samples")), f"{out}/patterns")
    scores = patterns.select("run_tag", "samples", F.explode("results").alias("r")).groupBy("run_tag", "r.model").agg(
        F.sum("samples").alias("n"), (F.sum(F.col("samples") * F.col("r.correct")) / F.sum("samples")).alias("accuracy")
    )
    rows = scores.collect()  # one row for each run tag and model
    names = sorted({r.model for r in rows})
    models = {name: i for i, name in enumerate(names)}
    abilities = {tag: np.zeros(len(names)) for tag in sorted({r.run_tag for r in rows})}

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for batch in batches:
            for tag, own in batch.groupby("run_tag"):
                present, right = _matrices(own, models)
                count = own["samples"].to_numpy(float)[:, None]
                # Also of models that didn't classify a sample; they have no part in the fit.
                chance = _chance(abilities[tag] - fitted_difficulties(present, right, abilities[tag])[:, None])
                weight = chance * (1 - chance) * present
                slope = (count * (chance - right) * present).sum(0)
                # A change of abilities moves the difficulties too.
                curve = np.diag((count * weight).sum(0)) - (count * weight / (1 + weight.sum(1, keepdims=True))).T @ weight
                total[tag] = total.get(tag, 0) + np.concatenate([slope, curve.ravel(), (count * chance).sum(0), [count.sum()]])
        yield pd.DataFrame({"run_tag": list(total), "sums": [t.tolist() for t in total.values()]})

    k = len(names)
    converged = not rows
    for _ in range(STEPS if rows else 0):
        total = {}
        for r in patterns.mapInPandas(sums, "run_tag string, sums array<double>").collect():  # one small row for each task and run tag
            total[r.run_tag] = total.get(r.run_tag, 0) + np.array(r.sums)
        if converged:
            break
        change = {}
        for tag, ability in abilities.items():
            slope, curve = total[tag][:k] + ability, total[tag][k : k + k * k].reshape(k, k) + np.eye(k)
            change[tag] = np.clip(np.linalg.solve(curve, slope), -2, 2)
        abilities = {tag: abilities[tag] - change[tag] for tag in abilities}
        converged = max(np.abs(c).max() for c in change.values()) < TOLERANCE

    def difficulties(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ability = np.stack([abilities[tag] for tag in batch["run_tag"]]) if len(batch) else np.zeros((0, k))
            yield batch[["run_tag", "sample_id"]].assign(difficulty=fitted_difficulties(*_matrices(batch, models), ability))

    materialize(samples.mapInPandas(difficulties, f"run_tag string, sample_id {samples.schema['sample_id'].dataType.simpleString()}, difficulty double"), f"{out}/difficulties")
    adjusted = [(r.run_tag, r.model, r.n, r.accuracy, float(total[r.run_tag][k + k * k + models[r.model]] / total[r.run_tag][-1]), bool(converged)) for r in rows]
    return spark.createDataFrame(adjusted, "run_tag string, model string, n long, accuracy double, adjusted_accuracy double, converged boolean")
