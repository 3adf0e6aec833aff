"""Cascades, misspelt labels, adjusted accuracy, lasting bounds, merged scores and report files, against plain Python."""

import csv
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from intentarena import jobs
from intentarena.functions.text import MISSING_TOKENS
from intentarena.operators import difficulty, labels, quality
from intentarena.plans import runs
from intentarena.sources.files import read_result_folders
from tests import brute


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def label(text):
    return "None" if text is None or text in MISSING_TOKENS else brute.ustrip(text)


@pytest.fixture(scope="module")
def calls(folder):
    return [c | {"label": label(c["pred"])} for c in brute.calls(f"{folder}/verify_calls.parquet") if c["status"] in ("finished", "unfinished")]


@pytest.fixture(scope="module")
def latest(folder, calls):
    """{run tag: {sample: {model: call}}} with each configured model's last answer."""
    configured = {r["model"] for r in table(folder, "model_roster") if r["model_pos"] is not None}
    out = defaultdict(lambda: defaultdict(dict))
    for c in sorted(calls, key=lambda c: (c["sent_at"], c["call_id"])):
        if c["model"] in configured:
            out[c["run_tag"]][c["sample_id"]][c["model"]] = c
    return out


def test_cascades(spark, folder, latest):
    known = {r["label"] for r in table(folder, "intent_catalog")} - {"None"}
    want = defaultdict(list)
    for tag, samples in latest.items():
        for models in samples.values():
            for a, first in models.items():
                for b, second in models.items():
                    if a != b:
                        passed = first["label"] not in known
                        stands = second if passed else first
                        want[tag, a, b].append((passed, stands["label"] == first["groundtruth_intent"], first["pc"] + first["cc"] + (second["pc"] + second["cc"]) * passed))
    found = {tuple(r[:3]): r[3:] for r in jobs.model_cascade_simulation(spark, folder).collect()}
    assert found.keys() == want.keys()
    for key, rows in want.items():
        passed, right, cost = (float(sum(c)) for c in zip(*rows))
        assert found[key] == pytest.approx((len(rows), passed, right / len(rows), cost / len(rows)), rel=1e-9)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_labels_of_a_folder(spark, folder, calls):
    used = Counter(c["label"] for c in calls)
    used.update(r.intent_type for r in jobs.dataset_ingest(spark, folder).collect())
    for r in table(folder, "result_rows"):
        if not r["overflow"]:
            used.update([label(r["groundtruth_intent"]), label(r["predict_intent"])])
    known = {r["label"] for r in table(folder, "intent_catalog")}
    want = {(a, b, _distance(a, b), n) for a, n in used.items() if a not in known for b in known if _distance(a, b) <= 2}
    assert {tuple(r) for r in jobs.misspelt_label_matches(spark, folder).collect()} == want


def test_all_labels_within_two_edits_are_found(spark):
    """Made-up labels, characters beyond the basic plane and empty ones among them."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("ab\U0001f600 ") for _ in range(rng.randint(0, 6)))
    used, known = [word() for _ in range(300)] + ["a" * 5000], {word() for _ in range(25)}
    catalog = spark.createDataFrame([(w,) for w in known], "label string")
    found = labels.misspelt_labels(spark.createDataFrame([(w,) for w in [*used, None]], "label string"), catalog)
    want = {(a, b, _distance(a, b), used.count(a)) for a in {*used[:-1]} - known for b in known if _distance(a, b) <= 2}
    assert {tuple(r) for r in found.collect()} == want
    assert labels.misspelt_labels(catalog, catalog.where("false")).count() == 0


def test_adjusted_accuracy(spark, folder, latest, scratch):
    """Each fit is where all slopes vanish, found here by plain gradient steps."""
    rows = {(r.run_tag, r.model): r for r in jobs.difficulty_adjusted_accuracy(spark, folder, scratch).collect()}
    assert all(r.converged for r in rows.values())
    for tag, samples in latest.items():
        models = sorted({m for own in samples.values() for m in own})
        present = np.array([[m in own for m in models] for own in samples.values()], float)
        right = np.array([[m in own and own[m]["label"] == own[m]["groundtruth_intent"] for m in models] for own in samples.values()], float)
        a, d = np.zeros(len(models)), np.zeros(len(present))
        for _ in range(4000):
            off = (1 / (1 + np.exp(d[:, None] - a)) - right) * present
            a -= (off.sum(0) + a) / (1 + present.sum(0) / 4)
            d -= (-off.sum(1) + d) / (1 + present.sum(1) / 4) / 2
        chance = (1 / (1 + np.exp(d[:, None] - a))).mean(0)
        for i, m in enumerate(models):
            r = rows.pop((tag, m))
            assert (r.n, r.accuracy, r.adjusted_accuracy) == pytest.approx((present[:, i].sum(), right[:, i].sum() / present[:, i].sum(), chance[i]), rel=1e-4)
    assert not rows
    stored = spark.read.parquet(f"{scratch}/difficulties")
    assert stored.count() == sum(map(len, latest.values()))


def test_planted_abilities_are_recovered(spark, scratch):
    """Made-up results of models that classified samples of unequal difficulty: the order of accuracy misleads."""
    rng = np.random.default_rng(1)
    rows = []
    abilities = {"strong": 1.5, "weak": 0.5} | {f"other {i}": 1.0 for i in range(8)}
    for sample in range(3000):
        hard = sample % 2
        for model, ability in abilities.items():
            if rng.random() < {"strong": (0.1, 0.9), "weak": (0.9, 0.1)}.get(model, (1, 1))[hard]:
                right = rng.random() < 1 / (1 + math.exp((2 if hard else -1) - ability))
                rows.append(("t", sample, model, "A" if right else "B", "A"))
    latest = spark.createDataFrame(rows, "run_tag string, sample_id long, model string, pred string, truth string")
    r = {x.model: x for x in difficulty.difficulty_adjusted_accuracy(latest, scratch).collect()}
    assert r["strong"].accuracy < r["weak"].accuracy and r["strong"].adjusted_accuracy > r["weak"].adjusted_accuracy
    assert difficulty.difficulty_adjusted_accuracy(latest.where("false"), f"{scratch}/none").count() == 0


def test_lasting_bounds():
    """The bounds solve their equation, and cover a made-up true accuracy at all looks about as often as promised."""
    for n, correct in ((0, 0), (1, 1), (7, 0), (50, 31), (10**9, 6 * 10**8)):
        low, high = quality.lasting_bounds(n, correct)
        assert 0 <= low <= (correct / n if n else 0.5) <= high <= 1
        mean = math.lgamma(correct + 1) + math.lgamma(n - correct + 1) - math.lgamma(n + 2)
        for p in {low, high} - {0.0, 1.0}:
            assert correct * math.log(p) + (n - correct) * math.log1p(-p) == pytest.approx(math.log(0.05) + mean, rel=1e-6)
    rng, missed = np.random.default_rng(2), 0
    for _ in range(400):
        right = np.cumsum(rng.random(400) < 0.7)
        missed += any(not low <= 0.7 <= high for low, high in (quality.lasting_bounds(n, int(right[n - 1])) for n in range(1, 401, 3)))
    assert missed <= 0.08 * 400


def test_report_files(spark, folder, scratch):
    found = {(r.run_tag, r.file, r.line, r.model, r.metric): r.value for r in jobs.comparison_report_files(spark, folder, scratch).collect()}
    want = {}
    for r in jobs.experiment_evaluation(spark, folder, f"{scratch}/evaluation").collect():
        want |= {(r.run_tag, "model_metrics_summary.csv", r["rank"], r.model, m): r[m] for m in runs.QUALITY_METRICS}
    wide = sorted(jobs.cost_comparison_wide(spark, folder).collect(), key=lambda r: (r.model_pos, r.model))
    lines = Counter()
    for r in wide:
        lines[r.run_tag] += 1
        want |= {(r.run_tag, "summary.csv", lines[r.run_tag], r.model, m): float(f"{v:.6g}") for m, v in r.asDict().items() if m not in ("run_tag", "model", "model_pos") and v is not None}
    ranks = defaultdict(list)
    for key in want:
        if key[1] != "summary.csv" and key[4] == "f1":
            ranks[key[0]].append(key[2])
    # Ranks may have gaps where a model isn't configured; lines have none.
    want = {(t, f, sorted(ranks[t]).index(n) + 1 if f != "summary.csv" else n, m, k): v for (t, f, n, m, k), v in want.items()}
    assert found == want
    with open(f"{scratch}/{next(iter(lines))}/summary.csv", encoding="utf-8") as file:
        header = next(csv.reader(file))
    assert header[0] == "model" and len(header) == 14


def test_only_wanted_folders_are_opened(spark, scratch):
    """Made-up result files; those of other runs can't be read at all."""
    files = {("0.9", "m[1] a+b%"): "a,b\r\n\r\nc\rd\n", ("0.9", "m2"): "", ("0.5", "m[1] a+b%"): "x\n" * 3, ("0.5", "m2"): "no end"}
    for (tag, model), text in files.items():
        os.makedirs(f"{scratch}/old/verify_dataset/{tag}/{model}")
        with open(f"{scratch}/old/verify_dataset/{tag}/{model}/cost.csv", "w", newline="") as file:
            file.write(text)
    read = lambda **only: sorted((r.run_tag, r.model, r.line_no, r.line) for r in read_result_folders(spark, scratch, "o*", **only).collect())
    first = [("0.9", "m[1] a+b%", 1, "a,b"), ("0.9", "m[1] a+b%", 2, ""), ("0.9", "m[1] a+b%", 3, "c\rd")]
    assert read() == [("0.5", "m2", 1, "no end"), *[("0.5", "m[1] a+b%", n, "x") for n in (1, 2, 3)], *first]
    opened = read_result_folders(spark, scratch, "old", run_tags=["0.9"], models=["m[1] a+b%", "none"])
    assert len(opened.inputFiles()) == 1 and sorted((r.run_tag, r.model, r.line_no, r.line) for r in opened.collect()) == first
    assert {r.file_path for r in opened.collect()} == {"old/verify_dataset/0.9/m[1] a+b%/cost.csv"}
    assert read(models=["none"]) == []


def test_long_files_are_numbered_across_pieces(spark, scratch):
    os.makedirs(f"{scratch}/verify_dataset/t/m")
    with open(f"{scratch}/verify_dataset/t/m/result.csv", "w") as file:
        file.writelines(f"{n}\n" for n in range(1, 40_001))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_result_folders(spark, scratch)
        assert rows.where("line <> line_no").count() == 0 and rows.count() == 40_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
