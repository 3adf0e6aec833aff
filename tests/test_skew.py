"""Reports stay exact when one model and one sample each hold about a third of all rows.

The call log here is generated for the test.
"""

import datetime
import json
import random
from collections import Counter, defaultdict

import pytest

from intentarena import jobs
from intentarena.operators import costs
from intentarena.schemas import MODEL_ROSTER, VERIFY_CALLS
from tests import brute
from tests.test_comparisons import latest, norm

LABELS = ["A", "B", "C", "None"]


def _body(rng, intent):
    use = {"event": "node_finished", "data": {"node_type": "llm", "outputs": {"usage": {"prompt_tokens": rng.randint(50, 500), "completion_tokens": rng.randint(5, 50), "prompt_price_unit": "0.000001", "prompt_unit_price": "2.5", "completion_price_unit": "0.000001", "completion_unit_price": "10", "latency": round(rng.random() * 3, 3)}}}}
    fin = {"event": "workflow_finished", "data": {"outputs": {"answer": json.dumps({"intent": intent})}}}
    return f"data: {json.dumps(use)}\n\ndata: {json.dumps(fin)}\n\n"


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    rng = random.Random(5)
    root = str(tmp_path_factory.mktemp("skewed"))
    rows = []
    t0 = datetime.datetime(2026, 3, 2)
    for i in range(1, 3001):
        hot = i % 3 == 0
        model = "m0" if hot or rng.random() < 0.2 else rng.choice(["m1", "m2", "m3"])
        sample = 1 if i % 3 == 1 else rng.randint(2, 400)
        truth = "None" if sample == 1 else LABELS[sample % 3]
        pred = "Z" if hot else (truth if rng.random() < 0.7 else rng.choice(LABELS))
        status = None if rng.random() < 0.03 else 200
        body = _body(rng, pred) if status else None
        rows.append((i, rng.choice(["0.9", "0.5"]), sample, model, "verify_dataset", f"text {sample}", truth, 1, t0 + datetime.timedelta(minutes=i), t0, status, None, body))
    rows += rows[:30]
    spark.createDataFrame(rows, VERIFY_CALLS).write.parquet(f"{root}/verify_calls.parquet")
    roster = [(m, k + 1, "p", "classifier", {}) for k, m in enumerate(["m0", "m1", "m2", "m3"])]
    spark.createDataFrame(roster, MODEL_ROSTER).write.parquet(f"{root}/model_roster.parquet")
    return root, brute.calls(f"{root}/verify_calls.parquet")


def test_cost_summary_under_skew(spark, skewed):
    root, calls = skewed
    n = Counter((c["run_tag"], c["model"]) for c in calls)
    tokens = Counter()
    for c in calls:
        tokens[(c["run_tag"], c["model"])] += c["pt"]
    got = {(r.run_tag, r.model): (r.n, r.total_prompt_tokens) for r in jobs.cost_summary_by_model(spark, root).collect()}
    assert got == {k: (n[k], tokens[k]) for k in n}
    assert max(n.values()) > len(calls) / 6


def test_vote_and_hardest_under_skew(spark, skewed):
    root, calls = skewed
    per = latest(calls, {"m0", "m1", "m2", "m3"})
    votes = {(r.run_tag, r.sample_id): (r.vote_label, r.votes) for r in jobs.ensemble_majority_vote(spark, root).collect()}
    for k, cs in per.items():
        v = sorted(Counter(norm(c["pred"]) for c in cs).items(), key=lambda kv: (-kv[1], kv[0]))[0]
        assert votes[k] == v
    scores = defaultdict(list)
    for (tag, sid), cs in per.items():
        truth = max(cs, key=lambda c: (c["sent_at"], c["call_id"]))["groundtruth_intent"]
        wrong = sum(norm(c["pred"]) != truth for c in cs)
        scores[tag].append((-wrong / len(cs), -wrong, sid))
    hard = defaultdict(list)
    for r in sorted(jobs.hardest_samples(spark, root).collect(), key=lambda r: (r.run_tag, r.k)):
        hard[r.run_tag].append(r.sample_id)
    for tag, items in scores.items():
        assert hard[tag] == [sid for _, _, sid in sorted(items)[:20]]


def test_audit_sample_under_skew(spark, skewed):
    root, calls = skewed
    cells = Counter((c["run_tag"], c["model"], c["groundtruth_intent"], norm(c["pred"])) for c in calls if c["status"] in ("finished", "unfinished") and norm(c["pred"]) != c["groundtruth_intent"])
    got = Counter((r.run_tag, r.model, r.truth, r.pred) for r in jobs.stratified_error_audit_sample(spark, root).collect())
    assert got == Counter({k: min(5, v) for k, v in cells.items()})
    assert max(cells.values()) > 50


def test_percentiles_of_a_hot_group(spark):
    """A group with nearly all values, one with ties, one without a name and one with a single value."""
    values = [("hot", float(i * 7919 % 5000)) for i in range(5000)] + [("ties", 1.0)] * 9 + [("ties", 2.0)] + [(None, 3.0), (None, 4.0), ("one", 5.0)]
    table = spark.createDataFrame(values, "model string, sec double").repartition(6)
    rows = costs.nearest_rank_percentiles(table, "model", "sec").collect()
    assert {r.model: (r.n, r.p50, r.p90, r.p99) for r in rows} == {
        "hot": (5000, 2499.0, 4499.0, 4949.0),
        "ties": (10, 1.0, 1.0, 2.0),
        None: (2, 3.0, 4.0, 4.0),
        "one": (1, 5.0, 5.0, 5.0),
    }
