"""Call-log comparisons checked against plain-Python computations on whole tables."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from intentarena import jobs
from intentarena.operators.comparison import binomial_two_sided_p
from tests import brute
from tests.compare import data_dir

TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"}


def norm(x):
    return "None" if x is None or x in TOKENS else brute.ustrip(x)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = data_dir(request.param)
    calls = brute.calls(f"{root}/verify_calls.parquet")
    roster = pq.read_table(f"{root}/model_roster.parquet").to_pylist()
    configured = {r["model"] for r in roster if r["model_pos"] is not None}
    return root, calls, configured


def latest(calls, configured):
    keep = {}
    for c in calls:
        if c["status"] not in ("finished", "unfinished") or c["model"] not in configured:
            continue
        k = (c["run_tag"], c["sample_id"], c["model"])
        if k not in keep or (c["sent_at"], c["call_id"]) > (keep[k]["sent_at"], keep[k]["call_id"]):
            keep[k] = c
    per_sample = defaultdict(list)
    for (tag, sid, _), c in keep.items():
        per_sample[(tag, sid)].append(c)
    return per_sample


def test_latency_percentiles(spark, case):
    root, calls, _ = case
    vals = defaultdict(list)
    for c in calls:
        if c["status"] in ("finished", "unfinished") and c["usage"]:
            vals[c["model"]].append(c["lat"])
    got = {r.model: (r.n, r.p50, r.p90, r.p99) for r in jobs.latency_percentiles(spark, root).collect()}
    for m, v in vals.items():
        v.sort()
        n = len(v)
        want = tuple(v[max(0, math.ceil(round(p * n, 9)) - 1)] for p in (0.5, 0.9, 0.99))
        assert got[m] == (n, *want), m
    assert set(got) == set(vals)


def test_majority_vote(spark, case):
    root, calls, configured = case
    got = {(r.run_tag, r.sample_id): (r.truth, r.models, r.vote_label, r.votes, r.correct) for r in jobs.ensemble_majority_vote(spark, root).collect()}
    want = {}
    for k, cs in latest(calls, configured).items():
        top = max(cs, key=lambda c: (c["sent_at"], c["call_id"]))
        votes = Counter(norm(c["pred"]) for c in cs)
        label = sorted(votes.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        want[k] = (top["groundtruth_intent"], len(cs), label[0], label[1], label[0] == top["groundtruth_intent"])
    assert got == want


def test_pairs_and_mcnemar(spark, case):
    root, calls, configured = case
    stats = defaultdict(lambda: [0, 0, 0, 0, 0])
    for cs in latest(calls, configured).values():
        truth = max(cs, key=lambda c: (c["sent_at"], c["call_id"]))["groundtruth_intent"]
        for a in cs:
            for b in cs:
                if a["model"] < b["model"]:
                    pa, pb = norm(a["pred"]), norm(b["pred"])
                    s = stats[(a["run_tag"], a["model"], b["model"])]
                    s[0] += 1
                    s[1] += pa == pb
                    s[2] += pa == truth and pb == truth
                    s[3] += pa == truth and pb != truth
                    s[4] += pa != truth and pb == truth
    agree = {(r.run_tag, r.model_a, r.model_b): (r.shared, r.agree, r.both_correct) for r in jobs.model_pair_agreement(spark, root).collect()}
    assert agree == {k: tuple(v[:3]) for k, v in stats.items()}
    for r in jobs.pairwise_mcnemar_test(spark, root).collect():
        b, c = stats[(r.run_tag, r.model_a, r.model_b)][3:]
        assert (r.b, r.c) == (b, c)
        n = b + c
        p = 1.0 if n == 0 else min(1.0, 2 * sum(math.comb(n, i) for i in range(min(b, c) + 1)) / 2**n)
        assert r.p_value == pytest.approx(p, rel=1e-9, abs=1e-300)


def test_retry_outcomes(spark, case):
    root, calls, _ = case
    groups = defaultdict(list)
    for c in calls:
        groups[(c["run_tag"], c["sample_id"], c["model"], c["text"])].append(c)
    want = {}
    for k, cs in groups.items():
        if len(cs) > 1:
            cs.sort(key=lambda c: (c["attempt"], c["sent_at"], c["call_id"]))
            first, final = cs[0]["status"], cs[-1]["status"]
            want[k] = (len(cs), first, final, first != "finished" and final == "finished")
    got = {(r.run_tag, r.sample_id, r.model, r.text): (r.calls, r.first_status, r.final_status, r.recovered) for r in jobs.retry_outcomes(spark, root).collect()}
    assert got == want


def test_cost_per_correct(spark, case):
    root, calls, _ = case
    tot = defaultdict(lambda: [0, 0])
    for c in calls:
        t = tot[(c["run_tag"], c["model"])]
        t[0] += float(c["pc"] + c["cc"])
        if c["status"] in ("finished", "unfinished") and norm(c["pred"]) == c["groundtruth_intent"]:
            t[1] += 1
    for r in jobs.cost_per_correct_prediction(spark, root).collect():
        cost, correct = tot[(r.run_tag, r.model)]
        assert r.correct == correct and r.total_cost_usd == pytest.approx(cost)
        assert (r.cost_per_correct is None) == (correct == 0)


def test_retry_cost_overhead(spark, case):
    root, calls, _ = case
    groups = defaultdict(list)
    for c in calls:
        groups[(c["run_tag"], c["model"], c["sample_id"], c["text"])].append(c)
    want = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for (tag, model, _, _), cs in groups.items():
        final = max(cs, key=lambda c: (c["attempt"], c["sent_at"], c["call_id"]))
        w = want[(tag, model)]
        w[0] += len(cs)
        w[1] += 1
        w[2] += float(sum(c["pc"] + c["cc"] for c in cs))
        w[3] += float(sum(c["pc"] + c["cc"] for c in cs) - (final["pc"] + final["cc"]))
    got = {(r.run_tag, r.model): r for r in jobs.retry_cost_overhead(spark, root).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        r = got[k]
        assert (r.calls, r.requests) == (w[0], w[1])
        assert r.total_cost_usd == pytest.approx(w[2]) and r.retry_cost_usd == pytest.approx(w[3], abs=1e-12)


def test_mcnemar_of_large_counts(spark):
    pairs = [(0, 0), (0, 7), (3, 30), (10, 11), (9800, 10100), (9000, 11000)]
    rows = spark.createDataFrame(pairs, "b long, c long")
    for r in rows.withColumn("p", binomial_two_sided_p(rows["b"], rows["c"])).collect():
        n, term, total = r.b + r.c, 1, 1
        for i in range(1, min(r.b, r.c) + 1):
            term = term * (n - i + 1) // i
            total += term
        assert r.p == pytest.approx(min(1.0, 2 * total / 2**n), rel=1e-9)
