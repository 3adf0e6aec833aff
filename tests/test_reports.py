"""Call-log reports checked against plain-Python computations on whole tables."""

import datetime
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from intentarena import jobs
from tests import brute
from tests.compare import data_dir
from tests.test_comparisons import latest, norm

CONNECTED = ("finished", "unfinished")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = data_dir(request.param)
    calls = brute.calls(f"{root}/verify_calls.parquet")
    roster = pq.read_table(f"{root}/model_roster.parquet").to_pylist()
    catalog = pq.read_table(f"{root}/intent_catalog.parquet").to_pylist()
    return root, calls, roster, catalog


def utc(ts):
    return ts.astimezone(datetime.timezone.utc)


def cost(c):
    return float(c["pc"] + c["cc"])


def preds(calls):
    return [c for c in calls if c["status"] in CONNECTED]


def test_daily_and_hourly(spark, case):
    root, calls, _, _ = case
    day = defaultdict(lambda: [0, 0, 0, 0, 0.0])
    hour = defaultdict(lambda: [0, 0, 0, 0])
    for c in calls:
        d = day[(utc(c["sent_at"]).date(), c["model"])]
        d[0] += 1
        d[1] += c["status"] in ("transport_error", "http_error")
        d[2] += c["pt"]
        d[3] += c["ct"]
        d[4] += cost(c)
        h = hour[(utc(c["sent_at"]).replace(minute=0, second=0, microsecond=0), c["model"])]
        h[0] += 1
        if c["status"] != "finished":
            h[1 + ("transport_error", "http_error", "unfinished").index(c["status"])] += 1
    got = {(r.day, r.model): (r.calls, r.failed, r.prompt_tokens, r.completion_tokens, r.cost_usd) for r in jobs.daily_spend_by_model(spark, root).collect()}
    assert got.keys() == day.keys()
    for k, v in day.items():
        assert got[k][:4] == tuple(v[:4]) and got[k][4] == pytest.approx(v[4])
    goth = {(utc(r.hour), r.model): (r.calls, r.transport_errors, r.http_errors, r.unfinished, r.failure_rate) for r in jobs.failure_rate_by_hour(spark, root).collect()}
    assert goth.keys() == hour.keys()
    for k, v in hour.items():
        assert goth[k][:4] == tuple(v) and goth[k][4] == pytest.approx(sum(v[1:]) / v[0])


def test_canary_and_bands(spark, case):
    root, calls, _, _ = case
    can = defaultdict(lambda: [0, 0, 0])
    for c in calls:
        if c["sample_id"] == 1:
            x = can[(utc(c["sent_at"]).date(), c["model"])]
            x[0] += 1
            x[1] += c["status"] == "finished"
            x[2] += c["status"] in CONNECTED and c["parse_status"] == "ok" and c["pred"] == "None"
    got = {(r.day, r.model): (r.calls, r.finished, r.answered_none) for r in jobs.canary_health(spark, root).collect()}
    assert got == {k: tuple(v) for k, v in can.items()}
    bands = defaultdict(lambda: [0, 0])
    for c in preds(calls):
        n = len(c["text"])
        band = "1-20" if n <= 20 else "21-50" if n <= 50 else "51-100" if n <= 100 else "101-200" if n <= 200 else "201+"
        b = bands[(c["run_tag"], c["model"], band)]
        b[0] += 1
        b[1] += norm(c["pred"]) == c["groundtruth_intent"]
    gotb = {(r.run_tag, r.model, r.band): (r.n, r.accuracy) for r in jobs.text_length_accuracy(spark, root).collect()}
    assert gotb.keys() == bands.keys()
    for k, (n, ok) in bands.items():
        assert gotb[k][0] == n and gotb[k][1] == pytest.approx(ok / n)


def test_invented_and_outcomes(spark, case):
    root, calls, _, catalog = case
    labels = {c["label"] for c in catalog}
    totals, inv = Counter(), Counter()
    for c in preds(calls):
        totals[(c["run_tag"], c["model"])] += 1
        p = norm(c["pred"])
        if p not in labels:
            inv[(c["run_tag"], c["model"], p)] += 1
    got = {(r.run_tag, r.model, r.label): (r.n, r.share) for r in jobs.invented_label_report(spark, root).collect()}
    assert got.keys() == inv.keys()
    for k, n in inv.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(n / totals[k[:2]])
    outc, alln = Counter(), Counter()
    for c in calls:
        alln[(c["run_tag"], c["model"])] += 1
        outc[(c["run_tag"], c["model"], c["parse_status"] if c["status"] in CONNECTED else c["status"])] += 1
    goto = {(r.run_tag, r.model, r.outcome): (r.n, r.share) for r in jobs.parse_failure_breakdown(spark, root).collect()}
    assert goto.keys() == outc.keys()
    for k, n in outc.items():
        assert goto[k][0] == n and goto[k][1] == pytest.approx(n / alln[k[:2]])


def macro_f1(pairs):
    labels = {t for t, _ in pairs} | {p for _, p in pairs}
    f1s = []
    for lab in labels:
        tp = sum(t == p == lab for t, p in pairs)
        fp = sum(p == lab and t != lab for t, p in pairs)
        fn = sum(t == lab and p != lab for t, p in pairs)
        pr = tp / (tp + fp) if tp + fp else 0.0
        rc = tp / (tp + fn) if tp + fn else 0.0
        f1s.append(2 * pr * rc / (pr + rc) if pr + rc else 0.0)
    return sum(f1s) / len(f1s)


def test_temperature_sweep_and_drift(spark, case):
    root, calls, _, _ = case
    pairs = defaultdict(list)
    for c in preds(calls):
        pairs[(c["model"], c["run_tag"])].append((c["groundtruth_intent"], norm(c["pred"])))
    got = {(r.model, r.run_tag): r for r in jobs.temperature_sweep_comparison(spark, root).collect()}
    for (m, tag), ps in pairs.items():
        r = got[(m, tag)]
        acc = sum(t == p for t, p in ps) / len(ps)
        assert r.accuracy == pytest.approx(acc) and r.f1 == pytest.approx(macro_f1(ps))
        base = pairs.get((m, "0.9"))
        if base:
            assert r.delta_accuracy == pytest.approx(acc - sum(t == p for t, p in base) / len(base))
    drift = {r.model: (r.n_a, r.n_b, r.tvd) for r in jobs.prediction_drift_between_runs(spark, root).collect()}
    models = {m for m, tag in pairs if (m, "0.9") in pairs and (m, "0.5") in pairs}
    assert set(drift) == models
    for m in models:
        a = Counter(p for _, p in pairs[(m, "0.9")])
        b = Counter(p for _, p in pairs[(m, "0.5")])
        na, nb = sum(a.values()), sum(b.values())
        tvd = 0.5 * sum(abs(a[x] / na - b[x] / nb) for x in set(a) | set(b))
        assert drift[m][:2] == (na, nb) and drift[m][2] == pytest.approx(tvd)


def test_frontier_and_routing_policy(spark, case):
    root, calls, roster, catalog = case
    pos = {r["model"]: r["model_pos"] for r in roster if r["model_pos"] is not None}
    tot, n, acc = defaultdict(float), Counter(), defaultdict(list)
    for c in calls:
        tot[(c["run_tag"], c["model"])] += cost(c)
        n[(c["run_tag"], c["model"])] += 1
    for c in preds(calls):
        acc[(c["run_tag"], c["model"])].append(norm(c["pred"]) == c["groundtruth_intent"])
    pts = {k: (sum(v) / len(v), tot[k] / n[k]) for k, v in acc.items() if k[1] in pos}
    got = {(r.run_tag, r.model): r.on_frontier for r in jobs.cost_accuracy_frontier(spark, root).collect()}
    assert got.keys() == pts.keys()
    for k, (a, cst) in pts.items():
        dominated = any(o[0] == k[0] and o != k and pa >= a and pc <= cst and (pa > a or pc < cst) for o, (pa, pc) in pts.items())
        assert got[k] == (not dominated), k
    policy = {r.label: (r.model, r.recall) for r in jobs.label_routing_policy(spark, root).collect()}
    for lab in (c["label"] for c in catalog):
        best = None
        for m in pos:
            rows = [c for c in preds(calls) if c["run_tag"] == "0.9" and c["model"] == m and c["groundtruth_intent"] == lab]
            if not rows:
                continue
            rec = sum(norm(c["pred"]) == lab for c in rows) / len(rows)
            avg = sum(cost(c) for c in rows) / len(rows)
            if rec >= 0.85 and (best is None or (avg, pos[m]) < (best[2], pos[best[0]])):
                best = (m, rec, avg)
        if best is None:
            assert policy[lab] == (None, None)
        else:
            assert policy[lab][0] == best[0] and policy[lab][1] == pytest.approx(best[1])


def test_sketches(spark, case):
    root, calls, _, _ = case
    raw = pq.read_table(f"{root}/verify_calls.parquet").to_pylist()
    texts, ids = defaultdict(set), defaultdict(set)
    for r in raw:
        texts[(r["run_tag"], r["model"])].add(r["text"])
        ids[(r["run_tag"], r["model"])].add(r["call_id"])
    for r in jobs.approx_distinct_texts_per_model(spark, root).collect():
        k = (r.run_tag, r.model)
        assert r.calls == len(ids[k]) and abs(r.distinct_texts - len(texts[k])) <= 0.05 * len(texts[k])
    counts, totals = Counter(), Counter()
    for c in preds(calls):
        counts[(c["run_tag"], norm(c["pred"]))] += 1
        totals[c["run_tag"]] += 1
    hh = {(r.run_tag, r.label): (r.est_count, r.n_total) for r in jobs.approx_predicted_label_heavy_hitters(spark, root).collect()}
    for (tag, lab), cnt in counts.items():
        if cnt >= 0.01 * totals[tag]:
            assert (tag, lab) in hh
    for (tag, lab), (est, ntot) in hh.items():
        assert ntot == totals[tag] and counts[(tag, lab)] >= 0.005 * ntot and abs(est - counts[(tag, lab)]) <= 0.001 * ntot
    lat = defaultdict(list)
    for c in preds(calls):
        if c["usage"]:
            lat[c["model"]].append(c["lat"])
    for r in jobs.approx_latency_quantiles(spark, root).collect():
        v = sorted(lat[r.model])
        assert r.n == len(v)
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= q for x in v) / len(v) >= p - 0.01 and sum(x < q for x in v) / len(v) <= p + 0.01


def test_audit_hardest_and_coverage(spark, case):
    root, calls, roster, _ = case
    cells = Counter((c["run_tag"], c["model"], c["groundtruth_intent"], norm(c["pred"])) for c in preds(calls) if norm(c["pred"]) != c["groundtruth_intent"])
    got = Counter((r.run_tag, r.model, r.truth, r.pred) for r in jobs.stratified_error_audit_sample(spark, root).collect())
    assert got == Counter({k: min(5, n) for k, n in cells.items()})
    configured = {r["model"] for r in roster if r["model_pos"] is not None}
    per = latest(calls, configured)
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


def test_provider_rollup(spark, case):
    root, calls, roster, _ = case
    rules = sorted(pq.read_table(f"{root}/route_rules.parquet").to_pylist(), key=lambda r: r["priority"])
    prov = {r["model"]: r["provider"] for r in roster}
    agg = defaultdict(lambda: [0, 0.0])
    for c in calls:
        hit = next((r for r in rules if (r["op"] == "is" and c["model"] == r["value"]) or (r["op"] == "contains" and r["value"] in c["model"])), None)
        p, m = (prov.get(hit["target"], "unknown"), hit["target"]) if hit else ("unrouted", "unrouted")
        for key in ((p, m), (p, None), (None, None)):
            agg[key][0] += 1
            agg[key][1] += cost(c)
    got = {(r.provider, r.model): (r.calls, r.cost_usd) for r in jobs.provider_cost_rollup(spark, root).collect()}
    assert got.keys() == agg.keys()
    for k, (n, cst) in agg.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(cst)


def test_unrouted_requests(spark, case):
    root, calls, _, _ = case
    rules = sorted(pq.read_table(f"{root}/route_rules.parquet").to_pylist(), key=lambda r: r["priority"])

    def routed(name):
        return any((r["op"] == "is" and name == r["value"]) or (r["op"] == "contains" and r["value"] in name) for r in rules)

    want = defaultdict(lambda: [0, set(), None, None])
    for c in calls:
        if not routed(c["model"]):
            w = want[c["model"]]
            w[0] += 1
            w[1].add(c["sample_id"])
            w[2] = c["sent_at"] if w[2] is None else min(w[2], c["sent_at"])
            w[3] = c["sent_at"] if w[3] is None else max(w[3], c["sent_at"])
    got = {r.model: (r.calls, r.samples, utc(r.first_sent_at), utc(r.last_sent_at)) for r in jobs.unrouted_request_report(spark, root).collect()}
    assert got == {m: (w[0], len(w[1]), utc(w[2]), utc(w[3])) for m, w in want.items()}
    assert got
