"""Reports over stored results, ledgers and the dataset, each value against plain Python over whole tables."""

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from intentarena import jobs
from intentarena.functions.text import MISSING_TOKENS
from intentarena.operators.costs import SUMMARY_STATISTICS
from intentarena.plans.runs import COST_SERIES, QUALITY_METRICS
from tests import brute

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def configured(folder):
    return {r["model"]: r["model_pos"] for r in table(folder, "model_roster") if r["model_pos"] is not None}


@pytest.fixture(scope="module")
def calls(folder):
    return brute.calls(f"{folder}/verify_calls.parquet")


@pytest.fixture(scope="module")
def clean(folder):
    rows = {r["sample_id"]: (brute.ustrip(r["intent_type"] or ""), brute.ustrip(r["text"] or "")) for r in table(folder, "intent_samples")}
    return {i: r for i, r in rows.items() if all(r)}


@pytest.fixture(scope="module")
def ledgers(folder):
    files = defaultdict(dict)
    for r in table(folder, "ledger_lines"):
        files[r["file_path"]][r["line_no"]] = r["line"]
    return {path: [line for _, line in sorted(lines.items())] for path, lines in files.items()}


def reported(lines):
    marker = next((i for i, line in enumerate(lines) if re.match("=+.*aggregate", brute.ustrip(line), re.I)), None)
    out = {}
    for line in lines[marker + 1 :] if marker is not None else []:
        name, comma, value = brute.ustrip(line).partition(",")
        if comma and NUMBER.fullmatch(brute.ustrip(value)):
            out[brute.ustrip(name)] = float(value)
    return out


def place(path):
    return tuple(path.split("verify_dataset/")[1].split("/")[:2])


@pytest.fixture(scope="module")
def wide(ledgers, configured):
    files = {place(path): reported(lines) for path, lines in sorted(ledgers.items()) if reported(lines)}
    return {key: values for key, values in files.items() if key[1] in configured}


def test_cost_comparison(spark, folder, wide, configured):
    want = {(*key, configured[key[1]]): tuple(values.get(s) for s in SUMMARY_STATISTICS) for key, values in wide.items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in jobs.cost_comparison_wide(spark, folder).collect()} == want


def test_ledger_reconciliation(spark, folder, ledgers):
    fields = {"total_prompt_tokens": 1, "total_completion_tokens": 5, "total_prompt_cost_usd": 4, "total_completion_cost_usd": 8}
    want = {}
    for path, lines in ledgers.items():
        requests = []
        for line in lines[1:]:
            if not brute.ustrip(line):
                break
            requests.append(line.split(","))
        for metric, at in fields.items():
            if metric in reported(lines):
                numbers = [Decimal(brute.ustrip(r[at])) for r in requests if len(r) > at and NUMBER.fullmatch(brute.ustrip(r[at]))]
                total = float(sum(numbers, Decimal(0)).quantize(Decimal("0.000001"), ROUND_HALF_UP))
                want[path, metric] = (reported(lines)[metric], total, abs(reported(lines)[metric] - total) <= 1.0000001e-6)
    assert {tuple(r[:2]): tuple(r[2:]) for r in jobs.cost_ledger_reconciliation(spark, folder).collect()} == want


def test_cost_ledger(spark, folder, calls, scratch):
    nine = lambda x: str(Decimal(x).quantize(Decimal("1e-9"), ROUND_HALF_UP))
    plain = lambda x: None if x is None else format(x.normalize(), "f")
    want = {}
    for c in calls:
        if c["status"] in ("finished", "unfinished"):
            last = c["usage"][-1] if c["usage"] else dict.fromkeys(("ppu", "pup", "cpu", "cup"))
            want[c["call_id"]] = (
                c["run_tag"], c["model"], c["pt"], plain(last["ppu"]), plain(last["pup"]), f"{Decimal(nine(c['pc'])):f}", c["ct"], plain(last["cpu"]), plain(last["cup"]), f"{Decimal(nine(c['cc'])):f}", f"{Decimal(nine(str(c['lat']))):f}",
            )
    assert {r[0]: tuple(r[1:]) for r in jobs.cost_ledger_export(spark, folder, scratch).collect()} == want


def test_evaluation_and_chart_series(spark, folder, wide, configured, scratch):
    label = lambda x: "None" if x is None or x in MISSING_TOKENS else brute.ustrip(x)
    pairs = defaultdict(list)
    for r in table(folder, "result_rows"):
        if not r["overflow"]:
            pairs[place(r["file_path"])[0], r["model"]].append((label(r["groundtruth_intent"]), label(r["predict_intent"])))
    scores = {}
    for key, rows in pairs.items():
        each = []
        for name in {x for r in rows for x in r}:
            hit, said, there = sum(t == p == name for t, p in rows), sum(p == name for _, p in rows), sum(t == name for t, _ in rows)
            each.append((hit / said if said else 0, hit / there if there else 0, 2 * hit / (said + there)))
        scores[key] = (sum(t == p for t, p in rows) / len(rows), *(sum(c) / len(each) for c in zip(*each)))
    ranked = sorted(scores, key=lambda k: (k[0], -scores[k][0], k[1]))
    ranks = {k: 1 + i - next(j for j, other in enumerate(ranked) if other[0] == k[0]) for i, k in enumerate(ranked)}
    want = {k: pytest.approx((*s, ranks[k])) for k, s in scores.items() if k[1] in configured}
    found = {(r.run_tag, r.model): tuple(r[m] for m in (*QUALITY_METRICS, "rank")) for r in jobs.experiment_evaluation(spark, folder, scratch).collect()}
    assert found == want
    series = {(m, *k): v for k, values in found.items() for m, v in zip(QUALITY_METRICS, values)}
    series |= {(m, *k): values[m] for k, values in wide.items() for m in COST_SERIES if m in values}
    assert {tuple(r[:3]): r.value for r in jobs.metric_long_series(spark, folder).collect()} == pytest.approx(series, rel=1e-5)


def test_verification_coverage(spark, folder, calls, clean, configured):
    done = defaultdict(set)
    for c in calls:
        if c["status"] == "finished" and c["sample_id"] in clean:
            done[c["run_tag"], c["model"]].add(c["sample_id"])
    want = {(tag, m): (len(clean), len(done[tag, m]), len(done[tag, m]) / len(clean)) for tag in {c["run_tag"] for c in calls} for m in configured}
    assert {(r.run_tag, r.model): (r.planned, r.covered, r.coverage) for r in jobs.verification_coverage(spark, folder).collect()} == want


def test_length_limits_and_spelling_variants(spark, folder, calls, clean):
    codes = {r["label"]: r["code"] for r in table(folder, "intent_catalog")}
    lengths = defaultdict(list)
    for name, text in clean.values():
        lengths[codes.get(name, codes["None"])].append(len(text))
    want = {c: (len(n), sum(x > 200 for x in n), max(n), sum(x > 200 for x in n) / len(n)) for c, n in lengths.items()}
    assert {r.code: (r.records, r.over_limit, r.max_length, r.over_share) for r in jobs.dataset_length_limits(spark, folder).collect()} == want

    fold = lambda x: "".join(c for c in x if c not in brute.WS).lower()
    label = lambda x: "None" if x is None or x in MISSING_TOKENS else brute.ustrip(x)
    used = Counter(("dataset", name) for name, _ in clean.values())
    used.update(("prediction", label(c["pred"])) for c in calls if c["status"] in ("finished", "unfinished"))
    variants = {(source, name, known, n) for (source, name), n in used.items() if name not in codes for known in codes if fold(known) == fold(name)}
    assert {(r.source, r.label, r.catalog_label, r.n) for r in jobs.label_spelling_variants(spark, folder).collect()} == variants


def test_latency_by_length_band(spark, folder, calls):
    """Nearest ranks over the calls that reported usage."""
    rows = jobs.latency_by_length_band(spark, folder).collect()
    bands = defaultdict(list)
    band = lambda n: next(r.band for r in rows if _within(n, r.band))
    for c in calls:
        if c["usage"]:
            bands[c["model"], band(len(c["text"]))].append(c["lat"])
    assert {(r.model, r.band) for r in rows} == bands.keys()
    for r in rows:
        values = sorted(bands[r.model, r.band])
        assert [r.p50, r.p90, r.p99] == [values[-(-len(values) * p // 100) - 1] for p in (50, 90, 99)]


def _within(n, band):
    low, _, high = band.replace("+", "-").partition("-")
    return int(low) <= n <= int(high or 10**9)
