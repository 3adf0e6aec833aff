"""Generation-log jobs checked against a plain-Python statement of the rules on whole tables."""

import json

import pyarrow.parquet as pq
import pytest

from intentarena import jobs
from tests import brute
from tests.compare import data_dir


def _text(x):
    if isinstance(x, str):
        return x
    if x is None:
        return ""
    if isinstance(x, bool):
        return "true" if x else "false"
    return json.dumps(x, ensure_ascii=False, separators=(",", ":"))


def _labelled(v):
    objs = [v] if isinstance(v, dict) else v if isinstance(v, list) else None
    if not objs:
        return None
    if all(isinstance(o, dict) and isinstance(o.get("intent"), str) and isinstance(o.get("text"), str) for o in objs):
        return objs
    return None


def sentences(answer, requested):
    ok, v = brute.strict(answer)
    if ok and isinstance(v, (dict, list)):
        elems = [v] if isinstance(v, dict) else v
        joined = "\n".join(_text(e.get("text")) for e in elems if isinstance(e, dict))
    else:
        joined = answer
    ok2, v2 = brute.strict(joined)
    objs = _labelled(v2) if ok2 else None
    if objs is not None:
        rows = [(brute.ustrip(o["intent"]), brute.ustrip(o["text"])) for o in objs]
    else:
        rows = [(requested, brute.ustrip(line)) for line in joined.splitlines()]
    return [r for r in rows if r[1]]


def expected(root):
    out = {}
    for r in pq.read_table(f"{root}/gen_calls.parquet").to_pylist():
        if r["call_id"] in out:
            continue
        evs = brute.events(r["body"])
        st = brute.status(r["http_status"], evs)
        req = brute.ustrip(r["intent_type"]) if r["intent_type"] is not None else None
        req = req if req else "None"
        sents = sentences(brute.answer_of(evs), req) if st == "finished" else []
        out[r["call_id"]] = dict(status=st, intent=req, sentences=sents, count=r["generate_count"], row=r)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = data_dir(request.param)
    return root, expected(root)


def test_generated_sentences(spark, case):
    root, want = case
    got = {}
    for r in jobs.generated_sentences(spark, root).collect():
        got.setdefault(r.call_id, {})[r.seq] = (r.intent_type, r.text)
    exp = {k: {i: s for i, s in enumerate(v["sentences"])} for k, v in want.items() if v["sentences"]}
    assert got == exp


def test_run_summary(spark, case):
    root, want = case
    got = {r.call_id: (r.intent_type, r.status, r.success, r.sentences) for r in jobs.generation_run_summary(spark, root).collect()}
    assert got == {k: (v["intent"], v["status"], v["status"] == "finished", len(v["sentences"])) for k, v in want.items()}


def test_yield(spark, case):
    root, want = case
    got = {r.call_id: (r.requested, r.produced, r.ratio) for r in jobs.generation_yield(spark, root).collect()}
    exp = {}
    for k, v in want.items():
        if v["status"] != "finished":
            continue
        c = brute.ustrip(v["count"]) if v["count"] is not None else None
        req = int(c) if c and c.isascii() and c.isdigit() and int(c) < 2**31 else None
        n = len(v["sentences"])
        exp[k] = (req, n, (n / req) if req else None)
    assert got.keys() == exp.keys()
    for k, e in exp.items():
        g = got[k]
        assert g[:2] == e[:2], k
        assert (g[2] is None and e[2] is None) or g[2] == pytest.approx(e[2]), k


def test_dataset_rows_codes(spark, case, scratch):
    root, want = case
    catalog = {r["label"]: r["code"] for r in pq.read_table(f"{root}/intent_catalog.parquet").to_pylist()}
    got = {(r.call_id, r.seq): (r.intent_type, r.text, r.code) for r in jobs.dataset_from_generation_log(spark, root, out=scratch).collect()}
    exp = {}
    for k, v in want.items():
        for i, (intent, text) in enumerate(v["sentences"]):
            exp[(k, i)] = (intent, text, catalog.get(intent, catalog["None"]))
    assert got == exp
