"""A plain-Python, row-at-a-time statement of the call-log rules, used as a test oracle.

It reads the Parquet file with pyarrow and applies the rules one call at a
time with Python's json module, independently of the Spark expressions.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

FINISH = "workflow_finished"
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def ustrip(s):
    return None if s is None else s.strip(WS)


def strict(text):
    """(ok, value): one strict JSON value, no NaN/Infinity."""
    if text is None:
        return False, None

    def bad(_):
        raise ValueError("constant")

    try:
        return True, json.loads(text, parse_constant=bad)
    except (ValueError, RecursionError):
        return False, None


def events(body):
    out = []
    if body is None:
        return out
    for line in re.split(r"\r\n|\r|\n", body):
        if not line.startswith("data: "):
            continue
        payload = line[6:]
        ok, v = strict(payload)
        if ok and isinstance(v, dict):
            out.append((len(out), v, payload))
    return out


def _ev(v):
    e = v.get("event")
    return e if isinstance(e, str) else None


def _node_type(v):
    d = v.get("data")
    n = d.get("node_type") if isinstance(d, dict) else None
    return n if isinstance(n, str) else None


def number(x, kind):
    if isinstance(x, bool) or x is None:
        return None
    try:
        if isinstance(x, (int, float)):
            d = Decimal(repr(x)) if isinstance(x, float) else Decimal(x)
        elif isinstance(x, str):
            d = Decimal(x.strip())
        else:
            return None
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite():
        return None
    if kind == "int":
        return int(d)
    if kind == "float":
        return float(d)
    return d.quantize(Decimal(kind), rounding=ROUND_HALF_UP)


def status(http_status, evs):
    if http_status is None:
        return "transport_error"
    if http_status >= 400:
        return "http_error"
    if any(_ev(v) == FINISH for _, v, _ in evs):
        return "finished"
    return "unfinished"


def answer_of(evs):
    fin = next((v for _, v, _ in evs if _ev(v) == FINISH), None)
    a = ""
    if fin is not None:
        d = fin.get("data")
        o = d.get("outputs") if isinstance(d, dict) else None
        x = o.get("answer") if isinstance(o, dict) else None
        a = x if isinstance(x, str) else ""
    # An opening fence with its language, the text, and perhaps a fence that ends it.
    fenced = re.fullmatch(r"(?s)`{3}[A-Za-z]*\n?(?P<inside>.*?)(?:\n?`{3})?", ustrip(a))
    return ustrip(fenced["inside"]) if fenced else ustrip(a)


def intent_of(answer):
    ok, v = strict(answer)
    if not ok:
        return "None", "invalid_json"
    if isinstance(v, dict):
        t = v
    elif isinstance(v, list) and v and isinstance(v[0], dict):
        t = v[0]
    else:
        return "None", "wrong_shape"
    if "intent" not in t or t["intent"] is None:
        return "None", "no_intent"
    x = t["intent"]
    if isinstance(x, str):
        return x, "ok"
    return json.dumps(x, ensure_ascii=False, separators=(",", ":")), "ok"


def usage(evs):
    fin_pos = next((p for p, v, _ in evs if _ev(v) == FINISH), None)
    out = []
    for p, v, _ in evs:
        if fin_pos is not None and p >= fin_pos:
            continue
        if _ev(v) != "node_finished" or _node_type(v) != "llm":
            continue
        d = v.get("data") or {}
        o = d.get("outputs") if isinstance(d, dict) else None
        u = o.get("usage") if isinstance(o, dict) else None
        u = u if isinstance(u, dict) else {}
        pt = number(u.get("prompt_tokens"), "int") or 0
        ct = number(u.get("completion_tokens"), "int") or 0
        ppu = number(u.get("prompt_price_unit"), "1e-10") or Decimal(0)
        pup = number(u.get("prompt_unit_price"), "1e-6") or Decimal(0)
        cpu = number(u.get("completion_price_unit"), "1e-10") or Decimal(0)
        cup = number(u.get("completion_unit_price"), "1e-6") or Decimal(0)
        lat = number(u.get("latency"), "float") or 0.0
        out.append(dict(pos=p, pt=pt, ct=ct, ppu=ppu, pup=pup, cpu=cpu, cup=cup, lat=lat))
    return out


def calls(path):
    """One dict per distinct call_id with the brute-force digest."""
    rows = pq.read_table(path).to_pylist()
    seen = {}
    for r in rows:
        if r["call_id"] in seen:
            continue
        evs = events(r["body"])
        st = status(r["http_status"], evs)
        d = dict(r)
        d["events"] = evs
        d["status"] = st
        d["answer"] = answer_of(evs) if st == "finished" else None
        if st == "finished":
            d["pred"], d["parse_status"] = intent_of(d["answer"])
        elif st == "unfinished":
            d["pred"], d["parse_status"] = "None", "unfinished"
        else:
            d["pred"], d["parse_status"] = None, None
        d["usage_all"] = usage(evs)
        us = d["usage_all"] if st in ("finished", "unfinished") else []
        d["usage"] = us
        d["pt"] = sum(u["pt"] for u in us)
        d["ct"] = sum(u["ct"] for u in us)
        d["pc"] = sum((u["pt"] * u["ppu"] * u["pup"] for u in us), Decimal(0))
        d["cc"] = sum((u["ct"] * u["cpu"] * u["cup"] for u in us), Decimal(0))
        d["lat"] = us[-1]["lat"] if us else 0.0
        seen[r["call_id"]] = d
    return list(seen.values())


def half_up(x: Decimal, digits: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))
