"""Response-log parsing: streamed model-call bodies to events, status, answers and usage.

A logged call's ``body`` is a server-sent-event stream. Lines beginning with
exactly ``data: `` carry one JSON object each; everything else is ignored.
All parsing happens on the row with array higher-order functions, so a call's
events never leave its task. Results that are one row per call are reduced to
a compact digest first and only then deduplicated by ``call_id``; raw bodies
are shuffled only when a scan has fewer partitions than the cluster has cores
(see :func:`spread`), which a large log never does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentarena.functions import jsonx
from intentarena.functions.text import NONE_LABEL, prefixed_lines, strip_code_fence
from intentarena.session import configure

FINISH_EVENT = "workflow_finished"
NODE_EVENT = "node_finished"
MODEL_NODE = "llm"
DATA_PREFIX = "data: "

TOKEN_DECIMAL = "decimal(10,0)"
# Running totals get two more digits; x decimal(12,10) x decimal(12,6) the
# product is decimal(38,16), still exact (a wider type would lose scale).
RUNNING_TOKEN_DECIMAL = "decimal(12,0)"
PRICE_UNIT_DECIMAL = "decimal(12,10)"
UNIT_PRICE_DECIMAL = "decimal(12,6)"
COST_DECIMAL = "decimal(36,16)"

STATUSES = ("transport_error", "http_error", "unfinished", "finished")
CONNECTED = ("finished", "unfinished")


def data_payloads(body: Column) -> Column:
    """Text after ``data: `` of every line that starts with it, in body order."""
    return F.coalesce(prefixed_lines(body, DATA_PREFIX), F.array().cast("array<string>"))


def events(body: Column, with_payload: bool = True) -> Column:
    """Array of the body's event lines: ``struct(pos, event, node_type, [payload,] v)``.

    An event line's payload must be one strict JSON object; ``pos`` is its
    0-based index among the event lines. Without ``with_payload`` the raw
    text is dropped right after parsing, so later array functions do not
    copy it.
    """
    parsed = jsonx.parse_strict_array(data_payloads(body), objects_only=True)
    valid = F.filter(parsed, lambda c: c["v"].isNotNull())

    def one(c: Column, i: Column) -> Column:
        fields = [
            i.alias("pos"),
            jsonx.get_string(c["v"], "$.event").alias("event"),
            jsonx.get_string(c["v"], "$.data.node_type").alias("node_type"),
        ]
        if with_payload:
            fields.append(c["text"].alias("payload"))
        return F.struct(*fields, c["v"].alias("v"))

    return F.transform(valid, one)


def key_events(body: Column) -> Column:
    """Finish and model-node event lines only, in body order: ``struct(pos, event, node_type, v)``.

    Only lines that mention one of the two event names (or hold a ``\\u``
    escape, which could spell one) are parsed; everything a per-call digest
    needs depends only on the order of these events, not on how many other
    event lines lie between them. ``pos`` here is the line's index among the
    ``data: `` lines, which preserves that order. The two names are as text, to
    compare with known ones, which no other JSON value is written like.
    """
    lines = F.transform(data_payloads(body), lambda p, i: F.struct(i.alias("i"), p.alias("text")))
    wanted = F.filter(
        lines,
        lambda x: x["text"].contains(FINISH_EVENT) | x["text"].contains(NODE_EVENT) | x["text"].contains("\\u"),
    )
    wrapped = F.transform(wanted, lambda x: F.struct(x["i"].alias("i"), x["text"].alias("text"), jsonx.wrap(x["text"]).alias("w")))
    parsed = F.transform(
        wrapped,
        lambda x: F.struct(
            x["i"].alias("pos"),
            F.when(jsonx.wrapped_ok(x["w"]) & jsonx.starts_object(x["text"]), jsonx.wrapped_value(x["w"])).alias("v"),
        ),
    )
    valid = F.filter(parsed, lambda x: x["v"].isNotNull())
    return F.transform(
        valid,
        lambda x: F.struct(
            x["pos"].alias("pos"),
            jsonx.get_text(x["v"], "$.event").alias("event"),
            jsonx.get_text(x["v"], "$.data.node_type").alias("node_type"),
            x["v"].alias("v"),
        ),
    )


def first_finish(body: Column) -> Column:
    """Variant of the first ``workflow_finished`` event, or null.

    Only lines that mention the event name, or hold an escape that could spell
    it, are parsed; this keeps status and answer cheap even for long streams.
    """
    cands = F.filter(data_payloads(body), lambda p: p.contains(FINISH_EVENT) | p.contains("\\u"))
    parsed = jsonx.parse_strict_array(cands, objects_only=True)
    finishes = F.filter(parsed, lambda x: jsonx.get_string(x["v"], "$.event") == F.lit(FINISH_EVENT))
    return F.get(finishes, 0)["v"]


def call_status(http_status: Column, finish: Column) -> Column:
    return (
        F.when(http_status.isNull(), F.lit("transport_error"))
        .when(http_status >= 400, F.lit("http_error"))
        .when(finish.isNotNull(), F.lit("finished"))
        .otherwise(F.lit("unfinished"))
    )


def finish_answer(finish: Column) -> Column:
    """``data.outputs.answer`` of the finish event (empty unless a string), fence removed."""
    raw = F.coalesce(jsonx.get_string(finish, "$.data.outputs.answer"), F.lit(""))
    return strip_code_fence(raw)


def answer_intent(answer: Column, wrapped: Column | None = None) -> Column:
    """``struct(predict_intent, parse_status)`` from a classifier answer, strictly.

    An object is used itself; an array whose first element is an object uses
    that element. A string intent is kept unchanged, a number or boolean as its
    JSON text; null or missing is ``None`` (``no_intent``). Text that is not one
    strict JSON value is ``invalid_json``; other shapes are ``wrong_shape``.
    Pass ``wrapped`` (a column holding ``jsonx.wrap(answer)``) to parse once.
    """
    # Each step works its value out once for the next one.
    def read(w: Column) -> Column:
        v = jsonx.wrapped_value(w)
        first = F.try_variant_get(v, "$[0]", "variant")
        target = F.when(jsonx.starts_object(answer), v).when(jsonx.starts_array(answer) & jsonx.is_json_object(first), first)
        return F.struct(jsonx.wrapped_ok(w).alias("ok"), target.alias("target"))

    def find(a: Column) -> Column:
        return F.struct(a["ok"].alias("ok"), a["target"].isNull().alias("shapeless"), F.try_variant_get(a["target"], "$.intent", "variant").alias("intent"))

    def write(a: Column) -> Column:
        return F.struct(*[a[c].alias(c) for c in ("ok", "shapeless", "intent")], F.to_json(a["intent"]).alias("json"))

    def judge(a: Column) -> Column:
        status = (
            F.when(~a["ok"], F.lit("invalid_json"))
            .when(a["shapeless"], F.lit("wrong_shape"))
            .when(a["intent"].isNull() | (a["json"] == F.lit("null")), F.lit("no_intent"))
            .otherwise(F.lit("ok"))
        )
        text = F.when(a["json"].startswith('"'), F.try_variant_get(a["intent"], "$", "string")).otherwise(a["json"])
        return F.struct(F.when(status == F.lit("ok"), text).otherwise(F.lit(NONE_LABEL)).alias("predict_intent"), status.alias("parse_status"))

    steps = F.array(jsonx.wrap(answer) if wrapped is None else wrapped)
    for step in (read, find, write, judge):
        steps = F.transform(steps, step)
    return F.get(steps, 0)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has cores.

    Also applies the session setting JSON parsing relies on (a repeated key
    keeps its last value). Parsing bodies is the heavy per-row work. Generators over parsed arrays
    use the ``_outer`` forms followed by a null filter: the plain forms make
    Spark infer a ``size(array) > 0`` filter and push it, with the whole
    parse inside, below this exchange. A large log arrives in many
    files and splits, so this is a no-op at scale; a small table stored as a
    single row group would otherwise be parsed by one task.
    """
    configure(df.sparkSession)
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Token counts of a single event; longer numbers can't be counts and would
# overflow sums over a log.
WHOLE_NUMBER = "decimal(12,0)"


USAGE_FIELDS = {
    "prompt_tokens": "bigint",
    "completion_tokens": "bigint",
    "prompt_price_unit": PRICE_UNIT_DECIMAL,
    "prompt_unit_price": UNIT_PRICE_DECIMAL,
    "completion_price_unit": PRICE_UNIT_DECIMAL,
    "completion_unit_price": UNIT_PRICE_DECIMAL,
    "latency": "double",
}


def _usage_number(text: Column, target: str) -> Column:
    """A usage field that may be a JSON number or a string holding a finite one; anything else is 0.

    Token counts (``bigint``) drop a fraction and have at most 12 digits.
    """
    text = F.when(text.rlike(NUMBER), F.trim(text))
    if target == "bigint":
        return F.coalesce(F.floor(text.try_cast("decimal(38,10)")).try_cast(WHOLE_NUMBER).cast("bigint"), F.lit(0).cast("bigint"))
    return F.coalesce(text.try_cast(target), F.lit(0).cast(target))


def _charge(tokens: Column, unit: Column, price: Column, exact: str) -> Column:
    """Tokens x price unit x unit price; exact for counts that fit ``exact``, to at least six decimals beyond."""
    wide = F.try_multiply(F.try_multiply(tokens.cast("decimal(20,0)"), unit), price).try_cast(COST_DECIMAL)
    return F.coalesce((tokens.try_cast(exact) * unit * price).try_cast(COST_DECIMAL), wide, F.lit(0).cast(COST_DECIMAL))


def usage_events(evts: Column, finish_pos: Column) -> Column:
    """Model-node usage events before the first finish event, with their costs.

    ``finish_pos`` is the number of array elements before the first finish
    event (null when there is none). Each element: ``pos``, tokens, the four
    prices, latency, and this event's own prompt and completion cost (tokens
    x price unit x unit price, exact).
    """
    # Events before the finish are a prefix of the array; slicing keeps the
    # finish position out of the per-event lambda.
    before = F.slice(evts, 1, F.coalesce(finish_pos, F.size(evts)))
    model_events = F.filter(
        before, lambda e: (e["event"] == F.lit(NODE_EVENT)) & (e["node_type"] == F.lit(MODEL_NODE))
    )

    # One step after the other, as an expression that a lambda names twice is worked out twice.
    def texts(e: Column) -> Column:
        fields = ", ".join(f"{field}: string" for field in USAGE_FIELDS)
        return F.struct(e["pos"].alias("pos"), F.try_variant_get(e["v"], "$.data.outputs.usage", f"struct<{fields}>").alias("usage"))

    def numbers(e: Column) -> Column:
        return F.struct(e["pos"].alias("pos"), *[_usage_number(e["usage"][field], target).alias(field) for field, target in USAGE_FIELDS.items()])

    def charged(e: Column) -> Column:
        return F.struct(
            e["pos"].alias("pos"),
            *[e[field].alias(field) for field in USAGE_FIELDS],
            _charge(e["prompt_tokens"], e["prompt_price_unit"], e["prompt_unit_price"], TOKEN_DECIMAL).alias("prompt_cost"),
            _charge(e["completion_tokens"], e["completion_price_unit"], e["completion_unit_price"], TOKEN_DECIMAL).alias("completion_cost"),
        )

    return F.transform(F.transform(F.transform(model_events, texts), numbers), charged)


def _dec_sum(arr: Column, field: str) -> Column:
    zero = F.lit(0).cast(COST_DECIMAL)
    return F.aggregate(arr, zero, lambda acc, x: (acc + x[field]).try_cast(COST_DECIMAL))


def _long_sum(arr: Column, field: str) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + x[field])


def running_charges(usage: Column) -> Column:
    """Per usage event: running token totals and the charge on them at this event's prices.

    This is how the legacy cost reports priced a call: each model event is
    charged on the running total, so a second event recharges earlier tokens.
    """
    def one(e: Column, i: Column) -> Column:
        upto = F.slice(usage, 1, i + 1)
        rp = _long_sum(upto, "prompt_tokens")
        rc = _long_sum(upto, "completion_tokens")
        return F.struct(
            e["pos"].alias("pos"),
            rp.alias("running_prompt_tokens"),
            rc.alias("running_completion_tokens"),
            _charge(rp, e["prompt_price_unit"], e["prompt_unit_price"], RUNNING_TOKEN_DECIMAL).alias("prompt_charge_usd"),
            _charge(rc, e["completion_price_unit"], e["completion_unit_price"], RUNNING_TOKEN_DECIMAL).alias("completion_charge_usd"),
        )

    return F.transform(usage, one)


def digest_rows(calls: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One compact row per logged row: status, answer, prediction and usage totals.

    Computed on the row (narrow), in stages so that each parse is evaluated
    once per row. Call columns in ``keep`` are carried along. Not
    deduplicated; see :func:`call_digest`.
    """
    keep = tuple(keep)
    parsed = spread(calls).select("call_id", *keep, "http_status", key_events(F.col("body")).alias("_evts"))
    # 1-based position of the first finish event in the array (0 when absent).
    finish_at = F.array_position(F.transform(F.col("_evts"), lambda e: e["event"]), FINISH_EVENT)
    parsed = parsed.select("*", finish_at.alias("_finish_at"))
    parsed = parsed.select(
        "*",
        F.when(F.col("_finish_at") > 0, F.element_at(F.col("_evts"), F.col("_finish_at").cast("int"))["v"]).alias("_fin"),
        F.when(F.col("_finish_at") > 0, (F.col("_finish_at") - 1).cast("int")).alias("_finish_pos"),
    )
    status = call_status(F.col("http_status"), F.col("_fin"))
    finish_pos = F.col("_finish_pos")
    staged = parsed.select(
        "call_id",
        *keep,
        "http_status",
        status.alias("status"),
        finish_answer(F.col("_fin")).alias("_answer"),
        usage_events(F.col("_evts"), finish_pos).alias("_usage"),
    )
    connected = F.col("status").isin(*CONNECTED)
    staged = staged.select(
        "call_id",
        *keep,
        "http_status",
        "status",
        F.when(F.col("status") == "finished", F.col("_answer")).alias("answer"),
        F.when(F.col("status") == "finished", jsonx.wrap(F.col("_answer"))).alias("_wrapped"),
        F.when(connected & F.col("_usage").isNotNull(), F.col("_usage")).otherwise(F.array()).alias("_usage"),
    )
    staged = staged.withColumn("_parsed", F.when(F.col("status") == "finished", answer_intent(F.col("answer"), F.col("_wrapped"))))
    u = F.col("_usage")
    last = F.get(u, F.size(u) - 1)
    charges = running_charges(u)
    return staged.select(
        "call_id",
        *keep,
        "http_status",
        "status",
        "answer",
        F.when(F.col("status") == "finished", F.col("_parsed.predict_intent"))
        .when(F.col("status") == "unfinished", F.lit(NONE_LABEL))
        .alias("predict_intent"),
        F.when(F.col("status") == "finished", F.col("_parsed.parse_status"))
        .when(F.col("status") == "unfinished", F.lit("unfinished"))
        .alias("parse_status"),
        F.size(u).alias("usage_events"),
        _long_sum(u, "prompt_tokens").alias("prompt_tokens"),
        _long_sum(u, "completion_tokens").alias("completion_tokens"),
        _dec_sum(u, "prompt_cost").alias("prompt_cost_usd"),
        _dec_sum(u, "completion_cost").alias("completion_cost_usd"),
        last["prompt_price_unit"].alias("prompt_price_unit"),
        last["prompt_unit_price"].alias("prompt_unit_price"),
        last["completion_price_unit"].alias("completion_price_unit"),
        last["completion_unit_price"].alias("completion_unit_price"),
        F.coalesce(last["latency"], F.lit(0.0)).alias("latency_sec"),
        _dec_sum(charges, "prompt_charge_usd").alias("cumulative_prompt_cost_usd"),
        _dec_sum(charges, "completion_charge_usd").alias("cumulative_completion_cost_usd"),
    )


DIGEST_KEEP = ("run_tag", "model", "sample_id", "text", "groundtruth_intent", "attempt", "sent_at", "stage")


def call_digest(calls: DataFrame, keep: tuple[str, ...] = DIGEST_KEEP) -> DataFrame:
    """One row per distinct ``call_id``: the compact digest of :func:`digest_rows`.

    Repeated records of a call are identical, so any copy may be kept; the
    deduplication shuffles digests, not bodies.
    """
    return digest_rows(calls, keep).dropDuplicates(["call_id"])


def event_lines(calls: DataFrame) -> DataFrame:
    """One row per event line of each distinct call: call_id, pos, event, node_type, payload."""
    lines = F.transform(events(F.col("body")), lambda e: F.struct(*[e[c].alias(c) for c in ("pos", "event", "node_type", "payload")]))
    once = spread(calls).select("call_id", lines.alias("lines")).dropDuplicates(["call_id"])
    rows = once.select("call_id", F.explode("lines").alias("e"))
    return rows.select(
        "call_id",
        F.col("e.pos").cast("int").alias("pos"),
        F.col("e.event").alias("event"),
        F.col("e.node_type").alias("node_type"),
        F.col("e.payload").alias("payload"),
    )


def events_until_finish(calls: DataFrame) -> DataFrame:
    """Each call's event lines up to and including its first finish event."""
    staged = spread(calls).select("call_id", events(F.col("body"), with_payload=False).alias("_evts"))
    evts = F.col("_evts")
    finish_pos = F.get(F.filter(evts, lambda e: e["event"] == F.lit(FINISH_EVENT)), 0)["pos"]
    kept = F.slice(evts, 1, F.coalesce(finish_pos + 1, F.size(evts)))
    lines = F.transform(kept, lambda e: F.struct(e["pos"].alias("pos"), e["event"].alias("event")))
    rows = staged.select("call_id", lines.alias("lines")).dropDuplicates(["call_id"]).select("call_id", F.explode("lines").alias("e"))
    return rows.select("call_id", F.col("e.pos").cast("int").alias("pos"), F.col("e.event").alias("event"))


def _usage_array(calls: DataFrame) -> DataFrame:
    staged = spread(calls).select("call_id", events(F.col("body"), with_payload=False).alias("_evts"))
    evts = F.col("_evts")
    finish_pos = F.get(F.filter(evts, lambda e: e["event"] == F.lit(FINISH_EVENT)), 0)["pos"]
    return staged.select("call_id", usage_events(evts, finish_pos).alias("usage")).dropDuplicates(["call_id"])


def llm_usage_events(calls: DataFrame) -> DataFrame:
    """Token counts, prices and latency of each model-node event before the finish."""
    rows = _usage_array(calls).select("call_id", F.inline("usage"))
    return rows.select(
        "call_id",
        F.col("pos").cast("int").alias("pos"),
        "prompt_tokens",
        "completion_tokens",
        "prompt_price_unit",
        "prompt_unit_price",
        "completion_price_unit",
        "completion_unit_price",
        "latency",
    )


def running_token_totals(calls: DataFrame) -> DataFrame:
    """Running token totals within each call in event order, with the charge on them."""
    rows = _usage_array(calls).select("call_id", F.explode(running_charges(F.col("usage"))).alias("r"))
    return rows.select(
        "call_id",
        F.col("r.pos").cast("int").alias("pos"),
        F.col("r.running_prompt_tokens").alias("running_prompt_tokens"),
        F.col("r.running_completion_tokens").alias("running_completion_tokens"),
        F.col("r.prompt_charge_usd").alias("prompt_charge_usd"),
        F.col("r.completion_charge_usd").alias("completion_charge_usd"),
    )


def answer_digest(calls: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Status, answer and parsed intent per distinct call, see :func:`answer_rows`."""
    return answer_rows(calls, keep).dropDuplicates(["call_id"])


def answer_rows(calls: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Status, answer and parsed intent per logged row, parsing only finish lines.

    Cheaper than :func:`digest_rows` when usage and event positions are not
    needed: lines that do not mention the finish event are never parsed.
    """
    staged = spread(calls).select("call_id", *keep, "http_status", first_finish(F.col("body")).alias("_fin"))
    staged = staged.select(
        "call_id", *keep, call_status(F.col("http_status"), F.col("_fin")).alias("status"), finish_answer(F.col("_fin")).alias("_answer")
    )
    staged = staged.select(
        "call_id",
        *keep,
        "status",
        F.when(F.col("status") == "finished", F.col("_answer")).alias("answer"),
        F.when(F.col("status") == "finished", jsonx.wrap(F.col("_answer"))).alias("_wrapped"),
    )
    staged = staged.withColumn("_parsed", F.when(F.col("status") == "finished", answer_intent(F.col("answer"), F.col("_wrapped"))))
    return staged.select(
        "call_id",
        *keep,
        "status",
        "answer",
        "_parsed.predict_intent",
        "_parsed.parse_status",
    )


def status_table(calls: DataFrame) -> DataFrame:
    """call_id, run_tag, model, status for every distinct call."""
    return answer_digest(calls, ("run_tag", "model")).select("call_id", "run_tag", "model", "status")


def final_answers(calls: DataFrame) -> DataFrame:
    return answer_digest(calls).filter(F.col("status") == "finished").select("call_id", "answer")


def answer_intents(calls: DataFrame) -> DataFrame:
    return answer_digest(calls).filter(F.col("status") == "finished").select("call_id", "answer", "predict_intent", "parse_status")


def predictions(calls: DataFrame) -> DataFrame:
    """One prediction row per connected call (finished or unfinished)."""
    return (
        call_digest(calls)
        .filter(F.col("status").isin(*CONNECTED))
        .select("call_id", "run_tag", "model", "sample_id", "text", "groundtruth_intent", "predict_intent", "parse_status")
    )
