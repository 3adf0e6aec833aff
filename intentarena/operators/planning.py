"""Request planning: generation and classification plans, prompts, payloads, routing.

Plans multiply data rows by small configuration tables (labels, models,
rules). Those tables are collected after a size check and applied as array
literals with ``explode`` or array functions, so no join or cross join is
needed and the data rows never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentarena.functions.plan import collect_small, small
from intentarena.functions.text import code_points
from intentarena.sources.stored import NUMBER_PATTERN

GENERATION_STAGE = "gen_dataset"
VERIFY_STAGE = "verify_dataset"
CALLER = "verifier_bot"

# Input limits the workflow declares for a classification request.
MAX_STAGE = 48
MAX_MODEL = 48
MAX_TEXT = 200


def _lit_array(rows: list, fields: list[str]) -> Column:
    return F.array(*[F.struct(*[F.lit(r[f]).alias(f) for f in fields]) for r in rows])


def generation_plan(catalog: DataFrame, count: int = 5, batches: int = 1) -> DataFrame:
    """One generation request per (batch, catalog code), ``None`` included.

    ``request_id`` is a hash of (batch, code, count): stable across runs and
    distinct between rows, so a rerun can be matched to earlier responses.
    """
    planned = catalog.select(
        F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"),
        "code",
        F.col("label").alias("intent_type"),
    )
    rid = F.sha2(F.concat_ws("|", F.lit("generate"), F.col("batch"), F.col("code"), F.lit(count)), 256)
    return planned.select(
        F.col("batch").cast("int").alias("batch"),
        "code",
        "intent_type",
        F.lit(count).cast("int").alias("generate_count"),
        F.lit(GENERATION_STAGE).alias("stage"),
        rid.alias("request_id"),
    )


def configured_models(roster: DataFrame) -> DataFrame:
    return roster.filter(F.col("model_pos").isNotNull()).select("model", "model_pos")


def classification_plan(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """One request per clean record and configured classifier model, with its truth."""
    models = collect_small(configured_models(roster).orderBy("model_pos"))
    return clean.select(
        "sample_id",
        F.explode(_lit_array(models, ["model", "model_pos"])).alias("m"),
        "text",
        F.col("intent_type").alias("groundtruth_intent"),
    ).select(
        "sample_id",
        F.col("m.model").alias("model"),
        F.col("m.model_pos").cast("int").alias("model_pos"),
        "text",
        "groundtruth_intent",
        F.lit(VERIFY_STAGE).alias("stage"),
    )


def classification_prompt_parts(catalog: DataFrame) -> tuple[str, str]:
    """Text before and after the request text in the classification prompt."""
    labels = collect_small(catalog.orderBy("code"))
    options = "\n".join(f"- {r['label']}: {r['description']}" for r in labels if r["label"] != "None")
    head = (
        "You classify requests from network-operations engineers into one intent.\n"
        "Intents:\n"
        f"{options}\n"
        "- None: the request matches none of the intents above.\n\n"
        "Request:\n<<<\n"
    )
    tail = (
        "\n>>>\n\n"
        'Reply with one JSON object with exactly two keys: "intent", the intent label copied exactly '
        'from the list (or "None"), and "reason", one short sentence.'
    )
    return head, tail


def classification_prompts(plan: DataFrame, catalog: DataFrame) -> DataFrame:
    """The same prompt wording for every model; the text is inserted once, literally."""
    head, tail = classification_prompt_parts(catalog)
    return plan.select("sample_id", "model", F.concat(F.lit(head), F.col("text"), F.lit(tail)).alias("prompt"))


def generation_prompts(plan: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sentence-generation prompt per planned request, rendered from the catalog.

    Values are concatenated, never substituted into a template, so braces in
    labels or examples are kept literally.
    """
    return plan.select("batch", "code", generation_prompt_column(catalog).alias("prompt"))


def generation_prompt_column(catalog: DataFrame) -> Column:
    """The generation prompt as a column over a plan row (``generate_count``, ``intent_type``)."""
    labels = collect_small(catalog.orderBy("code"))
    lines = []
    for r in labels:
        examples = "\n".join(f"    example: {e}" for e in (r["examples"] or []))
        lines.append(f"- {r['prompt_label']}: {r['description']}\n{examples}")
    catalog_text = "\n".join(lines)
    head = (
        "Write realistic requests that network-operations engineers send to an assistant.\n"
        "Known intents, with a definition and examples:\n"
        f"{catalog_text}\n\n"
        "Write "
    )
    return F.concat(
        F.lit(head),
        F.col("generate_count").cast("string"),
        F.lit(" different requests whose intent is: "),
        F.col("intent_type"),
        F.lit(
            '\nAnswer with only a JSON array of objects, each with the keys "intent" (the target intent) '
            'and "text" (one request).'
        ),
    )


def payload_column() -> Column:
    """JSON body of a classification request built from the plan row's columns."""
    body = F.struct(
        F.col("text").alias("query"),
        F.struct(F.col("stage").alias("stage"), F.col("model").alias("model"), F.col("text").alias("text")).alias("inputs"),
        F.lit("streaming").alias("response_mode"),
        F.lit(CALLER).alias("user"),
        F.lit(False).alias("auto_generate_name"),
    )
    return F.to_json(body)


def generation_payload_column() -> Column:
    """JSON body of a generation request, built from the row's columns; a missing value is a JSON null."""
    body = F.struct(
        F.col("query"),
        F.struct("conversation_uid", "stage", F.col("generate_count").cast("string").alias("generate_count"), "intent_type").alias("inputs"),
        F.lit("streaming").alias("response_mode"),
        F.lit("trigger_bot").alias("user"),
        F.array().cast("array<string>").alias("files"),
        F.lit(True).alias("auto_generate_name"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def request_payloads(plan: DataFrame) -> DataFrame:
    """JSON body of each classification request, as posted to the workflow host."""
    return plan.select("sample_id", "model", payload_column().alias("payload"))


def route(model: Column, rules: list) -> Column:
    """``struct(routed_model, rule_priority)`` of the first matching rule, or nulls.

    A rule matches when ``op`` is ``is`` and the name equals ``value``, or
    ``op`` is ``contains`` and ``value`` occurs in the name (case sensitive).
    """
    ordered = sorted(rules, key=lambda r: r["priority"])
    arr = _lit_array(ordered, ["priority", "op", "value", "target"])
    hits = F.filter(
        arr,
        lambda r: ((r["op"] == "is") & (model == r["value"])) | ((r["op"] == "contains") & model.contains(r["value"])),
    )
    first = F.get(hits, 0)
    return F.struct(first["target"].alias("routed_model"), first["priority"].cast("int").alias("rule_priority"))


def model_routing(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct requested model name with the model that serves it."""
    rule_rows = collect_small(rules)
    names = calls.select("model").distinct()
    return names.select("model", route(F.col("model"), rule_rows).alias("r")).select("model", "r.routed_model", "r.rule_priority")


def routing_audit(calls: DataFrame, rules: DataFrame) -> DataFrame:
    rule_rows = collect_small(rules)
    per_name = calls.select("call_id", "model").dropDuplicates(["call_id"]).groupBy("model").agg(
        F.count(F.lit(1)).alias("calls")
    )
    routed = per_name.select("model", "calls", route(F.col("model"), rule_rows)["routed_model"].alias("routed_model"))
    return routed.select(
        "model",
        "routed_model",
        "calls",
        (F.col("routed_model").isNotNull() & (F.col("routed_model") != F.col("model"))).alias("rerouted"),
        F.col("routed_model").isNull().alias("unrouted"),
    )


def unrouted_requests(digest: DataFrame, rules: DataFrame) -> DataFrame:
    """Requested model names that no rule serves: calls, distinct samples, first and last send time.

    Routing is evaluated once per distinct name after a partial aggregation,
    so a hot name costs no more than a rare one.
    """
    rule_rows = collect_small(rules)
    per_name = digest.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("sample_id").alias("samples"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    routed = per_name.withColumn("_routed", route(F.col("model"), rule_rows)["routed_model"])
    return routed.filter(F.col("_routed").isNull()).drop("_routed")


def request_violations(stage: Column, model: Column, text: Column) -> Column:
    """Declared-limit violations in a fixed order; lengths in code points. Never truncates."""
    checks = [
        (stage.isNull() | (F.length(stage) == 0), "stage_missing"),
        (code_points(stage) > MAX_STAGE, "stage_too_long"),
        (code_points(model) > MAX_MODEL, "model_too_long"),
        (code_points(text) > MAX_TEXT, "text_too_long"),
    ]
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks]),
        lambda x: x.isNotNull(),
    )


def request_validation(calls: DataFrame) -> DataFrame:
    v = request_violations(F.col("stage"), F.col("model"), F.col("text"))
    return (
        calls.select("call_id", v.alias("violations"))
        .dropDuplicates(["call_id"])
        .withColumn("valid", F.size("violations") == 0)
    )


def task_of(stage: Column) -> Column:
    """``generate`` when the stage is exactly ``gen_dataset``, else ``classify``."""
    return F.when(F.coalesce(stage == F.lit(GENERATION_STAGE), F.lit(False)), F.lit("generate")).otherwise(F.lit("classify"))


def stage_routing(gen_calls: DataFrame, verify_calls: DataFrame) -> DataFrame:
    gen = gen_calls.select(F.lit("gen").alias("source"), "call_id", task_of(F.col("stage")).alias("task"))
    ver = verify_calls.select(F.lit("verify").alias("source"), "call_id", task_of(F.col("stage")).alias("task"))
    return gen.unionByName(ver).dropDuplicates(["source", "call_id"])


SAMPLING_PARAMETERS = ("temperature", "top_p", "frequency_penalty", "presence_penalty")


def effective_call_settings(calls: DataFrame, rules: DataFrame, roster: DataFrame) -> DataFrame:
    """The model, provider and sampling parameters that really serve each logged call.

    Classification follows the routing rules; generation always uses the
    roster's writer model, whatever was requested. ``tag_matches`` tells
    whether the run tag, read as a number, is the temperature in force.
    """
    writer = roster.filter(F.col("role") == "writer").agg(F.min("model").alias("model")).first()["model"]
    routed = route(F.col("model"), collect_small(rules))["routed_model"]
    settings = roster.select(
        F.col("model").alias("served_model"), "provider", *[F.try_element_at("params", F.lit(p)).alias(p) for p in SAMPLING_PARAMETERS]
    )
    tag = F.when(F.col("run_tag").rlike(NUMBER_PATTERN), F.col("run_tag").try_cast("double"))
    return (
        calls.select("call_id", "run_tag", "model", task_of(F.col("stage")).alias("task"))
        .dropDuplicates(["call_id"])
        .withColumn("served_model", F.when(F.col("task") == "generate", F.lit(writer)).otherwise(routed))
        .join(small(settings), "served_model", "left")
        .select("call_id", "run_tag", "task", "served_model", "provider", *SAMPLING_PARAMETERS, (tag == F.col("temperature")).alias("tag_matches"))
    )


def configured_model_filter(calls: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct (run tag, model) pairs of the log whose model is configured, with its order."""
    pairs = calls.select("run_tag", "model").distinct()
    return pairs.join(small(configured_models(roster)), "model").select("run_tag", "model", "model_pos")


# Reference SQL (DuckDB) for tests.
MODEL_ROUTING_SQL = """
WITH names AS (SELECT DISTINCT model FROM verify_calls),
hits AS (
  SELECT n.model, r.target, r.priority FROM names n JOIN route_rules r
  ON (r.op = 'is' AND n.model = r.value) OR (r.op = 'contains' AND contains(n.model, r.value)))
SELECT n.model, arg_min(h.target, h.priority) AS routed_model, CAST(min(h.priority) AS INTEGER) AS rule_priority
FROM names n LEFT JOIN hits h USING (model) GROUP BY n.model
"""

ROUTING_AUDIT_SQL = f"""
WITH routing AS ({MODEL_ROUTING_SQL}),
calls AS (SELECT model, count(DISTINCT call_id) AS calls FROM verify_calls GROUP BY model)
SELECT c.model, r.routed_model, c.calls,
       coalesce(r.routed_model IS NOT NULL AND r.routed_model <> c.model, false) AS rerouted,
       r.routed_model IS NULL AS unrouted
FROM calls c JOIN routing r USING (model)
"""

STAGE_ROUTING_SQL = """
SELECT DISTINCT 'gen' AS source, call_id, CASE WHEN stage = 'gen_dataset' THEN 'generate' ELSE 'classify' END AS task FROM gen_calls
UNION ALL
SELECT DISTINCT 'verify', call_id, CASE WHEN stage = 'gen_dataset' THEN 'generate' ELSE 'classify' END FROM verify_calls
"""

CONFIGURED_MODEL_FILTER_SQL = """
SELECT DISTINCT v.run_tag, v.model, r.model_pos FROM verify_calls v
JOIN model_roster r ON v.model = r.model AND r.model_pos IS NOT NULL
"""

REQUEST_VALIDATION_SQL = """
SELECT call_id,
       list_filter([CASE WHEN stage IS NULL OR length(stage) = 0 THEN 'stage_missing' END,
                    CASE WHEN length(stage) > 48 THEN 'stage_too_long' END,
                    CASE WHEN length(model) > 48 THEN 'model_too_long' END,
                    CASE WHEN length(text) > 200 THEN 'text_too_long' END], lambda x: x IS NOT NULL) AS violations,
       len(violations) = 0 AS valid
FROM (SELECT DISTINCT call_id, stage, model, text FROM verify_calls)
"""

GENERATION_PLAN_SQL = """
SELECT CAST(0 AS INTEGER) AS batch, code, label AS intent_type, CAST(5 AS INTEGER) AS generate_count,
       'gen_dataset' AS stage, sha256(concat_ws('|', 'generate', 0, code, 5)) AS request_id
FROM intent_catalog
"""
