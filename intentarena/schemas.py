"""Declared schemas of the input tables; nothing is inferred on read."""

from pyspark.sql import types as T

INTENT_CATALOG = T.StructType(
    [
        T.StructField("code", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("examples", T.ArrayType(T.StringType())),
        T.StructField("prompt_label", T.StringType()),
    ]
)

MODEL_ROSTER = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("model_pos", T.IntegerType()),
        T.StructField("provider", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

ROUTE_RULES = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("op", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("target", T.StringType()),
    ]
)

INTENT_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("intent_type", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("extra", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
    ]
)

GEN_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("run_tag", T.StringType()),
        T.StructField("conversation_uid", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("generate_count", T.StringType()),
        T.StructField("intent_type", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

VERIFY_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("run_tag", T.StringType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("groundtruth_intent", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

RESULT_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("predict_intent", T.StringType()),
        T.StructField("groundtruth_intent", T.StringType()),
        T.StructField("overflow", T.ArrayType(T.StringType())),
    ]
)

LEDGER_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "intent_catalog": INTENT_CATALOG,
    "model_roster": MODEL_ROSTER,
    "route_rules": ROUTE_RULES,
    "intent_samples": INTENT_SAMPLES,
    "gen_calls": GEN_CALLS,
    "verify_calls": VERIFY_CALLS,
    "result_rows": RESULT_ROWS,
    "ledger_lines": LEDGER_LINES,
}
