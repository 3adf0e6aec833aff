"""Send dataset records to the configured classifiers as they arrive.

The stored responses are the memory of the run: a request whose response is
stored is never sent again, whether its record arrives twice or a stopped
batch is repeated. Each batch has its own folder of responses, from which its
predictions are written whole, so a repeated batch leaves no gap or copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intentarena.functions.text import NONE_LABEL
from intentarena.operators import dataset, planning, responses
from intentarena.operators.inference import Backend
from intentarena.plans import runs

REQUEST = ("sample_id", "model")
PREDICTION_SCHEMA = "sample_id long, model string, text string, groundtruth_intent string, status string, predict_intent string"


def verification_stream(samples: DataFrame, roster: DataFrame, backend: Backend, checkpoint: str, out: str, available_now: bool = True) -> StreamingQuery:
    """Classify each new clean record of a stream with every configured model.

    Raw responses go to ``out/responses``, predictions to ``out/predictions``
    (see :func:`read_predictions`). A failed call keeps its row.
    """

    def send(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        plan = planning.classification_plan(dataset.clean_dataset(batch), roster)
        if runs.exists(spark, f"{out}/responses"):
            answered = spark.read.schema("sample_id long, model string").parquet(f"{out}/responses")
            plan = plan.join(answered, list(REQUEST), "left_anti")
        rid = F.sha2(F.concat_ws("|", F.lit("verify"), *REQUEST), 256)
        requests = plan.select("*", planning.payload_column().alias("payload"), rid.alias("request_id"), F.abs(F.xxhash64(rid)).alias("call_id"))
        requests = runs.materialize(requests, f"{out}/requests/batch={batch_id}")
        stored = runs.store_responses(requests, backend, f"{out}/responses/batch={batch_id}")
        rows = responses.answer_rows(stored, (*REQUEST, "text", "groundtruth_intent"))
        intent = F.when(F.col("status") == "unfinished", F.lit(NONE_LABEL)).otherwise(F.col("predict_intent")).alias("predict_intent")
        rows.select(*REQUEST, "text", "groundtruth_intent", "status", intent).write.mode("overwrite").parquet(
            f"{out}/predictions/batch={batch_id}"
        )

    writer = samples.writeStream.option("checkpointLocation", checkpoint).foreachBatch(send)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_predictions(spark: SparkSession, out: str) -> DataFrame:
    """One row per request sent so far: its status and, if the service answered, the predicted intent."""
    return spark.read.schema(PREDICTION_SCHEMA).parquet(f"{out}/predictions").drop("batch")
