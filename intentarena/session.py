"""Session settings the library relies on.

``configure`` only sets what changes results:

* ``spark.sql.variant.allowDuplicateKeys``: JSON objects with a repeated key
  keep the last value, as Python's ``json`` module does, instead of failing.
* ``spark.checkpoint.dir``: read from the session; set to a fresh local
  folder only when the session leaves it unset (local runs and tests).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def get_session(master: str = "local[*]", app: str = "intentarena", **conf: str) -> SparkSession:
    """Build a session with settings suited to these jobs.

    AQE is on so shuffle partition counts and join strategies adapt to the
    data at run time; skew-join splitting is on for hot keys.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.speculation", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``; when it is unset (a local
    session), sets it to a new folder so later calls agree. A cluster's
    machines don't share such a folder, so there the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="intentarena-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint root for a job's intermediate output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/intentarena/{name}"
