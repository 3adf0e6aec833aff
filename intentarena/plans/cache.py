"""Parse once, report many times: materialised digests keyed by their input's version.

Most reports start from the same per-call digest of the call log. The
digest is written once under the shared checkpoint folder, in a folder named
by the library version and a fingerprint of the input files (paths, sizes,
modification times), and every later report reads it. Changing the input or
the library changes the key, so a stale digest is never read. This is off
unless the session sets ``intentarena.cache.enabled=true``; copies last as long
as the application's checkpoint folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from intentarena import __version__
from intentarena.session import work_dir

CACHE_KEY = "intentarena.cache.enabled"


def fingerprint(spark: SparkSession, path: str) -> str:
    """A hash of every file's path, size and modification time under ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    h = hashlib.sha256()
    files = fs.listFiles(p, True)
    entries = []
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    for e in sorted(entries):
        h.update(e.encode("utf-8"))
    return h.hexdigest()[:24]


def _complete_copies(spark: SparkSession, folder: str) -> list[str]:
    """Sub-folders of ``folder`` whose write committed (they hold ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    done = []
    for st in fs.listStatus(p):
        sub = st.getPath()
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(sub, "_SUCCESS")):
            done.append(sub.toString())
    return sorted(done)


def enabled(spark: SparkSession) -> bool:
    return spark.conf.get(CACHE_KEY, "false").lower() == "true"


def cached(spark: SparkSession, name: str, source: str, build: Callable[[], DataFrame]) -> DataFrame:
    """``build()``'s result, written once per version of ``source`` and read back afterwards.

    Each build writes its own sub-folder, so jobs that miss the cache at the
    same time never overwrite each other; readers take any committed copy.
    """
    if not enabled(spark):
        return build()
    folder = work_dir(spark, f"cache/{name}/{__version__}/{fingerprint(spark, source)}")
    copies = _complete_copies(spark, folder)
    if copies:
        return spark.read.parquet(copies[0])
    path = f"{folder}/{uuid.uuid4().hex}"
    build().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
