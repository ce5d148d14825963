"""Stored intermediate tables: load a result that was already built from the
same inputs, or build it, write it and read it back.

Results live under the session's shared folder (see
``bracketeer.session.shared_dir``), keyed by a fingerprint of the input
files and of the library's code, so a changed input or a changed job never
reuses an old result. Every build writes
into a fresh attempt folder and a result counts only when Spark's commit
marker (``_SUCCESS``) is there; a build interrupted by lost executors is
simply ignored and rebuilt, and nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from pathlib import Path
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bracketeer.session import shared_dir

# Bumped whenever the layout or meaning of a stored table changes.
STORE_VERSION = "1"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _code_fingerprint() -> str:
    """Hash of this library's source files: a stored result is reused only
    by the code that built it."""
    h = hashlib.sha256()
    for path in sorted(Path(__file__).resolve().parents[1].rglob("*.py")):
        h.update(path.read_bytes())
    return h.hexdigest()


def input_fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """Hash of path, size and modification time of every input file, at any
    depth, and of the code that builds from them."""
    h = hashlib.sha256((STORE_VERSION + "|" + _code_fingerprint() + "|" + salt).encode())
    for path in sorted(paths):
        p, fs = _fs(spark, path)
        files, found = fs.listFiles(p, True), []
        while files.hasNext():
            st = files.next()
            found.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
        h.update("\n".join([path, *sorted(found)]).encode())
    return h.hexdigest()[:20]


def _complete_attempt(spark: SparkSession, root: str) -> str | None:
    """The first finished attempt below ``root``."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return None
    for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        attempt = st.getPath().toString()
        marker, _ = _fs(spark, f"{attempt}/_SUCCESS")
        if fs.exists(marker):
            return attempt
    return None


def materialize_if_absent(spark: SparkSession, name: str, fingerprint: str, build: Callable[[], DataFrame],
                          partition_by: list[str] | None = None) -> DataFrame:
    """Read the stored table ``name`` for ``fingerprint``, building and
    writing it first when no complete copy exists. The read-back also cuts
    the lineage of the built plan."""
    root = f"{shared_dir(spark)}/tables/{name}/{fingerprint}"
    found = _complete_attempt(spark, root)
    if found is None:
        found = f"{root}/attempt-{uuid.uuid4().hex}"
        writer = build().write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(found)
    return spark.read.parquet(found)
