"""Spark session settings used by the command line, the tests and the timing
script, and the shared folder where jobs keep stored tables."""

from __future__ import annotations

import getpass
import os
import tempfile

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution
# re-plans joins (broadcast when a side turns out small, split skewed
# partitions) and coalesces small shuffle partitions; timestamps are UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "bracketeer",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for stored tables and checkpoints, shared by all executors.

    Taken from the session: the configured ``spark.checkpoint.dir`` (Spark
    puts each context's own checkpoints in a subfolder of it, while stored
    results, keyed by their inputs and this library's code, sit beside them
    and are reused by later sessions), else the context's checkpoint
    folder. Only a local-mode session without either gets a folder of its
    own, the same for every local session of the user; a cluster session
    must name one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = os.path.join(tempfile.gettempdir(), f"bracketeer-{getpass.getuser()}")
    os.makedirs(path, exist_ok=True)
    sc.setCheckpointDir(path)
    return path


def table_path(base_dir: str, name: str) -> str:
    """Location of one captured table under a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def checkpointed(df):
    """Materialise a DataFrame in the shared checkpoint folder and cut its
    lineage (reliable storage: it survives the loss of executors)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
