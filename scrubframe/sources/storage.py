"""Where jobs put their outputs, checkpoints and stream state.

Outputs go to a folder the caller names. When none is named, jobs use a folder
under the cluster's shared checkpoint location (``spark.checkpoint.dir``), which
every executor can reach and which survives the loss of any one machine. On a
local master with no such setting, a fresh scratch folder is made once per
session and recorded so that later jobs of the session find it again.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_SCRATCH_CONF = "scrubframe.localScratchDir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        value = spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    configured = _conf(spark, CHECKPOINT_CONF)
    if configured:
        return configured.rstrip("/")
    scratch = _conf(spark, LOCAL_SCRATCH_CONF)
    if scratch:
        return scratch
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach, or pass output folders"
        )
    scratch = tempfile.mkdtemp(prefix="scrubframe-")
    spark.conf.set(LOCAL_SCRATCH_CONF, scratch)
    spark.sparkContext.setCheckpointDir(f"{scratch}/rdd-checkpoints")
    return scratch


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: set a checkpoint folder only where none is set."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = shared_dir(spark)
    spark.sparkContext.setCheckpointDir(f"{base}/rdd-checkpoints")


def output_dir(spark: SparkSession, job: str, target: str | None = None) -> str:
    """The folder a job writes to: ``target`` if given, else one named after the job."""
    if target:
        return target.rstrip("/")
    return f"{shared_dir(spark)}/scrubframe/{job}"
