"""Spark session settings the jobs are written for."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics (kept on, all incoming data goes
# through try_ functions), UTC as the business zone, and adaptive execution so
# that skewed join keys are split and small shuffle stages become broadcasts at
# run time, with sizes measured rather than guessed.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "kontor",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that `spark.checkpoint.dir` names for what a job writes
    between its steps. A session on one machine that names none gets a new temporary
    one; on a cluster, where each machine would write to its own disk, that is an error."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        value = tempfile.mkdtemp(prefix="kontor-shared-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder for a run's output in the shared folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise df in the shared checkpoint folder so that a lost executor
    replays from the checkpoint instead of the whole lineage."""
    checkpoint_dir(spark or df.sparkSession)
    return df.checkpoint(eager=True)


# Frames persisted by the latest run of each job, by Spark application and job name.
_RUN_FRAMES: dict[tuple[str, str], list] = {}


def start_run(spark: SparkSession, job: str) -> None:
    """Release the frames that the previous run of `job` persisted, so cached
    data does not pile up over many runs in one long-lived session (or one
    stream's micro-batches). A released frame still referenced elsewhere stays
    valid: Spark recomputes it when it is next used. Frames of a stopped
    application are gone with it and only forgotten."""
    application = spark.sparkContext.applicationId
    for df in _RUN_FRAMES.pop((application, job), []):
        df.unpersist()
    for stopped in [key for key in _RUN_FRAMES if key[0] != application]:
        del _RUN_FRAMES[stopped]


def keep_for_run(job: str, df):
    """Persist df as a frame of the current run of `job`; the next run of
    the job releases it."""
    kept = df.persist()
    _RUN_FRAMES.setdefault((df.sparkSession.sparkContext.applicationId, job), []).append(kept)
    return kept
