"""Session settings and the shared work folder.

Jobs that write tables or stream checkpoints put them under the shared
folder named by the session's ``spark.checkpoint.dir``, the one every
executor can reach.  Only a session on a single machine may go without that
setting; it then gets a temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Name of a run to resume.  Jobs of the same run over the same sources share
# their folders, so a restart finds its tables and stream checkpoints.
RUN_ID_SETTING = "spark.ecolake.runId"

# Settings a job relies on; a cluster launcher passes the same values.
# Adaptive execution re-plans joins from runtime sizes (broadcasting only a
# side measured below the broadcast threshold), coalesces small shuffle
# partitions towards the advisory size and splits skewed ones.  Scans read
# 256 MB splits; state for streams lives in RocksDB, off the JVM heap.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Raw input bytes per initial shuffle partition.  Column pruning and partial
# aggregation shrink what is actually shuffled several-fold, and adaptive
# execution merges partitions that turn out small and splits skewed ones.
SHUFFLE_BYTES_PER_PARTITION = 1024 * 1024 * 1024


def shuffle_partitions(total_cores: int, input_bytes: int) -> int:
    """Initial shuffle partitions: at least two per core, about one per GB of
    input."""
    by_size = -(-input_bytes // SHUFFLE_BYTES_PER_PARTITION)
    return max(2 * total_cores, by_size)


def session(
    app: str = "ecolake",
    master: str | None = None,
    total_cores: int | None = None,
    input_bytes: int | None = None,
    **extra: str,
) -> SparkSession:
    """Build (or reuse) a session with the settings above.

    With ``total_cores`` and ``input_bytes`` (the largest input a job
    shuffles), the initial shuffle partition count is sized from them.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    if total_cores and input_bytes:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions(total_cores, input_bytes))
    for k, v in {**settings, **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``.

    On a cluster it must be set (a folder every executor can reach).  A
    local session (one machine) without it gets a fresh temporary folder,
    set as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ecolake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_id(spark: SparkSession) -> str:
    """The run named by ``spark.ecolake.runId``, else a new one for this call."""
    return spark.conf.get(RUN_ID_SETTING, None) or uuid.uuid4().hex


def job_folder(spark: SparkSession, job: str, source_root: str) -> str:
    """The folder of one job run over one set of landed tables.

    With ``spark.ecolake.runId`` set, the folder is the same on every call, so
    a rerun or a restart resumes from the tables and checkpoints already
    there; without it, each call starts a fresh run.
    """
    digest = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/ecolake/{job}/{digest}-{run_id(spark)}"
