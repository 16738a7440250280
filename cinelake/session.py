"""Session settings and the shared work folder.

Jobs that write tables, checkpoints or streaming state do so under a folder
that every executor can reach. On a cluster that folder is the one named by
``spark.checkpoint.dir``; this module only reads it. Callers that run without
one (local tests, notebooks) set it themselves before calling a job.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins and
# shuffle sizes at runtime and splits skewed join partitions (one movie holds
# about a tenth of all events, one user about 1.5%).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced towards this size at runtime; scan splits stay near it too.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (per-second groups, sessions, latest ratings) can outgrow memory; keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024, floor: int = 200) -> int:
    """Initial shuffle partition count for an input of ``input_bytes``.

    Sized so an uncoalesced partition holds about ``target_bytes`` of input;
    adaptive execution then merges the small ones. For 100 TB of history this
    gives about 400,000, which keeps each reducer's share well inside executor
    memory even before skew splitting.
    """
    return max(floor, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "cinelake", **conf: str) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables, checkpoints and stream state.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    In local mode, where driver and executors share one machine, an unset
    folder is replaced by a new temporary one. Anywhere else an unset folder
    is an error: a machine-local fallback would silently break on a
    multi-node cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinelake-local-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder (eagerly), with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/cinelake-{label}-{uuid.uuid4().hex[:12]}"
