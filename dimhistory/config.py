"""Session settings and storage locations shared by every job.

Jobs that write tables (dimension loads, streams, change feeds) keep their
files under the shared folder the cluster names in ``spark.checkpoint.dir``.
That folder must be visible to every executor (HDFS, object store, NFS), so
the library never falls back to a machine-local temporary folder when it
runs on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PREFIX = "dimhistory"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "dimhistory") -> SparkSession:
    """Session with the settings the jobs assume: UTC, AQE and no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing one only in local mode.

    On a cluster the folder must be configured; in local mode (tests, a
    laptop) a fresh folder is created when none is set.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="dimhistory-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def pin(df):
    """Materialize ``df`` into the shared checkpoint folder and cut its lineage.

    Used where several branches of a plan must see exactly the same rows
    (sampled split points, numbered partitions).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def job_root(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job under the shared checkpoint folder.

    Passing the same ``run_id`` again resumes that run's state (ledgers,
    stream checkpoints, published tables); a new id starts afresh.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base}/{PREFIX}/{job}/{run_id or uuid.uuid4().hex}"


@dataclass(frozen=True)
class SkewConfig:
    """How ordered per-key scans split keys that hold many rows.

    A key whose estimated row count exceeds ``rows_per_chunk`` is cut into
    contiguous ranges of its ordering column so that no single task holds
    it whole. Estimates come from a ``sample_fraction`` sample of the key
    and ordering columns; the results never depend on the sample, only the
    balance does. Every such key is split, into as many ranges as it needs.

    A scan keeps the rows of its task in memory, and the largest key once more.
    Where the session's shuffle partitions would hold more than
    ``rows_per_task`` rows each, the rows are dealt to more tasks.
    """

    sample_fraction: float = 0.001
    rows_per_chunk: int = 500_000
    seed: int = 7
    rows_per_task: int = 500_000

    @classmethod
    def from_session(cls, spark: SparkSession) -> "SkewConfig":
        get = spark.conf.get
        return cls(
            sample_fraction=float(get("dimhistory.skew.sampleFraction", str(cls.sample_fraction))),
            rows_per_chunk=int(get("dimhistory.skew.rowsPerChunk", str(cls.rows_per_chunk))),
            seed=int(get("dimhistory.skew.seed", str(cls.seed))),
            rows_per_task=int(get("dimhistory.skew.rowsPerTask", str(cls.rows_per_task))),
        )
