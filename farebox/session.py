"""Session settings and the shared work folder every job writes into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock semantics and adaptive execution
# (runtime partition coalescing and skew-join splitting).
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rebalanced writes: split a hot partition value across tasks, merge small ones.
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Session windows merge sessions inside each input partition before the shuffle,
    # so a busy key sends one row per local session instead of every event.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A JSON object that repeats a key keeps the last value instead of failing the job.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "farebox", master: str | None = None,
                  shuffle_partitions: int | None = None, input_bytes: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    Give ``shuffle_partitions`` directly, or ``input_bytes`` to size them from the
    input (see ``shuffle_partitions_for``).
    """
    if shuffle_partitions is None and input_bytes:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 128 << 20,
                           minimum: int = 200) -> int:
    """Shuffle partitions for jobs over ``input_bytes`` of input.

    About one partition per ``partition_bytes`` of input keeps each reducer's share
    within executor memory; adaptive execution merges partitions that turn out small,
    so erring high costs little. 100 TB at 128 MB gives about 780,000; larger partitions give
    fewer.
    """
    return max(minimum, -(-input_bytes // partition_bytes))


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their tables, staging data and stream checkpoints below it, so they
    survive the loss of any executor. A session without the setting is refused
    rather than falling back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the work root for one run of one job."""
    return f"{work_root(spark)}/farebox/{label}/{uuid.uuid4().hex}"
