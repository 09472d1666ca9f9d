"""Session helpers: UTC time, a shared work folder, sensible defaults."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(app_name: str = "gateflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way gateflow expects.

    UTC session time zone, adaptive execution with skew handling, and the web
    UI off.  On a cluster pass ``master=None`` and let spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    if not shuffle_partitions:
        size_shuffles(spark)
    return spark


def size_shuffles(spark: SparkSession, per_core: int = 4, target: str = "256m") -> None:
    """Start shuffles wide and let adaptive execution merge them to `target` bytes.

    Adaptive execution can merge small shuffle partitions but only splits
    skewed ones, so a fixed 200 partitions would leave each one far too big
    on a large cluster.  Starting at `per_core` partitions per core keeps
    every partition small enough to avoid spills; merging restores sensible
    sizes for small inputs.
    """
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                   str(max(200, per_core * cores)))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", target)


def ensure_utc(spark: SparkSession) -> None:
    """Calendar fields (day, hour, weekday) are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the cluster's ``spark.checkpoint.dir``.  Only a local session that
    has none gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="gateflow-work-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the work folder for one run of a job."""
    import uuid
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
