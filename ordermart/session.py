"""Session helpers: a local session for tests and scripts, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# How tables are stored, unless the session says otherwise.  Shuffle files go as soon as a table is written, not when
# the JVM happens to collect garbage.  Rows compress so well that a task takes some 50 times the memory of what it reads.
STORING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ordermart") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or set with
    ``setCheckpointDir``).  Only when the session names none, as in local runs and
    tests, a fresh local folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="ordermart-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root}/runs/{job}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str, mode: str = "error", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` in small tasks and leave no shuffle files behind (see ``STORING``)."""
    conf = df.sparkSession.conf
    own = {name: value for name, value in STORING.items() if conf.get(name, None) is None}
    for name, value in own.items():
        conf.set(name, value)
    try:
        df.write.mode(mode).parquet(path, partitionBy=partition_by)
    finally:
        for name in own:
            conf.unset(name)
