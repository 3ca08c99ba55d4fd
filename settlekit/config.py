"""Session-level helpers: the shared work folder, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Largest row count for which a derived side table is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (visible to every
    executor). When the session has none, as in a local test session, a fresh local
    folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="settlekit-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the work folder for one run's intermediate output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system Spark can reach; none if it doesn't exist."""
    files, location = _file_system(spark, path)
    return [f.getPath().getName() for f in files.listStatus(location)] if files.exists(location) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has written itself."""
    files, location = _file_system(spark, path)
    files.delete(location, True)


def cut_lineage(df: DataFrame, name: str = "stage", by: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared work folder and read it back.

    Later stages neither recompute nor re-plan its lineage, and the table survives the
    loss of the executors that computed it. A plain Parquet scan also starts the next
    plan afresh: iterative jobs that carry a checkpointed plan's inferred constraints
    from one round to the next see planning time grow with every round. Later filters on
    the columns ``by`` read only the files of the values they ask for.
    """
    # With the schema given, reading back needs no job that looks into the files.
    return df.sparkSession.read.schema(df.schema).parquet(write_stage(df, name, by))


def write_stage(df: DataFrame, name: str = "stage", by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new Parquet table in the shared work folder; return its path."""
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path, compression="zstd")
    return path


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input over the cluster before expensive per-row work.

    A large input already scans as many partitions as there are cores and is left
    alone; a small one (a single file with one row group reads as one task) is
    redistributed round-robin so that parsing uses every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger sides stay shuffled joins."""
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    log.info("side table of %d rows exceeds %d; using a shuffled join", n, max_rows)
    return df
