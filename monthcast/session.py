"""Session settings and the shared working folder.

Jobs that persist tables, models or stream checkpoints write under the folder
the cluster names in ``spark.checkpoint.dir``: a shared file system every
executor can reach.  The library never invents a local fallback; callers
that run without a cluster setting (tests, notebooks) set one first.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs are tuned for (adaptive execution, skew splits, UTC)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that persist data")
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """A stable folder for ``job``'s output on input ``source`` under the shared root."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([shared_root(spark), "monthcast", job, tag, *parts])


#: Rows go to Python in batches of this size, so that a run of very long texts fits a worker.
BATCH_BYTES = 4 << 20


def ready(spark: SparkSession) -> None:
    """Set what Python tasks need: bounded batches, and the folder of this library where it is not installed."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    workers = spark.sparkContext.environment
    workers.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[1]))
    workers.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")  # idle workers give memory back


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's RDD checkpointing (used by iterative MLlib fits) at the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/monthcast/rdd-checkpoints")


@contextmanager
def written_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as a table in the shared folder, for steps that read it several times; deleted afterwards.

    Results must be stored before the end, as they can't be read later.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/monthcast/scratch/{uuid.uuid4().hex}"
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def result_table(df: DataFrame, job: str, source: str) -> DataFrame:
    """Write a job's result in the shared folder and return it as read back."""
    path = work_path(df.sparkSession, job, source, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
