"""Where jobs keep intermediate state: the cluster's shared checkpoint folder.

Jobs that cut lineage, append tables or keep streaming progress use the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage that
outlives any executor. Only a session on one machine may leave it unset.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The configured checkpoint folder, or ``None`` when the session names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder; an error naming the setting when it is missing.

    A session running on one machine (``local`` master) that names no folder
    gets a fresh temporary one, since there every folder is seen by all tasks.
    """
    root = checkpoint_dir(spark)
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickframe-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("this job keeps state between steps; set spark.checkpoint.dir to a shared folder")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one run of a job."""
    root = require_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and return a DataFrame that reads it back.

    Iterative jobs call this each round so their plans stay short and a lost
    executor does not replay every earlier round; jobs that read one result
    twice call it so the work behind it is done once.
    """
    spark = df.sparkSession
    root = require_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as a table of its own in the checkpoint folder and return a DataFrame that reads it.

    Unlike a checkpoint, which runs its plan once to compute and once to write,
    this runs it once; the copy is compressed and later reads take only the
    columns they need. The tables are unique to the call and stay until the
    folder is cleaned.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_new(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if one of the output paths exists, before any work is done for them."""
    for path in paths:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        if target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
            raise FileExistsError(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<n>/attempt=<id>``, leaving earlier attempts alone.

    Once all rows are written, the attempt is entered in the table
    ``path-finished``. A batch run again after a failure writes the same rows in
    a new attempt, and :func:`read_batches` reads one finished attempt. Nothing
    is ever deleted or overwritten.
    """
    root = path.rstrip("/")
    attempt = f"a{time.time_ns():020d}{uuid.uuid4().hex[:6]}"
    df.write.mode("errorifexists").parquet(f"{root}/batch_id={batch_id}/attempt={attempt}")
    finished = df.sparkSession.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"))
    finished.coalesce(1).write.mode("append").parquet(f"{root}-finished")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by :func:`write_batch`, one finished attempt (the first) per batch, with ``batch_id``."""
    first = spark.read.parquet(f"{path.rstrip('/')}-finished").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    table = spark.read.parquet(path).withColumn("attempt", F.col("attempt").cast("string"))
    return table.join(first, ["batch_id", "attempt"], "left_semi").drop("attempt")
