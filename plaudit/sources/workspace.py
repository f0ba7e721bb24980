"""Folders for what a job keeps between its steps."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def work_folder(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``). A local session without one gets a temporary folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="plaudit-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back. This cuts its lineage, so a
    lost executor costs no recomputation, and lets joins on it split hot keys at run time."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def land_numbered(df: DataFrame, column: str) -> DataFrame:
    """Write ``df`` like ``land`` and number its rows from 0 in their present order."""
    written = land(df.withColumn("_mark", F.monotonically_increasing_id()), "numbered")
    task, place = F.shiftright("_mark", 33), F.col("_mark").bitwiseAND((1 << 33) - 1)
    before = F.sum("count").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each task that wrote, so it can be sent to every executor.
    starts = written.groupBy(task.alias("_task")).count().select("_task", F.coalesce(before, F.lit(0)).alias("_start"))
    return written.withColumn("_task", task).join(F.broadcast(starts), "_task").select(*df.columns, (F.col("_start") + place).alias(column))


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, empty if nothing was written there yet. Any other failure to read
    it is raised, as taking it for an empty table would repeat or leak what it holds back."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Spark drops joins with a table that it knows to be empty.
        return spark.createDataFrame([], schema).limit(0)
