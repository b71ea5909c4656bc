"""Staging in the cluster's shared folder, and broadcasts that check their size first."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir, which driver and executors share.

    A local session without that setting gets a temporary folder; a cluster
    session without it is an error, as executors could not see such a folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    folder = tempfile.mkdtemp(prefix="tillroll-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python tasks that many texts at a time, unless the session sets its own number.

    Spark's default of 10,000 whole texts takes much memory outside the heap,
    in the executor and in each of its Python workers.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, rows)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df once to the shared folder and return the stored table.

    Later steps then read the result instead of computing it again, also after
    the loss of an executor. The files stay until the shared folder is cleaned.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int | Column, limit: int = 64 << 20) -> DataFrame:
    """Mark df for broadcast only if its rows, counted or measured, fit the limit; else Spark shuffles."""
    size = df.agg(F.sum(row_bytes)).first()[0] or 0 if isinstance(row_bytes, Column) else df.count() * row_bytes
    return F.broadcast(df) if size <= limit else df
