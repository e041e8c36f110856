"""Idempotent upsert of readings into a cleaned table, as merge-on-read.

Each batch of arriving readings is reduced to its latest arrival per (source, series_id,
timestamp) and written under its own folder ``batch_id=<n>`` of the table. Writing a batch
replaces that folder, so replaying a batch after a failure changes nothing. Readers reduce the
whole table to the latest arrival per key again (:func:`cleaned`); because "latest arrival wins"
is a maximum, the order in which batches were written does not matter and a row arriving after
the row that supersedes it never wins.

A batch writes only its own rows, whatever hours its late corrections touch, so the write cost
follows the arrival rate rather than the table size. :func:`compact` folds the batches written so
far into one snapshot that later reads start from.

All paths live under a folder the caller passes in (by default under ``spark.checkpoint.dir``,
the shared folder of the cluster), never on a machine-local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from voltcast.operators.ingest import latest_readings
from voltcast.sources.schemas import CLEAN_READINGS_COLUMNS, READINGS_SCHEMA


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the session's ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir must name a shared folder")
    return "/".join([base.rstrip("/"), "voltcast", *parts, uuid.uuid4().hex])


def lasting_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's ``spark.checkpoint.dir`` that is the same in every run, for work
    that is resumed after a stop."""
    return "/".join([*shared_dir(spark, *parts).split("/")[:-1]])


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    """Write the latest arrival per key of a batch of tagged readings as batch ``batch_id``."""
    latest = latest_readings(batch.select(*CLEAN_READINGS_COLUMNS))
    # Sorted by instant within each file, so that lookups of a time range skip row groups.
    latest.sortWithinPartitions("timestamp").write.mode("overwrite").parquet(f"{table}/batch_id={int(batch_id)}")


def cleaned(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned readings: the latest arrival per key over every batch written so far."""
    rows = read_if_exists(spark, table)
    if rows is None:
        schema = T.StructType([*READINGS_SCHEMA.fields, T.StructField("source", T.StringType())])
        return spark.createDataFrame([], schema).select(*CLEAN_READINGS_COLUMNS)
    return latest_readings(rows.select(*CLEAN_READINGS_COLUMNS))


def compact(spark: SparkSession, table: str, snapshot: str) -> str:
    """Write the cleaned readings of ``table`` as one snapshot table and return its path.

    The snapshot can seed a new table: write it as that table's first batch.
    """
    cleaned(spark, table).write.mode("overwrite").parquet(snapshot)
    return snapshot


def applied_batches(spark: SparkSession, log: str) -> set[int]:
    """Batch numbers recorded in a log written by :func:`record_batch` (one tiny row each)."""
    done = read_if_exists(spark, log)
    if done is None:
        return set()
    return {int(r["batch"]) for r in done.select("batch").distinct().collect()}


def record_batch(spark: SparkSession, log: str, batch: int) -> None:
    spark.createDataFrame([(int(batch),)], "batch long").write.mode("overwrite").parquet(f"{log}/batch_no={int(batch)}")


def as_tagged(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn("source", F.lit(source)).select(*CLEAN_READINGS_COLUMNS)
