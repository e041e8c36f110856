"""Structured Streaming jobs that keep the cleaned readings and the weekday-hour profile current.

Readings arrive as append-only files. Each micro-batch is merged into the cleaned table with
:func:`voltcast.streaming.upsert.append_batch` inside ``foreachBatch``. Progress lives in the
query's checkpoint: after a stop, a restart resumes at the first unprocessed file, and a batch
that was merged but not yet committed is replayed, which the idempotent merge absorbs. No
watermark drops late rows: a correction may arrive months after its hour and still wins if it is
the latest arrival.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.sources.schemas import HISTORY, READINGS_SCHEMA, TRAIN
from voltcast.streaming.profile_state import apply_profile_batch
from voltcast.streaming.upsert import append_batch, cleaned, shared_dir


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""

    checkpoint: str
    table: str
    profile: str
    state: str

    @classmethod
    def under(cls, base: str) -> "StreamPaths":
        return cls(
            checkpoint=f"{base}/checkpoint",
            table=f"{base}/readings",
            profile=f"{base}/profile",
            state=f"{base}/profile_state",
        )


@dataclass(frozen=True)
class FileFeed:
    """Arriving files: a folder and the glob their names match (``*`` for every file)."""

    folder: str
    glob: str = "*.parquet"

    @classmethod
    def table(cls, folder: str, name: str) -> "FileFeed":
        """The files of one input table in a folder of ``<name>.parquet`` tables."""
        return cls(folder, f"{name}.parquet")


def reading_stream(spark: SparkSession, feed: FileFeed, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``feed`` as readings tagged with ``source``."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = spark._jvm.org.apache.hadoop.fs.Path(f"{feed.folder}/{feed.glob}")
    if "*" not in feed.glob and table.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(table):
        rows = reader.parquet(f"{feed.folder}/{feed.glob}")  # a table of part files
    else:
        rows = reader.option("pathGlobFilter", feed.glob).parquet(feed.folder)
    return rows.withColumn("source", F.lit(source))


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, name: str | None = None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_readings_stream(
    spark: SparkSession,
    paths: StreamPaths,
    train_feed: FileFeed | None,
    history_feed: FileFeed | None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Continuously merge arriving readings of both tables into the cleaned table."""
    streams = []
    if train_feed:
        streams.append(reading_stream(spark, train_feed, TRAIN, max_files_per_trigger))
    if history_feed:
        streams.append(reading_stream(spark, history_feed, HISTORY, max_files_per_trigger))
    stream = streams[0]
    for s in streams[1:]:
        stream = stream.unionByName(s)

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, paths.table, batch_id)

    return run_stream(stream, merge, paths.checkpoint, available_now, "ingest_readings")


def profile_stream(
    spark: SparkSession,
    paths: StreamPaths,
    history_feed: FileFeed,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep the weekday-hour profile of the cold-start history current as readings arrive.

    Each batch is merged into the cleaned history (a correction replaces the value it
    supersedes) and into running profile sums by
    :func:`voltcast.streaming.profile_state.apply_profile_batch`, which touches only the reading
    keys of the batch; the profile table is rewritten from the new sums. Weekday and hour come
    from the reading instant alone, so the profile needs no meta. A replayed batch changes
    nothing.
    """
    stream = reading_stream(spark, history_feed, HISTORY, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_profile_batch(batch.sparkSession, batch, batch_id, paths.table, paths.state, paths.profile)

    return run_stream(stream, merge, paths.checkpoint, available_now, "profile_weekday_hour")


# ---- jobs over a folder of input tables ------------------------------------------------------


def stream_readings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both reading tables of ``folder`` into a fresh cleaned table and return it."""
    paths = StreamPaths.under(shared_dir(spark, "stream_readings_ingest"))
    ingest_readings_stream(
        spark, paths, FileFeed.table(folder, "meter_readings"), FileFeed.table(folder, "coldstart_readings")
    )
    return cleaned(spark, paths.table)


def stream_profile_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the cold-start readings of ``folder`` into a fresh weekday-hour profile and return it."""
    paths = StreamPaths.under(shared_dir(spark, "stream_profile_weekday_hour"))
    profile_stream(spark, paths, FileFeed.table(folder, "coldstart_readings"))
    return spark.read.parquet(paths.profile).select("series_id", "weekday", "hour", "mean_consum_wh")
