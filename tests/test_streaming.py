"""Streaming ingest, the streamed profile and the forecast refresh equal their batch jobs,
including after a stop and restart in the middle of the input."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same
from voltcast.plans import reports
from voltcast.plans.refresh import ForecastStore, apply_batch, arrival_batches, forecast_refresh_upsert
from voltcast.operators.ingest import clean_requests, parse_meta
from voltcast.sources.tables import RawTables
from voltcast.streaming.readings import (
    FileFeed,
    StreamPaths,
    ingest_readings_stream,
    profile_stream,
    stream_profile_weekday_hour,
    stream_readings_ingest,
)
from voltcast.streaming.upsert import cleaned


def _same(a, b):
    """Same rows in any order; doubles may differ in the last bits, since distributed sums
    add in partition order."""
    assert_same(a, b.select(*a.columns).toPandas())


def _split_by_arrival(df, out, parts):
    """Write ``df`` as ``parts`` files in received_at order: file i holds the i-th time slice."""
    for i, piece in enumerate(arrival_batches(df, parts)):
        piece.coalesce(1).write.mode("overwrite").parquet(f"{out}/part{i}")
    return [f"{out}/part{i}" for i in range(parts)]


def test_stream_ingest_equals_batch(spark, root):
    folder = f"{root}/odd"
    _same(stream_readings_ingest(spark, folder), reports.readings_ingest(spark, folder))


def test_stream_profile_equals_batch(spark, root):
    folder = f"{root}/sf0.001"
    _same(stream_profile_weekday_hour(spark, folder), reports.profile_weekday_hour(spark, folder))


def test_stream_ingest_survives_restart(spark, root, scratch):
    raw = RawTables.load(spark, f"{root}/odd")
    pieces = _split_by_arrival(raw.coldstart_readings, f"{scratch}/split", 3)
    feed_dir = f"{scratch}/feed"
    paths = StreamPaths.under(f"{scratch}/state")
    # First run sees only the first two slices, then stops.
    for p in pieces[:2]:
        spark.read.parquet(p).write.mode("append").parquet(feed_dir)
    ingest_readings_stream(spark, paths, None, FileFeed(feed_dir, "*.parquet"), max_files_per_trigger=1)
    # The last slice arrives; the restarted query resumes from its checkpoint.
    spark.read.parquet(pieces[2]).write.mode("append").parquet(feed_dir)
    reader = FileFeed(feed_dir, "*.parquet")
    ingest_readings_stream(spark, paths, None, reader, max_files_per_trigger=1)
    expected = reports.readings_ingest(spark, f"{root}/odd").filter(F.col("source") == "history")
    _same(cleaned(spark, paths.table), expected)


def test_stream_profile_survives_restart(spark, root, scratch):
    folder = f"{root}/sf0.001"
    raw = RawTables.load(spark, folder)
    pieces = _split_by_arrival(raw.coldstart_readings, f"{scratch}/split", 2)
    feed_dir = f"{scratch}/feed"
    paths = StreamPaths.under(f"{scratch}/state")
    spark.read.parquet(pieces[0]).write.mode("append").parquet(feed_dir)
    profile_stream(spark, paths, FileFeed(feed_dir, "*.parquet"))
    spark.read.parquet(pieces[1]).write.mode("append").parquet(feed_dir)
    profile_stream(spark, paths, FileFeed(feed_dir, "*.parquet"))
    got = spark.read.parquet(paths.profile).select("series_id", "weekday", "hour", "mean_consum_wh")
    _same(got, reports.profile_weekday_hour(spark, folder))


def test_forecast_refresh_equals_batch_and_skips_applied(spark, root, scratch):
    folder = f"{root}/odd"
    _same(forecast_refresh_upsert(spark, folder, batches=3), reports.floor_forecast_submission(spark, folder))
    raw = RawTables.load(spark, folder)
    store = ForecastStore(f"{scratch}/store")
    meta, requests = parse_meta(raw.series_meta), clean_requests(raw.forecast_requests)
    parts = arrival_batches(raw.coldstart_readings, 2)
    assert apply_batch(spark, store, 0, parts[0], meta, requests)
    assert not apply_batch(spark, store, 0, parts[0], meta, requests)
    assert apply_batch(spark, store, 1, parts[1], meta, requests)
    _same(store.read(spark), reports.floor_forecast_submission(spark, folder))
