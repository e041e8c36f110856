"""Streamed forecast tracking equals a batch computation, wherever the stream is stopped."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duckdb_result
from voltcast.operators.forecast import hourly_forecast_sql
from voltcast.operators.ingest import tag_readings
from voltcast.plans.context import Workspace
from voltcast.plans.refresh import arrival_batches
from voltcast.plans.reports_sql import ALL_CLEAN_SQL, COMMON_CTES_SQL
from voltcast.streaming.readings import FileFeed, StreamPaths
from voltcast.streaming.tracking import FORECAST_TRACKING_SQL, apply_tracking_batch, hourly_forecasts, stream_forecast_tracking, track_forecasts

EXPECTED_SQL = COMMON_CTES_SQL + FORECAST_TRACKING_SQL.format(outcome=ALL_CLEAN_SQL, hourly=hourly_forecast_sql("floor"))


@pytest.mark.parametrize("folder", ("odd", "sf0.001"))
def test_stream_equals_batch(spark, root, folder):
    path = f"{root}/{folder}"
    assert_same(stream_forecast_tracking(spark, path), duckdb_result(path, EXPECTED_SQL))


def test_restart_between_and_within_batches(spark, root, scratch):
    folder = f"{root}/odd"
    ws = Workspace(spark, folder)
    pieces = arrival_batches(ws.horizon_readings, 3)
    base, feed = f"{scratch}/state", f"{scratch}/feed"
    for piece in pieces[:2]:
        piece.coalesce(1).write.mode("append").parquet(feed)
    track_forecasts(spark, base, ws.hourly("floor"), FileFeed(feed), max_files_per_trigger=1)
    pieces[2].coalesce(1).write.mode("append").parquet(feed)
    # Stopped after its table was written but before the batch was committed, a batch comes again.
    forecasts = hourly_forecasts(ws.hourly("floor"))
    for _ in range(2):
        apply_tracking_batch(spark, tag_readings(None, None, pieces[2]), 2, StreamPaths.under(base), forecasts)
    table = track_forecasts(spark, base, ws.hourly("scaled"), FileFeed(feed), max_files_per_trigger=1)
    assert_same(spark.read.parquet(table), duckdb_result(folder, EXPECTED_SQL))
