"""Jobs whose input files change, arrive in parts, or contradict each other."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from voltcast.operators.diagnostics import segment_daily_mean
from voltcast.operators.ingest import clean_requests
from voltcast.plans import reports
from voltcast.streaming.readings import stream_readings_ingest

TABLES = ("meter_readings", "coldstart_readings", "series_meta", "forecast_requests")


@pytest.fixture
def folder(root, scratch):
    for name in TABLES:
        shutil.copyfile(f"{root}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def test_forecast_follows_a_changed_history(spark, folder):
    total = lambda: reports.scaled_forecast_submission(spark, folder).agg(F.sum("consumption")).first()[0]
    before = total()
    table = spark.read.parquet(f"{folder}/coldstart_readings.parquet").withColumn("consumption", F.col("consumption") * 10).toPandas()
    table.to_parquet(f"{folder}/coldstart_readings.parquet", coerce_timestamps="us")
    assert total() == pytest.approx(10 * before)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_stream_reads_a_table_of_part_files(spark, folder):
    single = stream_readings_ingest(spark, folder).count()
    parts = f"{folder}/parts"
    for name in TABLES:
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    assert len(os.listdir(f"{parts}/meter_readings.parquet")) > 3
    assert stream_readings_ingest(spark, parts).count() == single == reports.readings_ingest(spark, folder).count() > 0


def test_conflicting_requests_fail_whatever_is_read(spark):
    rows = [(1, 7, dt.datetime(2024, 1, 1), None, 0.0, window) for window in ("daily", "weekly")]
    kind = "pred_id long, series_id long, timestamp timestamp_ntz, temperature double, consumption double, prediction_window string"
    assert clean_requests(spark.createDataFrame(rows[:1] * 2, kind)).select("pred_id").collect() == [(1,)]
    with pytest.raises(Exception, match="conflicting rows for pred_id 1"):
        clean_requests(spark.createDataFrame(rows, kind)).select("pred_id").collect()


def test_daily_mean_of_one_size_class(spark):
    readings = [(s, dt.datetime(2024, 1, day, hour), value) for s in (1, 2) for day in (1, 2) for hour, value in ((0, 10.0 * day), (1, 5.0 * s))]
    flags = ", ".join(f"{d}_off boolean" for d in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"))
    meta = spark.createDataFrame([(1, "large", "low", *[False] * 7), (2, "small", "low", *[False] * 7)], f"series_id long, surface string, base_temperature string, {flags}")
    rows = segment_daily_mean(spark.createDataFrame(readings, "series_id long, timestamp timestamp_ntz, consumption double"), meta, "large").collect()
    assert [(r.series_id, r.avg_wk_consum) for r in rows] == [(1, 20.0)]
