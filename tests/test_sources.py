"""Readers, declared schemas and the delimited-text round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from voltcast.plans import jobs
from voltcast.plans.context import Workspace
from voltcast.sources.delimited import read_delimited, scored_name, write_delimited
from voltcast.sources.schemas import META_SCHEMA, READINGS_SCHEMA, REQUESTS_SCHEMA
from voltcast.sources.tables import RawTables


def test_declared_schemas_read(spark, root):
    raw = RawTables.load(spark, f"{root}/sf0.001")
    assert raw.meter_readings.schema == READINGS_SCHEMA
    assert raw.series_meta.schema == META_SCHEMA
    assert raw.forecast_requests.schema == REQUESTS_SCHEMA
    assert dict(raw.coldstart_readings.dtypes)["timestamp"] == "timestamp_ntz"


def test_delimited_round_trip_keeps_nulls_and_timestamps(spark, scratch):
    rows = [
        (1, 10, dt.datetime(2024, 1, 1, 0, 0), None, 12.5, "hourly"),
        (2, 10, dt.datetime(2024, 12, 24, 23, 0), -3.25, None, "weekly "),
        (3, 11, dt.datetime(2023, 3, 26, 2, 0), 0.0, 1e6, ""),
    ]
    df = spark.createDataFrame(rows, REQUESTS_SCHEMA)
    path = write_delimited(df, f"{scratch}/out", single_file=True)
    back = read_delimited(spark, path, REQUESTS_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_delimited_text_uses_na_and_iso(spark, scratch):
    df = spark.createDataFrame([(1, 10, dt.datetime(2024, 1, 2, 3, 0), None, None, "daily")], REQUESTS_SCHEMA)
    write_delimited(df, f"{scratch}/t", single_file=True)
    lines = spark.read.text(f"{scratch}/t").collect()
    assert lines[0].value == "pred_id,series_id,timestamp,temperature,consumption,prediction_window"
    assert lines[1].value == "1,10,2024-01-02T03:00:00Z,NA,NA,daily"


def test_scored_name():
    assert scored_name("gbt_", 0.123456) == "gbt_0.1235.csv"
    assert scored_name("gbt_", None) == "gbt_NA.csv"


def test_submission_job_writes_every_request(spark, root, scratch):
    folder = f"{root}/sf0.001"
    path = jobs.forecast_submission(spark, folder, f"{scratch}/sub", variant="floor")
    back = read_delimited(spark, path, REQUESTS_SCHEMA)
    n_requests = RawTables.load(spark, folder).forecast_requests.select("pred_id").distinct().count()
    assert back.count() == n_requests
    assert back.select("pred_id").distinct().count() == n_requests


def test_ingest_jobs_report_counts(spark, root, scratch):
    folder = f"{root}/odd"
    counts = {r.source: r for r in jobs.ingest_readings(spark, folder, scratch).collect()}
    raw = RawTables.load(spark, folder)
    assert counts["train"].rows == raw.meter_readings.count()
    assert counts["history"].rows == raw.coldstart_readings.count()
    cleaned = spark.read.parquet(f"{scratch}/readings")
    for source in ("train", "history"):
        c = counts[source]
        kept = cleaned.filter(F.col("source") == source).count()
        assert kept == c.rows - c.resent_rows - c.superseded_rows
    unparsed = jobs.ingest_meta(spark, folder, scratch)
    assert unparsed.filter(F.col("raw").isin("True", "False")).count() == 0
    quarantined = jobs.ingest_requests(spark, folder, scratch)
    assert quarantined.filter(F.col("prediction_window").isin("hourly", "daily", "weekly")).count() == 0
