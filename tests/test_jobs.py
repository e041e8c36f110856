"""Jobs that write files: each output is read back and compared with the matching report."""

from __future__ import annotations

import os
from voltcast.plans import jobs, reports
from voltcast.sources.delimited import read_delimited
from voltcast.sources.schemas import REQUESTS_SCHEMA


def test_profile_submission_quarantines_unknown_windows(spark, root, scratch):
    folder = f"{root}/odd"
    path = jobs.forecast_submission(spark, folder, f"{scratch}/out", "floor", quarantine=f"{scratch}/unknown")
    back = read_delimited(spark, path, REQUESTS_SCHEMA)
    unknown = spark.read.parquet(f"{scratch}/unknown")
    assert back.count() == reports.requests_ingest(spark, folder).count()
    assert unknown.count() == back.join(unknown, "pred_id", "left_semi").filter("consumption is null").count() > 0


def test_quarantined_readings_and_the_rest(spark, root, scratch):
    folder = f"{root}/sf0.001"
    bad = jobs.quarantine_readings(spark, folder, scratch)
    want = reports.implausible_readings(spark, folder)
    assert sorted(bad.select(*want.columns).collect(), key=str) == sorted(want.collect(), key=str)
    rest = spark.read.parquet(f"{scratch}/readings").filter("not implausible")
    assert rest.filter("consumption < 0 or reason is not null").count() == 0 and rest.select("source").distinct().count() == 3
