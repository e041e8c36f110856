"""Exact order statistics, implausible readings and filled hours on small hand-made cases."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from voltcast.functions.quantiles import exact_quantiles, middle
from voltcast.operators.plausible import implausible_readings, plausible_readings

DAY = dt.datetime(2024, 3, 1)
READINGS = "source string, row_id long, series_id long, timestamp timestamp_ntz, consumption double, temperature double, received_at timestamp_ntz"


def test_quantiles_of_every_group_are_exact(spark):
    rng = random.Random(5)
    values = {
        None: [rng.lognormvariate(0, 20) for _ in range(400)],
        "a": [rng.choice((-1, 1)) * rng.lognormvariate(5, 0.001) for _ in range(999)] + [0.0, -0.0, math.inf, -math.inf],
        "b": [7.0] * 50 + [8.0],
        "c": [5e-324, 1.7976931348623157e308],
    }
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("a", None), ("b", math.nan), ("d", None)]
    rng.shuffle(rows)
    positions = {"low": lambda n: F.ceil(n / 10), "median": middle, "high": lambda n: F.ceil(9 * n / 10)}
    found = {r.key: r for r in exact_quantiles(spark.createDataFrame(rows, "key string, value double"), ["key"], "value", positions).collect()}
    assert set(found) == set(values)
    for key, own in values.items():
        own, n = sorted(own), len(own)
        at = (-(-n // 10), -(-n // 2), -(-9 * n // 10))
        assert (found[key].n, found[key].low, found[key].median, found[key].high) == (n, *[own[i - 1] for i in at])


def readings(spark, values, source="train", series=1):
    rows = [(source, i, series, DAY + dt.timedelta(hours=i), v, None, DAY) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, READINGS)


def test_spikes_and_resets_are_judged_per_source(spark):
    clean = (
        readings(spark, [10.0, 12.0, 14.0, 1200.0, 1200.1, -1.0, 0.0, None, math.nan, math.inf])
        .union(readings(spark, [1300.0, 1301.0], "outcome"))
        .union(readings(spark, [-5.0, 0.0, None], "history", 2))
    )
    found = {(r.source, r.timestamp.hour): (r.typical, r.reason) for r in implausible_readings(clean).collect()}
    # The typical value of 1 is the fourth of 10, 12, 14, 1200, 1200.1 and infinity taken in pairs: 14.
    assert found == {("train", 5): (14.0, "negative"), ("train", 9): (14.0, "spike"), ("history", 0): (None, "negative")}
    assert {("train", h) for h in (4,)} & set(found) == set()
    assert plausible_readings(clean).count() == clean.count() - 3
    scaled = clean.withColumn("consumption", F.col("consumption") * 1e-3)
    assert {(r.source, r.timestamp.hour) for r in implausible_readings(scaled).collect()} == set(found)


def test_judging_leaves_no_series_in_one_task(spark):
    readings = spark.range(1000).selectExpr("if(id < 500, 'train', 'history') source", "id % 3 series_id", "timestamp_ntz'2024-01-01' + make_dt_interval(0, int(id)) timestamp", "double(id) consumption")
    hourly = plausible_readings(readings).groupBy("source", "series_id", "timestamp").count()
    plan = hourly._jdf.queryExecution().executedPlan().toString()
    # The rows are dealt by the full key after the join.
    assert re.search(r"Exchange hashpartitioning\(source#\d+, series_id#\d+L, timestamp#\d+, \d+\)", plan)
