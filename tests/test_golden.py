"""Hand-computed cases for every fallback tier, strict totals, calendar and parsing edge cases.

All rows are made up for the tests. Dates are in 2024, when 1 January is a Monday; every site is
closed on Saturday and Sunday.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltcast.functions import calendar as cal
from voltcast.functions.flags import parse_flag
from voltcast.functions.histogram import equal_width_histogram
from voltcast.operators import enrich, forecast, ingest
from voltcast.operators.forecast import Profiles
from voltcast.sources.schemas import META_SCHEMA, READINGS_SCHEMA, REQUESTS_SCHEMA


def t(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)


HISTORY = [  # series, time, consumption
    (1, t(1, 1, 9), 10.0),
    (1, t(1, 8, 9), 20.0),
    (1, t(1, 2, 9), 60.0),
    (1, t(1, 2, 10), 70.0),
    (1, t(1, 3, 9), None),
    (2, t(1, 2, 9), 100.0),
    (3, t(1, 6, 9), 50.0),
    (4, t(1, 6, 9), 200.0),
]
SURFACES = {1: "small", 2: "x-large", 3: "small", 4: "xx-large", 5: "small", 6: "medium"}
REQUESTS = [  # pred_id, series, start, window
    (1, 1, t(1, 15, 9), "hourly"),
    (2, 1, t(1, 17, 9), "hourly"),
    (3, 1, t(1, 20, 9), "hourly"),
    (4, 2, t(1, 20, 9), "hourly"),
    (5, 3, t(1, 15, 9), "hourly"),
    (6, 4, t(1, 15, 9), "hourly"),
    (7, 1, t(1, 20, 3), "hourly"),
    (8, 5, t(1, 15, 9), "hourly"),
    (9, 6, t(1, 15, 9), "hourly"),
    (10, 1, t(1, 15, 0), "daily"),
    (11, 5, t(1, 15, 0), "weekly"),
    (12, 2, t(1, 19, 12), "daily"),
    (13, 2, t(12, 25, 9), "hourly"),
    (14, 1, t(1, 15, 0), "monthly"),
]
# pred_id: (baseline, floor, scaled, holiday override)
EXPECTED = {
    1: (15, 15, 15, 15),
    2: (30, 30, 30, 30),
    3: (30, 13, 25, 13),
    4: (100, 130, 50, 130),
    5: (50, 60, 60, 60),
    6: (200, 240, 400, 240),
    7: (50, 13, 50, 13),
    8: (40, 40, 40, 40),
    9: (None, None, None, None),
    10: (965, 965, 965, 965),
    11: (7200, 7200, 7200, 7200),
    12: (None, 2760, None, 2760),
    13: (100, 100, 100, 10),
    14: (None, None, None, None),
}


@pytest.fixture(scope="module")
def inputs(spark):
    readings = spark.createDataFrame(
        [(i, s, ts, c, None, ts + dt.timedelta(hours=1)) for i, (s, ts, c) in enumerate(HISTORY)], READINGS_SCHEMA
    )
    flags = ["False"] * 5 + ["True", "True"]
    meta = spark.createDataFrame([(s, surf, "low", *flags) for s, surf in SURFACES.items()], META_SCHEMA)
    requests = spark.createDataFrame(
        [(p, s, ts, None, 0.0, w) for p, s, ts, w in REQUESTS], REQUESTS_SCHEMA
    )
    m = ingest.parse_meta(meta)
    req = ingest.clean_requests(requests)
    history = enrich.enrich_readings(ingest.clean_readings(None, readings), m)
    return req, enrich.expand_horizon(req, m), Profiles.from_history(history)


def _totals(df):
    return {r.pred_id: (None if r.consumption is None else round(r.consumption, 9)) for r in df.collect()}


@pytest.mark.parametrize("i, variant", [(0, "baseline"), (1, "floor"), (2, "scaled")])
def test_variant_totals(inputs, i, variant):
    req, horizon, profiles = inputs
    got = _totals(forecast.submission(req, forecast.hourly_forecast(horizon, profiles, variant)))
    assert got == {p: e[i] for p, e in EXPECTED.items()}


def test_holiday_override_totals(inputs):
    req, horizon, profiles = inputs
    hourly = forecast.holiday_override(forecast.hourly_forecast(horizon, profiles, "floor"), profiles.holi)
    got = _totals(forecast.submission(req, hourly.withColumn("tier", F.lit(None))))
    assert got == {p: e[3] for p, e in EXPECTED.items()}


def test_side_by_side_totals_agree(inputs):
    req, horizon, profiles = inputs
    rows = {r.pred_id: r for r in forecast.variant_totals(req, horizon, profiles).collect()}
    assert 14 not in rows  # unknown window: not a valid request
    for p, (b, f, s, h) in EXPECTED.items():
        if p == 14:
            continue
        r = rows[p]
        for got, want in zip((r.baseline, r.floor, r.scaled, r.holiday), (b, f, s, h)):
            assert (got is None and want is None) or got == pytest.approx(want)
        if r.all_specific:
            assert r.baseline == r.floor == r.scaled


def test_tiers(inputs):
    _, horizon, profiles = inputs
    tiers = {
        r.pred_id: r.tier
        for r in forecast.hourly_forecast(horizon, profiles, "floor").filter(F.col("pred_id") <= 9).collect()
    }
    assert tiers == {1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 3, 7: 3, 8: 4, 9: None}


def test_expansion_counts_and_zone_independence(spark, inputs):
    req, _, _ = inputs
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        dst = spark.createDataFrame([(1, 1, t(3, 10, 0), None, 0.0, "daily")], REQUESTS_SCHEMA)
        m = spark.createDataFrame([], META_SCHEMA)
        rows = enrich.expand_horizon(ingest.clean_requests(dst), ingest.parse_meta(m))
        assert rows.select("timestamp2").distinct().count() == 24
        assert sorted(r.hour for r in rows.collect()) == list(range(24))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    counts = {
        r.pred_id: r["count"]
        for r in enrich.expand_horizon(req, ingest.parse_meta(spark.createDataFrame([], META_SCHEMA))).groupBy("pred_id").count().collect()
    }
    assert counts[10] == 24 and counts[11] == 168 and counts[1] == 1 and 14 not in counts


def test_conflicting_request_rows_fail(spark):
    rows = spark.createDataFrame(
        [(1, 1, t(1, 1), None, 0.0, "hourly"), (1, 1, t(1, 1), None, 0.0, "daily"), (2, 1, t(1, 1), None, 0.0, "hourly"), (2, 1, t(1, 1), None, 0.0, "hourly")],
        REQUESTS_SCHEMA,
    )
    with pytest.raises(Exception, match="conflicting rows for pred_id 1"):
        ingest.clean_requests(rows).collect()
    ok = ingest.clean_requests(rows.filter("pred_id = 2")).collect()
    assert len(ok) == 1 and ok[0].valid and ok[0].hours == 1


def test_calendar_parts(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 7),), (dt.datetime(2024, 1, 8),), (dt.datetime(2017, 1, 1),), (dt.datetime(2024, 12, 31, 23, 30),)],
        "ts timestamp_ntz",
    )
    r = df.select(cal.weekday("ts").alias("w"), cal.week_number("ts").alias("k"), F.weekofyear("ts").alias("iso")).collect()
    assert [x.w for x in r] == [1, 2, 1, 3]
    assert r[2].k == 1 and r[2].iso == 52
    days = spark.createDataFrame([(dt.datetime(2024, m, d),) for m, d in [(12, 23), (12, 24), (12, 25), (12, 31), (1, 1)]], "ts timestamp_ntz")
    assert [x.h for x in days.select(cal.holiday_flag("ts").alias("h")).collect()] == [0, 1, 1, 0, 1]
    assert df.select(cal.hour_floor("ts").alias("f")).collect()[3].f == dt.datetime(2024, 12, 31, 23)


def test_flag_parsing(spark):
    texts = ["True", "true", "TRUE", "T", "False", "false", "FALSE", "F", "yes", "1", " True", "daily", None]
    df = spark.createDataFrame([(x,) for x in texts], "x string")
    got = [r.p for r in df.select(parse_flag("x").alias("p")).collect()]
    assert got == [True] * 4 + [False] * 4 + [None] * 5


def test_histogram_right_closed_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "v double")
    got = sorted((r.bin, r["count"], r.bin_lo, r.bin_hi) for r in equal_width_histogram(df, "v", 2).collect())
    assert got == [(1, 2, 0.0, 5.0), (2, 1, 5.0, 10.0)]
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [(r.bin, r["count"]) for r in equal_width_histogram(same, "v", 5).collect()] == [(1, 2)]


def test_latest_arrival_wins_and_copies_count_once(spark):
    rows = [
        (1, 7, t(1, 1, 0), 5.0, None, t(1, 1, 1)),
        (1, 7, t(1, 1, 0), 5.0, None, t(1, 1, 1)),  # resent copy
        (2, 7, t(1, 1, 0), None, 1.0, t(2, 1, 0)),  # late correction to null wins
        (3, 7, t(1, 1, 0), 9.0, 1.0, t(1, 20, 0)),  # earlier arrival loses
        (5, 7, t(1, 1, 1), 1.0, None, t(1, 2, 0)),
        (4, 7, t(1, 1, 1), 2.0, None, t(1, 2, 0)),  # same arrival, smaller row_id loses
    ]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    got = {(r.timestamp, r.row_id, r.consumption) for r in ingest.clean_readings(df, None).collect()}
    assert got == {(t(1, 1, 0), 2, None), (t(1, 1, 1), 5, 1.0)}
    counts = ingest.readings_ingest_counts(ingest.tag_readings(df, None)).first()
    assert (counts.rows, counts.resent_rows, counts.superseded_rows) == (6, 1, 3)


def test_request_copies_spread_over_partitions(spark):
    # Made-up requests: one pred_id resent 2,000 times across eight partitions, one copy with a
    # null temperature kept exactly, and a conflict whose two rows sit in different partitions.
    copies = [(7, 3, t(1, 1), None, 1.5, "daily")] * 2000 + [(8, 3, t(1, 2), 2.0, None, "Daily")] * 3
    rows = spark.createDataFrame(copies, REQUESTS_SCHEMA).repartition(8)
    got = {r.pred_id: r for r in ingest.clean_requests(rows).collect()}
    assert set(got) == {7, 8}
    assert got[7].hours == 24 and got[7].valid and got[7].temperature is None
    assert got[8].hours is None and not got[8].valid
    first = spark.createDataFrame(copies[:1000], REQUESTS_SCHEMA).coalesce(1)
    other = spark.createDataFrame([(7, 3, t(1, 1), None, 1.5, "weekly")], REQUESTS_SCHEMA)
    with pytest.raises(Exception, match="conflicting rows for pred_id 7"):
        ingest.clean_requests(first.unionByName(other)).collect()
