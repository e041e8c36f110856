"""The incrementally kept weekday-hour profile equals the profile recomputed from scratch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same
from voltcast.operators.enrich import enrich_readings
from voltcast.operators.ingest import latest_readings, parse_meta
from voltcast.operators.profiles import CUBE_KEYS, profile_cube
from voltcast.plans import reports
from voltcast.plans.refresh import arrival_batches
from voltcast.sources.schemas import CLEAN_READINGS_COLUMNS, HISTORY, META_SCHEMA, READINGS_SCHEMA
from voltcast.sources.tables import RawTables
from voltcast.streaming.profile_state import apply_cube_batch, apply_profile_batch
from voltcast.streaming.readings import StreamPaths


def _t(day, hour):
    return dt.datetime(2024, 1, day, hour)


def _feed(spark, paths, batches):
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, READINGS_SCHEMA).withColumn("source", F.lit(HISTORY))
        apply_profile_batch(spark, df, i, paths.table, paths.state, paths.profile)


def _profile(spark, paths):
    return spark.read.parquet(paths.profile).select("series_id", "weekday", "hour", "mean_consum_wh")


def test_corrections_resends_and_late_rows(spark, scratch):
    paths = StreamPaths.under(scratch)
    # Made-up readings: (row_id, series_id, timestamp, consumption, temperature, received_at).
    first = [
        (1, 7, _t(1, 0), 1.0e12, 5.0, _t(2, 0)),  # a stuck register, corrected below
        (2, 7, _t(8, 0), 3.25, 5.0, _t(9, 0)),  # same weekday and hour as row 1
        (3, 7, _t(1, 1), None, 5.0, _t(2, 0)),  # null value, corrected below
        (4, 8, _t(1, 0), 2.0, None, _t(2, 0)),
        (5, 9, _t(1, 3), None, None, _t(2, 0)),  # a group with only nulls still appears
    ]
    second = [
        (6, 7, _t(1, 0), 4.5, 5.0, _t(3, 0)),  # correction of row 1
        (6, 7, _t(1, 0), 4.5, 5.0, _t(3, 0)),  # resent copy
        (7, 7, _t(1, 1), 6.0, 5.0, _t(3, 0)),  # correction of the null
        (8, 8, _t(1, 0), 99.0, None, _t(1, 12)),  # arrives late but was superseded by row 4
    ]
    third = [(6, 7, _t(1, 0), 4.5, 5.0, _t(3, 0))]  # resent again in a later batch
    _feed(spark, paths, [first, second, third])
    expected = spark.createDataFrame(
        [(7, 2, 0, (4.5 + 3.25) / 2), (7, 2, 1, 6.0), (8, 2, 0, 2.0), (9, 2, 3, None)],
        "series_id bigint, weekday int, hour int, mean_consum_wh double",
    )
    assert_same(_profile(spark, paths), expected.toPandas(), rel=1e-15)


def test_replayed_batch_changes_nothing(spark, scratch):
    paths = StreamPaths.under(scratch)
    rows = [(1, 1, _t(1, 0), 1.0, None, _t(2, 0))]
    fix = [(2, 1, _t(1, 0), 3.0, None, _t(3, 0))]
    _feed(spark, paths, [rows, fix])
    once = _profile(spark, paths).toPandas()
    df = spark.createDataFrame(fix, READINGS_SCHEMA).withColumn("source", F.lit(HISTORY))
    apply_profile_batch(spark, df, 1, paths.table, paths.state, paths.profile)
    assert_same(_profile(spark, paths), once)
    assert once["mean_consum_wh"].tolist() == [3.0]


def test_arrival_batches_equal_batch_profile(spark, root, scratch):
    folder = f"{root}/odd"
    paths = StreamPaths.under(scratch)
    raw = RawTables.load(spark, folder).coldstart_readings.withColumn("source", F.lit(HISTORY))
    for i, part in enumerate(arrival_batches(raw, 4)):
        apply_profile_batch(spark, part, i, paths.table, paths.state, paths.profile)
    assert_same(_profile(spark, paths), reports.profile_weekday_hour(spark, folder).toPandas())


def _cube_from_scratch(spark, rows, meta):
    clean = latest_readings(rows.select(*CLEAN_READINGS_COLUMNS))
    return profile_cube(enrich_readings(clean, meta)).select(*CUBE_KEYS, "total", "values", "rows", "lowest")


def _feed_cube(spark, scratch, parts, meta):
    state = None
    for i, part in enumerate(parts):
        state = apply_cube_batch(spark, part, i, f"{scratch}/table", f"{scratch}/cube", meta)
    return state.select(*CUBE_KEYS, "total", "values", "rows", "lowest")


def test_cube_state_follows_corrected_minimum(spark, scratch):
    # Series 7 is a large site whose Monday is a day off.
    flags = ["True", "False", "False", "False", "False", "False", "False"]
    meta = parse_meta(spark.createDataFrame([(7, "large", "low", *flags)], META_SCHEMA))
    # Made-up readings of one series on one Monday hour, then corrections across batches.
    first = [(1, 7, _t(15, 0), 1.0, None, _t(16, 0)), (2, 7, _t(8, 0), 5.0, None, _t(9, 0)),
             (3, 9, _t(1, 0), -2.0, None, _t(2, 0))]  # series 9 has no meta row
    second = [(4, 7, _t(15, 0), 8.0, None, _t(17, 0)),  # the minimum is corrected upward
              (5, 7, _t(8, 0), 3.0, None, _t(1, 0))]  # late, superseded by row 2: no change
    third = [(6, 7, _t(8, 0), None, None, _t(10, 0))]  # the other value becomes null
    parts = [spark.createDataFrame(b, READINGS_SCHEMA).withColumn("source", F.lit(HISTORY))
             for b in (first, second, third)]
    got = _feed_cube(spark, scratch, parts, meta)
    expected = _cube_from_scratch(spark, parts[0].unionByName(parts[1]).unionByName(parts[2]), meta)
    assert_same(got, expected.toPandas())
    lows = {r.series_id: r.lowest for r in got.collect()}
    assert lows == {7: 8.0, 9: -2.0}


def test_cube_state_equals_cube_of_arrival_batches(spark, root, scratch):
    raw = RawTables.load(spark, f"{root}/odd")
    meta = parse_meta(raw.series_meta)
    readings = raw.coldstart_readings.withColumn("source", F.lit(HISTORY))
    got = _feed_cube(spark, scratch, arrival_batches(readings, 4), meta)
    assert_same(got, _cube_from_scratch(spark, readings, meta).toPandas())


def test_state_keeps_two_versions_and_replays(spark, scratch):
    paths = StreamPaths.under(scratch)
    # Made-up readings: the same hour corrected in each of five batches, plus a new hour each.
    batches = [
        [(10 * i + 1, 1, _t(1, 0), float(i), None, _t(2, i)), (10 * i + 2, 1, _t(1, i + 1), 1.0, None, _t(2, i))]
        for i in range(5)
    ]
    _feed(spark, paths, batches)
    once = _profile(spark, paths).toPandas()
    stored = {f.split("/batch_id=")[1].split("/")[0] for f in spark.read.parquet(paths.state).inputFiles()}
    assert stored == {"3", "4"}
    last = spark.createDataFrame(batches[-1], READINGS_SCHEMA).withColumn("source", F.lit(HISTORY))
    apply_profile_batch(spark, last, 4, paths.table, paths.state, paths.profile)
    assert_same(_profile(spark, paths), once)
    means = dict(zip(once["hour"], once["mean_consum_wh"]))
    assert means[0] == 4.0 and len(means) == 6


def test_empty_first_batches(spark, scratch):
    paths = StreamPaths.under(scratch)
    _feed(spark, paths, [[]])
    assert _profile(spark, paths).count() == 0
    _feed(spark, paths, [[], [], [(1, 1, _t(1, 0), 3.0, None, _t(2, 0))]])  # a made-up reading
    assert [r.mean_consum_wh for r in _profile(spark, paths).collect()] == [3.0]


def test_cube_state_of_an_empty_history(spark, scratch):
    meta = parse_meta(spark.createDataFrame([], META_SCHEMA))
    empty = spark.createDataFrame([], READINGS_SCHEMA).withColumn("source", F.lit(HISTORY))
    assert _feed_cube(spark, scratch, [empty, empty], meta).count() == 0
