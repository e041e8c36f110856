"""Enrichment of readings and expansion of forecast requests into hours.

Both attach site attributes by a left join on ``series_id`` and derive calendar parts with
built-in, zone-free expressions (no UDF), so the whole projection stays in generated code.
The meta side has one row per series; adaptive execution broadcasts it when its measured size is
small and otherwise keeps a shuffle join whose skewed partitions (a very large meter) it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.functions import calendar as cal
from voltcast.sources.schemas import DAYOFF_COLUMNS, HISTORY


def _meta_columns(meta: DataFrame, columns: list[str]) -> DataFrame:
    return meta.select("series_id", *columns)


def with_calendar(clean: DataFrame) -> DataFrame:
    """Cleaned readings with the calendar parts that need no site attributes."""
    parts = {**cal.calendar_columns("timestamp"), "is_holiday": cal.holiday_flag("timestamp")}
    return clean.select("series_id", "consumption", *[c.alias(name) for name, c in parts.items()])


def enrich_readings(clean: DataFrame, meta: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned readings with meta attributes, calendar parts, ``offday`` and ``is_holiday``.

    ``meta`` is the parsed meta table. Columns: ``source, series_id, timestamp, consumption,
    temperature, surface, base_temperature, weekday, hour, month, day, week, offday, is_holiday``,
    then the columns of ``clean`` named in ``carry``.
    """
    m = _meta_columns(meta, ["surface", "base_temperature", *DAYOFF_COLUMNS])
    joined = clean.select("source", "series_id", "timestamp", "consumption", "temperature", *carry).join(
        m, "series_id", "left"
    )
    wd = cal.weekday("timestamp")
    return joined.select(
        "source",
        "series_id",
        "timestamp",
        "consumption",
        "temperature",
        "surface",
        "base_temperature",
        wd.alias("weekday"),
        cal.hour("timestamp").alias("hour"),
        cal.month("timestamp").alias("month"),
        cal.day("timestamp").alias("day"),
        cal.week_number("timestamp").alias("week"),
        cal.offday_flag(wd, DAYOFF_COLUMNS).alias("offday"),
        cal.holiday_flag("timestamp").alias("is_holiday"),
        *carry,
    )


def history_only(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("source") == HISTORY)


def calendar_features(clean: DataFrame) -> DataFrame:
    """Calendar parts of every distinct reading instant."""
    ts = clean.select("timestamp").distinct()
    return ts.select(
        "timestamp",
        cal.weekday("timestamp").alias("weekday"),
        cal.hour("timestamp").alias("hour"),
        cal.month("timestamp").alias("month"),
        cal.day("timestamp").alias("day"),
        F.dayofyear("timestamp").alias("day_of_year"),
        cal.week_number("timestamp").alias("week"),
        cal.holiday_flag("timestamp").alias("is_holiday"),
        cal.newyear_flag("timestamp").alias("is_newyear"),
    )


def expand_horizon(requests: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per requested hour ``timestamp2`` of every valid request.

    Meta is joined before the expansion, so the join moves one row per request rather than one
    per hour; the expansion itself is a generator with no shuffle.
    """
    m = _meta_columns(meta, ["surface", *DAYOFF_COLUMNS])
    valid = requests.filter(F.col("valid")).select("pred_id", "series_id", "prediction_window", "timestamp", "hours")
    expanded = valid.join(m, "series_id", "left").withColumn(
        "_i", F.explode(F.sequence(F.lit(0), F.col("hours") - 1))
    )
    t2 = cal.add_hours("timestamp", "_i")
    with_ts = expanded.withColumn("timestamp2", t2)
    wd = cal.weekday("timestamp2")
    return with_ts.select(
        "pred_id",
        "series_id",
        "prediction_window",
        "timestamp2",
        "surface",
        wd.alias("weekday"),
        cal.hour("timestamp2").alias("hour"),
        cal.month("timestamp2").alias("month"),
        cal.day("timestamp2").alias("day"),
        cal.offday_flag(wd, DAYOFF_COLUMNS).alias("offday"),
        cal.holiday_flag("timestamp2").alias("is_holiday"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB). ``{clean}``, ``{meta}`` and ``{requests}`` are CTE names.

def _offday_sql(ts: str) -> str:
    return (
        f"CASE dayofweek({ts}) + 1 WHEN 1 THEN sunday_off WHEN 2 THEN monday_off "
        f"WHEN 3 THEN tuesday_off WHEN 4 THEN wednesday_off WHEN 5 THEN thursday_off "
        f"WHEN 6 THEN friday_off WHEN 7 THEN saturday_off END"
    )


def _holiday_sql(ts: str) -> str:
    return f"CAST(month({ts}) * 100 + day({ts}) IN (101, 1224, 1225) AS INTEGER)"


ENRICHED_READINGS_SQL = f"""
SELECT c.source, c.series_id, c."timestamp", c.consumption, c.temperature, m.surface, m.base_temperature,
  CAST(dayofweek(c."timestamp") + 1 AS INTEGER) AS weekday,
  CAST(hour(c."timestamp") AS INTEGER) AS hour,
  CAST(month(c."timestamp") AS INTEGER) AS month,
  CAST(day(c."timestamp") AS INTEGER) AS day,
  CAST((dayofyear(c."timestamp") - 1) // 7 + 1 AS INTEGER) AS week,
  CAST(coalesce({_offday_sql('c."timestamp"')}, FALSE) AS INTEGER) AS offday,
  {_holiday_sql('c."timestamp"')} AS is_holiday
FROM clean c LEFT JOIN meta m ON c.series_id = m.series_id
"""

CALENDAR_FEATURES_SQL = """
SELECT "timestamp",
  CAST(dayofweek("timestamp") + 1 AS INTEGER) AS weekday,
  CAST(hour("timestamp") AS INTEGER) AS hour,
  CAST(month("timestamp") AS INTEGER) AS month,
  CAST(day("timestamp") AS INTEGER) AS day,
  CAST(dayofyear("timestamp") AS INTEGER) AS day_of_year,
  CAST((dayofyear("timestamp") - 1) // 7 + 1 AS INTEGER) AS week,
  CAST(month("timestamp") * 100 + day("timestamp") IN (101, 1224, 1225) AS INTEGER) AS is_holiday,
  CAST(month("timestamp") = 1 AND day("timestamp") = 1 AS INTEGER) AS is_newyear
FROM (SELECT DISTINCT "timestamp" FROM clean) t
"""

HORIZON_SQL = f"""
SELECT pred_id, series_id, prediction_window, timestamp2, surface,
  CAST(dayofweek(timestamp2) + 1 AS INTEGER) AS weekday,
  CAST(hour(timestamp2) AS INTEGER) AS hour,
  CAST(month(timestamp2) AS INTEGER) AS month,
  CAST(day(timestamp2) AS INTEGER) AS day,
  CAST(coalesce({_offday_sql('timestamp2')}, FALSE) AS INTEGER) AS offday,
  {_holiday_sql('timestamp2')} AS is_holiday
FROM (
  SELECT r.pred_id, r.series_id, r.prediction_window,
    r."timestamp" + i * INTERVAL 1 HOUR AS timestamp2,
    m.surface, m.monday_off, m.tuesday_off, m.wednesday_off, m.thursday_off, m.friday_off,
    m.saturday_off, m.sunday_off
  FROM requests r
  LEFT JOIN meta m ON r.series_id = m.series_id,
  LATERAL (SELECT unnest(range(r.hours)) AS i) g
  WHERE r.valid
) x
"""
