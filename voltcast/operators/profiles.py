"""Consumption profiles learnt from the short history, and summaries of that history.

All series-level profiles come from one *profile cube*: a single aggregation of the history at
the finest grain the profiles need, (series, weekday, hour, day type, holiday flag), holding the
sum, count and minimum of the non-null consumption. Every profile is then a re-aggregation of
that small cube, which has at most 336 rows per series however long the history is. The history
is therefore scanned and shuffled once; when several profiles feed one plan, Spark reuses the
cube's exchange instead of recomputing it.

Means skip nulls and are null when every value is null, but the group still appears.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.functions.aggregates import mean_of_sums, strict_avg, strict_max, strict_min, strict_sum

CUBE_KEYS = ("series_id", "surface", "weekday", "hour", "offday", "is_holiday")


def profile_cube(history: DataFrame, keys: Sequence[str] = CUBE_KEYS) -> DataFrame:
    """Partial sums of enriched history rows, by default per (series, surface, weekday, hour, offday, holiday)."""
    return history.groupBy(*keys).agg(
        F.sum("consumption").alias("total"),
        F.count("consumption").alias("values"),
        F.count(F.lit(1)).alias("rows"),
        F.min("consumption").alias("lowest"),
    )


def _mean(cube: DataFrame, keys: list[str], name: str) -> DataFrame:
    return cube.groupBy(*keys).agg(mean_of_sums("total", "values").alias(name))


def profile_weekday_hour(cube: DataFrame) -> DataFrame:
    """``series_id, weekday, hour, mean_consum_wh``: the most specific profile."""
    return _mean(cube, ["series_id", "weekday", "hour"], "mean_consum_wh")


def profile_hour(cube: DataFrame) -> DataFrame:
    """``series_id, hour, mean_consum_h`` over all weekdays."""
    return _mean(cube, ["series_id", "hour"], "mean_consum_h")


def profile_offday_hour(cube: DataFrame) -> DataFrame:
    """``series_id, offday, hour, mean_consum_offh``."""
    return _mean(cube, ["series_id", "offday", "hour"], "mean_consum_offh")


def profile_surface(cube: DataFrame) -> DataFrame:
    """``surface, offday, mean_consum_sf`` over all series of a size class; null surface is a group."""
    return _mean(cube, ["surface", "offday"], "mean_consum_sf")


def profile_holiday(cube: DataFrame) -> DataFrame:
    """``is_holiday, hour, mean_consum_holi`` over all series."""
    return _mean(cube, ["is_holiday", "hour"], "mean_consum_holi")


def workday_minimum(cube: DataFrame) -> DataFrame:
    """``series_id, min_consum``: lowest working-day reading, negative values included."""
    return cube.filter(F.col("offday") == 0).groupBy("series_id").agg(F.min("lowest").alias("min_consum"))


def series_lookup(cube: DataFrame) -> DataFrame:
    """One row per series holding every series-level profile value as a map:

    * ``wh_by_slot``: weekday-hour mean by ``weekday * 24 + hour`` (at most 168 entries),
    * ``offh_by_slot``: day-type-hour mean by ``offday * 24 + hour`` (at most 48 entries),
    * ``h_by_hour``: hour mean by hour of day (at most 24 entries),
    * ``min_consum``: lowest working-day reading.

    A requested hour then finds all four values with a single join on ``series_id``; the maps
    are bounded by the calendar, not by the length of the history.

    The cube has at most 336 rows per series, so it is dealt by series once and everything after
    that happens in place.
    """
    kinds = {"wh": F.col("weekday") * 24 + F.col("hour"), "offh": F.col("offday") * 24 + F.col("hour"), "h": F.col("hour")}
    slots = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), slot.alias("slot")) for kind, slot in kinds.items()]))
    working = F.when(F.col("offday") == 0, F.col("lowest")).alias("low")
    means = (
        cube.repartition("series_id")
        .select("series_id", "total", "values", working, slots)
        .groupBy("series_id", "kind", "slot")
        .agg(mean_of_sums("total", "values").alias("value"), F.min("low").alias("low"))
    )

    def as_map(kind: str):
        return F.map_from_entries(F.collect_list(F.when(F.col("kind") == kind, F.struct("slot", "value"))))

    return means.groupBy("series_id").agg(
        as_map("wh").alias("wh_by_slot"), as_map("offh").alias("offh_by_slot"), as_map("h").alias("h_by_hour"), F.min("low").alias("min_consum")
    )


def segment_summary(history: DataFrame) -> DataFrame:
    """Row count and strict mean / max / min of consumption per (surface, offday)."""
    return history.groupBy("surface", "offday").agg(
        F.count(F.lit(1)).alias("n"),
        strict_avg("consumption").alias("mean"),
        strict_max("consumption").alias("max"),
        strict_min("consumption").alias("min"),
    )


def series_weekday_mean(history: DataFrame) -> DataFrame:
    """Strict mean consumption per (series_id, weekday)."""
    return history.groupBy("series_id", "weekday").agg(strict_avg("consumption").alias("con"))


def daily_totals_mean(readings: DataFrame, name: str) -> DataFrame:
    """Strict mean of strict day totals per series, days keyed by day of month."""
    per_day = readings.groupBy("series_id", "day").agg(strict_sum("consumption").alias("_day_total"))
    return per_day.groupBy("series_id").agg(strict_avg("_day_total").alias(name))


def series_daily_mean(history: DataFrame) -> DataFrame:
    """``series_id, avg_daily_consum``."""
    return daily_totals_mean(history, "avg_daily_consum")


def hour_summary(history: DataFrame) -> DataFrame:
    """Mean of non-null consumption and row count per hour of day."""
    return history.groupBy("hour").agg(F.avg("consumption").alias("mean"), F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the CTE ``history`` (enriched rows with source 'history').

PROFILE_WEEKDAY_HOUR_SQL = """
SELECT series_id, weekday, hour, avg(consumption) AS mean_consum_wh FROM history GROUP BY ALL
"""
PROFILE_HOUR_SQL = "SELECT series_id, hour, avg(consumption) AS mean_consum_h FROM history GROUP BY ALL"
PROFILE_OFFDAY_HOUR_SQL = """
SELECT series_id, offday, hour, avg(consumption) AS mean_consum_offh FROM history GROUP BY ALL
"""
PROFILE_SURFACE_SQL = "SELECT surface, offday, avg(consumption) AS mean_consum_sf FROM history GROUP BY ALL"
PROFILE_HOLIDAY_SQL = "SELECT is_holiday, hour, avg(consumption) AS mean_consum_holi FROM history GROUP BY ALL"
WORKDAY_MINIMUM_SQL = """
SELECT series_id, min(consumption) AS min_consum FROM history WHERE offday = 0 GROUP BY series_id
"""
SEGMENT_SUMMARY_SQL = """
SELECT surface, offday, count(*) AS n,
  CASE WHEN count(consumption) = count(*) THEN avg(consumption) END AS mean,
  CASE WHEN count(consumption) = count(*) THEN max(consumption) END AS max,
  CASE WHEN count(consumption) = count(*) THEN min(consumption) END AS min
FROM history GROUP BY surface, offday
"""
SERIES_WEEKDAY_MEAN_SQL = """
SELECT series_id, weekday, CASE WHEN count(consumption) = count(*) THEN avg(consumption) END AS con
FROM history GROUP BY series_id, weekday
"""
SERIES_DAILY_MEAN_SQL = """
SELECT series_id, CASE WHEN count(t) = count(*) THEN avg(t) END AS avg_daily_consum
FROM (
  SELECT series_id, day, CASE WHEN count(consumption) = count(*) THEN sum(consumption) END AS t
  FROM history GROUP BY series_id, day
) d GROUP BY series_id
"""
HOUR_SUMMARY_SQL = "SELECT hour, avg(consumption) AS mean, count(*) AS n FROM history GROUP BY hour"
