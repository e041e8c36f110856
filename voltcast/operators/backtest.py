"""Backtest of the profile forecast on training series.

Each training series is cut at midnight ``history_days`` days after its first on-hour reading:
the rows before the cut play the short history, and every following hour within
``horizon_days`` that has a reading becomes an hourly request. Profiles are learnt from the
stand-in history of all series together, exactly as for the real cold-start series, and the
forecast is scored by normalised mean absolute error (NMAE): the mean over scored hours of
``|forecast - actual| / m``, ``m`` being the series' mean actual over its scored hours.

Scale notes: the per-series cut-off is an aggregate joined back on ``series_id`` (never a window
over a whole series, which would put a very large meter in one task); the per-series mean of the
scored hours is a window, which is safe because a series has at most ``24 * horizon_days`` scored
hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltcast.functions import calendar as cal
from voltcast.functions.aggregates import safe_ratio, strict_avg
from voltcast.operators.enrich import enrich_readings
from voltcast.operators.ingest import latest_readings
from voltcast.operators.forecast import (
    TIER3_SQL,
    VARIANTS,
    Profiles,
    hourly_forecast,
    hourly_variants,
    size_classes_are_few,
)


def backtest_split(train: DataFrame, meta: DataFrame, history_days: int = 7, horizon_days: int = 7):
    """Return ``(stand_in_history, stand_in_horizon)`` built from tagged, uncleaned training readings.

    Copies and corrections repeat an instant, so the cut-off is known before they are removed, and
    only the days around it are cleaned and joined. The horizon carries ``actual`` (the reading) and
    has the columns of an expanded request.
    """
    on_hour = train.filter(cal.is_on_hour("timestamp"))
    cutoffs = on_hour.groupBy("series_id").agg(
        F.date_add(F.to_date(F.min("timestamp")), history_days).cast("timestamp_ntz").alias("_cutoff")
    )
    end = F.timestamp_add("DAY", F.lit(horizon_days), F.col("_cutoff"))
    around = latest_readings(on_hour.join(cutoffs, "series_id").filter(F.col("timestamp") < end))
    enriched = enrich_readings(around, meta, carry=("_cutoff",))
    history = enriched.filter(F.col("timestamp") < F.col("_cutoff"))
    horizon = enriched.filter((F.col("timestamp") >= F.col("_cutoff")) & F.col("consumption").isNotNull()).select(
        F.lit(None).cast("long").alias("pred_id"),
        "series_id",
        F.lit("hourly").alias("prediction_window"),
        F.col("timestamp").alias("timestamp2"),
        "surface",
        "weekday",
        "hour",
        "month",
        "day",
        "offday",
        "is_holiday",
        F.col("consumption").alias("actual"),
    )
    return history, horizon


def backtest_scored(
    train: DataFrame, meta: DataFrame, variant: str = "floor", history_days: int = 7, horizon_days: int = 7
) -> DataFrame:
    """Scored hours: ``series_id, surface, timestamp2, tier, forecast, actual, m, term``."""
    history, horizon = backtest_split(train, meta, history_days, horizon_days)
    profiles = Profiles.from_history(history, broadcast_size_classes=size_classes_are_few(meta))
    fc = hourly_forecast(horizon, profiles, variant, carry=("surface", "actual"))
    m = F.avg("actual").over(Window.partitionBy("series_id"))
    scored = fc.select(
        "series_id", "surface", "timestamp2", "tier", F.col("consumption").alias("forecast"), "actual"
    ).withColumn("m", m)
    return scored.withColumn("term", safe_ratio(F.abs(F.col("forecast") - F.col("actual")), "m"))


def backtest_nmae(scored: DataFrame, variant: str) -> DataFrame:
    """``variant, scored_rows, nmae``; nmae is null when any term is null."""
    return scored.agg(F.count(F.lit(1)).alias("scored_rows"), strict_avg("term").alias("nmae")).select(
        F.lit(variant).alias("variant"), "scored_rows", "nmae"
    )


def backtest_variants(
    train: DataFrame, meta: DataFrame, history_days: int = 7, horizon_days: int = 7
) -> DataFrame:
    """``variant, scored_rows, nmae`` of all three profile variants on the same stand-in split.

    The split, the profile cube and the lookups are shared: each variant is only a different
    projection of the same looked-up hours, and one aggregation scores all three.
    """
    history, horizon = backtest_split(train, meta, history_days, horizon_days)
    profiles = Profiles.from_history(history, broadcast_size_classes=size_classes_are_few(meta))
    fc = hourly_variants(horizon, profiles, carry=("actual",))
    m = F.avg("actual").over(Window.partitionBy("series_id"))
    scored = fc.withColumn("m", m).select(
        *[safe_ratio(F.abs(F.col(v) - F.col("actual")), "m").alias(v) for v in VARIANTS]
    )
    totals = scored.agg(F.count(F.lit(1)).alias("scored_rows"), *[strict_avg(v).alias(v) for v in VARIANTS])
    per_variant = F.array(*[F.struct(F.lit(v).alias("variant"), F.col(v).alias("nmae")) for v in VARIANTS])
    return totals.select("scored_rows", F.inline(per_variant)).select("variant", "scored_rows", "nmae")


def backtest_by_surface(scored: DataFrame, variant: str) -> DataFrame:
    """``variant, surface, series, scored_rows, nmae`` per size class."""
    return scored.groupBy("surface").agg(
        F.count_distinct("series_id").alias("series"),
        F.count(F.lit(1)).alias("scored_rows"),
        strict_avg("term").alias("nmae"),
    ).select(F.lit(variant).alias("variant"), "surface", "series", "scored_rows", "nmae")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the CTEs ``clean`` and ``meta`` (default parameters, floor variant).

BACKTEST_SCORED_SQL_TEMPLATE = """
SELECT * FROM (
WITH onhour AS (
  SELECT * FROM clean WHERE source = 'train' AND "timestamp" = date_trunc('hour', "timestamp")
), cut AS (
  SELECT series_id, CAST(CAST(min("timestamp") AS DATE) + INTERVAL {history_days} DAY AS TIMESTAMP) AS cutoff
  FROM onhour GROUP BY series_id
), e AS (
  SELECT o.series_id, o."timestamp", o.consumption, m.surface,
    CAST(dayofweek(o."timestamp") + 1 AS INTEGER) AS weekday, CAST(hour(o."timestamp") AS INTEGER) AS hour,
    CAST(coalesce(CASE dayofweek(o."timestamp") + 1 WHEN 1 THEN m.sunday_off WHEN 2 THEN m.monday_off
      WHEN 3 THEN m.tuesday_off WHEN 4 THEN m.wednesday_off WHEN 5 THEN m.thursday_off
      WHEN 6 THEN m.friday_off WHEN 7 THEN m.saturday_off END, FALSE) AS INTEGER) AS offday,
    CAST(month(o."timestamp") * 100 + day(o."timestamp") IN (101, 1224, 1225) AS INTEGER) AS is_holiday,
    c.cutoff
  FROM onhour o JOIN cut c ON o.series_id = c.series_id LEFT JOIN meta m ON o.series_id = m.series_id
), h AS (SELECT * FROM e WHERE "timestamp" < cutoff),
z AS (
  SELECT series_id, "timestamp" AS timestamp2, surface, weekday, hour, offday, is_holiday, consumption AS actual
  FROM e WHERE "timestamp" >= cutoff AND "timestamp" < cutoff + INTERVAL {horizon_days} DAY
    AND consumption IS NOT NULL
), l AS (
  SELECT z.*, wh.v AS mean_consum_wh, oh.v AS mean_consum_offh, hh.v AS mean_consum_h, lo.v AS min_consum,
    sf.v AS mean_consum_sf
  FROM z
  LEFT JOIN (SELECT series_id, weekday, hour, avg(consumption) AS v FROM h GROUP BY ALL) wh
    ON z.series_id = wh.series_id AND z.weekday = wh.weekday AND z.hour = wh.hour
  LEFT JOIN (SELECT series_id, offday, hour, avg(consumption) AS v FROM h GROUP BY ALL) oh
    ON z.series_id = oh.series_id AND z.offday = oh.offday AND z.hour = oh.hour
  LEFT JOIN (SELECT series_id, hour, avg(consumption) AS v FROM h GROUP BY ALL) hh
    ON z.series_id = hh.series_id AND z.hour = hh.hour
  LEFT JOIN (SELECT series_id, min(consumption) AS v FROM h WHERE offday = 0 GROUP BY ALL) lo
    ON z.series_id = lo.series_id
  LEFT JOIN (SELECT surface, offday, avg(consumption) AS v FROM h GROUP BY ALL) sf
    ON z.surface IS NOT DISTINCT FROM sf.surface AND z.offday = sf.offday
), f AS (
  SELECT series_id, surface, actual,
    coalesce(mean_consum_wh, mean_consum_offh, {tier3}, mean_consum_sf) AS forecast,
    CASE WHEN mean_consum_wh IS NOT NULL THEN 1 WHEN mean_consum_offh IS NOT NULL THEN 2
      WHEN {tier3} IS NOT NULL THEN 3 WHEN mean_consum_sf IS NOT NULL THEN 4 END AS tier
  FROM l
)
SELECT series_id, surface, tier, forecast, actual, avg(actual) OVER (PARTITION BY series_id) AS m FROM f
) s
"""

_TERM = "CASE WHEN m <> 0 THEN abs(forecast - actual) / m END"


def backtest_nmae_sql(variant: str = "floor", history_days: int = 7, horizon_days: int = 7) -> str:
    scored = BACKTEST_SCORED_SQL_TEMPLATE.format(
        history_days=history_days, horizon_days=horizon_days, tier3=TIER3_SQL[variant]
    )
    return f"""
SELECT '{variant}' AS variant, count(*) AS scored_rows,
  CASE WHEN count({_TERM}) = count(*) THEN avg({_TERM}) END AS nmae
FROM ({scored}) s
"""


def backtest_by_surface_sql(variant: str = "floor", history_days: int = 7, horizon_days: int = 7) -> str:
    scored = BACKTEST_SCORED_SQL_TEMPLATE.format(
        history_days=history_days, horizon_days=horizon_days, tier3=TIER3_SQL[variant]
    )
    return f"""
SELECT '{variant}' AS variant, surface, count(DISTINCT series_id) AS series, count(*) AS scored_rows,
  CASE WHEN count({_TERM}) = count(*) THEN avg({_TERM}) END AS nmae
FROM ({scored}) s GROUP BY surface
"""


PROFILE_BACKTEST_NMAE_SQL = backtest_nmae_sql("floor")
BACKTEST_BY_SURFACE_SQL = backtest_by_surface_sql("floor")
BACKTEST_VARIANTS_SQL = "\nUNION ALL\n".join(backtest_nmae_sql(v) for v in ("baseline", "floor", "scaled"))
