"""A range for every forecast hour, from how far backtest forecasts of the same kind were off.

A forecast from the series' own weekday-hour mean is far surer than one from its size class. The
backtest gives the ratio of actual to forecast consumption for each tier of the profile ladder; the
range runs from its lowest tenth to its highest, and so is meant to hold four hours in five.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.functions.quantiles import exact_quantiles


def tier_errors(scored: DataFrame) -> DataFrame:
    """``tier, lo, hi``: the ratio of actual to forecast at positions ceil(n / 10) and ceil(9 n / 10)."""
    ratios = scored.filter(F.col("forecast") > 0).select("tier", (F.col("actual") / F.col("forecast")).alias("ratio"))
    return exact_quantiles(ratios, ["tier"], "ratio", {"lo": lambda n: F.ceil(n / 10), "hi": lambda n: F.ceil(9 * n / 10)}).drop("n")


def forecast_intervals(hourly: DataFrame, scored: DataFrame) -> DataFrame:
    """``low`` and ``high`` of every forecast hour; null without a positive forecast or a ratio of its tier."""
    # One row per tier, of which there are four.
    found = hourly.join(F.broadcast(tier_errors(scored)), "tier", "left")
    bound = lambda ratio: F.when(F.col("consumption") > 0, F.col("consumption") * F.col(ratio))
    return found.select("pred_id", "series_id", "timestamp2", "tier", "consumption", bound("lo").alias("low"), bound("hi").alias("high"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB). ``{hourly}`` and ``{scored}`` are queries.

FORECAST_INTERVALS_SQL = """
WITH placed AS (
  SELECT tier, actual / forecast AS ratio, row_number() OVER (PARTITION BY tier ORDER BY actual / forecast) AS pos,
    count(*) OVER (PARTITION BY tier) AS n
  FROM ({scored}) s WHERE forecast > 0
), bounds AS (
  SELECT tier, max(ratio) FILTER (WHERE pos = (n + 9) // 10) AS lo, max(ratio) FILTER (WHERE pos = (9 * n + 9) // 10) AS hi
  FROM placed GROUP BY tier
)
SELECT h.pred_id, h.series_id, h.timestamp2, h.tier, h.consumption,
  CASE WHEN h.consumption > 0 THEN h.consumption * lo END AS low, CASE WHEN h.consumption > 0 THEN h.consumption * hi END AS high
FROM ({hourly}) h LEFT JOIN bounds b ON h.tier = b.tier
"""
