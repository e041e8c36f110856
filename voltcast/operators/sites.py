"""What readings tell about a site: the weekdays it is closed on, and how much less it then uses.

Both start from sums per series and calendar slot, so readings are reduced before site attributes
are joined and a meter with very many readings doesn't gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltcast.functions import calendar as cal
from voltcast.functions.quantiles import exact_quantiles, middle
from voltcast.operators.forecast import DEFAULT_FACTOR, LARGE_FACTOR, LARGE_SURFACES
from voltcast.sources.schemas import DAYOFF_COLUMNS

# A weekday counts as closed if its consumption is below this share of the busiest weekday's.
CLOSED_SHARE = 0.7


def observed_dayoffs(plausible: DataFrame, meta: DataFrame, share: float = CLOSED_SHARE) -> DataFrame:
    """Per (source, series_id, weekday) its mean consumption outside holidays, whether that looks
    like a closed day, what meta declares, and ``dayoff``: the declaration, or else the observation.

    Without readings on all seven weekdays nothing can be told, and ``observed`` is null.
    """
    rows = plausible.filter(F.col("consumption").isNotNull() & (cal.holiday_flag("timestamp") == 0))
    levels = rows.groupBy("source", "series_id", cal.weekday("timestamp").alias("weekday")).agg(F.avg("consumption").alias("level"))
    week = Window.partitionBy("source", "series_id")
    top = F.max("level").over(week)
    observed = F.when((F.count(F.lit(1)).over(week) == 7) & (top > 0), F.col("level") < share * top)
    mon, tue, wed, thu, fri, sat, sun = DAYOFF_COLUMNS
    declared = F.element_at(F.array(sun, mon, tue, wed, thu, fri, sat), F.col("weekday"))
    return (
        levels.withColumn("observed", observed)
        .join(meta.select("series_id", *DAYOFF_COLUMNS), "series_id", "left")
        .withColumn("declared", declared)
        .select("source", "series_id", "weekday", "level", "observed", "declared", F.coalesce("declared", "observed").alias("dayoff"))
    )


def dayoff_factors(train_plausible: DataFrame, meta: DataFrame) -> DataFrame:
    """Per size class and hour, the median over series of working-day to day-off consumption,
    beside the fixed factor that the size-scaled forecast uses."""
    slots = train_plausible.groupBy("series_id", cal.weekday("timestamp").alias("weekday"), cal.hour("timestamp").alias("hour")).agg(
        F.sum("consumption").alias("total"), F.count("consumption").alias("values")
    )
    sites = slots.join(meta.select("series_id", "surface", *DAYOFF_COLUMNS), "series_id", "left")
    off = cal.offday_flag("weekday", DAYOFF_COLUMNS) == 1

    def mean(days) -> F.Column:
        return F.try_divide(F.sum(F.when(days, F.col("total"))), F.sum(F.when(days, F.col("values"))))

    ratios = (
        sites.groupBy("series_id", "surface", "hour")
        .agg(mean(~off).alias("working"), mean(off).alias("closed"))
        .filter((F.col("working") > 0) & (F.col("closed") > 0))
        .select("surface", "hour", (F.col("working") / F.col("closed")).alias("ratio"))
    )
    fixed = F.when(F.col("surface").isin(*LARGE_SURFACES), LARGE_FACTOR).otherwise(DEFAULT_FACTOR)
    return exact_quantiles(ratios, ["surface", "hour"], "ratio", {"factor": middle}).select(
        "surface", "hour", F.col("n").alias("series"), "factor", fixed.alias("fixed_factor")
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the CTEs ``sound`` (enriched plausible readings) and ``meta``.

OBSERVED_DAYOFFS_SQL = """
WITH levels AS (
  SELECT source, series_id, weekday, avg(consumption) AS level
  FROM sound WHERE consumption IS NOT NULL AND is_holiday = 0 GROUP BY ALL
), judged AS (
  SELECT *, CASE WHEN count(*) OVER w = 7 AND max(level) OVER w > 0 THEN level < 0.7 * max(level) OVER w END AS observed
  FROM levels WINDOW w AS (PARTITION BY source, series_id)
), flags AS (
  SELECT series_id, unnest([sunday_off, monday_off, tuesday_off, wednesday_off, thursday_off, friday_off, saturday_off]) AS declared,
    unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday
  FROM meta
)
SELECT j.source, j.series_id, j.weekday, j.level, j.observed, f.declared, coalesce(f.declared, j.observed) AS dayoff
FROM judged j LEFT JOIN flags f ON j.series_id = f.series_id AND j.weekday = f.weekday
"""

DAYOFF_FACTORS_SQL = """
WITH ratios AS (
  SELECT series_id, surface, hour,
    avg(consumption) FILTER (WHERE offday = 0) / nullif(avg(consumption) FILTER (WHERE offday = 1), 0) AS ratio
  FROM sound WHERE source = 'train' GROUP BY ALL
  HAVING avg(consumption) FILTER (WHERE offday = 0) > 0 AND avg(consumption) FILTER (WHERE offday = 1) > 0
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY surface, hour ORDER BY ratio) AS pos, count(*) OVER (PARTITION BY surface, hour) AS n
  FROM ratios
)
SELECT surface, hour, n AS series, ratio AS factor,
  CAST(CASE WHEN surface IN ('x-large', 'xx-large') THEN 2 ELSE 1.2 END AS DOUBLE) AS fixed_factor
FROM placed WHERE pos = (n + 1) // 2
"""
