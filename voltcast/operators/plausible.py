"""Readings that a meter reset or a stuck register has spoilt.

A negative consumption is a reset. One far above the series' typical consumption is a spike: a stuck
register reports some thousand times the real value, and a single such reading outweighs weeks of
others in a mean or a squared error. ``typical`` is the median of the series' positive values, which
such readings don't move.

Each source is judged by its own readings, so a forecast never depends on what was metered later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcast.functions.quantiles import exact_quantiles, middle

SPIKE_FACTOR = 100.0


def typical_consumption(clean: DataFrame) -> DataFrame:
    """``source, series_id, typical``, for series with a positive value."""
    positive = clean.filter(F.col("consumption") > 0)
    return exact_quantiles(positive, ["series_id", "source"], "consumption", {"typical": middle}).select("source", "series_id", "typical")


def _reason(factor: float) -> Column:
    value = F.col("consumption")
    known = value.isNotNull() & ~F.isnan(value)
    return F.when(known & (value < 0), "negative").when(known & (value > factor * F.col("typical")), "spike")


def judged_readings(clean: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """``clean`` with ``typical`` and ``reason``: 'negative', 'spike', or null for a plausible reading.

    Null, NaN and zero consumption are plausible: nothing was metered, or nothing was used.
    """
    # A key of its own: later steps by series or hour then deal the rows anew instead of staying with how the
    # join dealt them, where a feeder meter with a tenth of all readings would lie in one task.
    site = F.when(F.col("series_id").isNotNull(), F.struct("source", "series_id")).alias("_site")
    judged = clean.select("*", site).join(typical_consumption(clean).select(site, "typical"), "_site", "left")
    return judged.select(*clean.columns, "typical").withColumn("reason", _reason(factor))


def implausible_readings(clean: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """The readings to quarantine, their consumption unchanged."""
    judged = judged_readings(clean, factor).filter(F.col("reason").isNotNull())
    return judged.select("source", "series_id", "timestamp", "consumption", "typical", "reason")


def plausible_readings(clean: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """All other readings, with the columns of ``clean``."""
    return judged_readings(clean, factor).filter(F.col("reason").isNull()).select(*clean.columns)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB). ``{clean}`` is a query of cleaned readings.

JUDGED_READINGS_SQL = """
SELECT c.*, t.typical,
  CASE WHEN consumption < 0 THEN 'negative'
       WHEN NOT isnan(consumption) AND consumption > 100 * typical THEN 'spike' END AS reason
FROM ({clean}) c LEFT JOIN (
  SELECT source, series_id, consumption AS typical
  FROM (
    SELECT source, series_id, consumption,
      row_number() OVER (PARTITION BY source, series_id ORDER BY consumption) AS pos,
      count(*) OVER (PARTITION BY source, series_id) AS n
    FROM ({clean}) p WHERE consumption > 0 AND NOT isnan(consumption)
  ) o WHERE pos = (n + 1) // 2
) t ON c.source = t.source AND c.series_id = t.series_id
"""
