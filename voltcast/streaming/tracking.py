"""Track hourly forecasts against the readings that keep arriving after them.

The forecasts are fixed before the stream starts. Running sums per series hold the hours compared,
what was metered, what was forecast and by how much they differed. A correction takes the value it
supersedes back out of the sums, exactly, since they are decimals. As in
:mod:`voltcast.streaming.profile_state`, a batch touches only its own readings and series sums, and
a batch replayed after a stop gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.functions.aggregates import safe_ratio
from voltcast.plans.context import Workspace
from voltcast.sources.schemas import OUTCOME
from voltcast.sources.tables import HORIZON_READINGS
from voltcast.streaming.profile_state import BATCH, TOTAL_TYPE, previous_state, versions_before, winner_change, write_state
from voltcast.streaming.readings import FileFeed, StreamPaths, reading_stream, run_stream
from voltcast.streaming.upsert import append_batch, read_if_exists, shared_dir

SUMS = ("actual", "forecast", "error")
TRACKING_SCHEMA = "series_id long, hours long, actual double, forecast double, nmae double"


def _compared(readings: DataFrame, forecasts: DataFrame, sign: int) -> DataFrame:
    """What readings with a forecast for their instant add to the sums, or take away."""
    value = F.col("consumption")
    both = readings.filter(value.isNotNull() & ~F.isnan(value)).join(forecasts, ["series_id", "timestamp"])
    values = {"actual": value, "forecast": F.col("forecast"), "error": F.abs(F.col("forecast") - value)}
    return both.select(
        "series_id", F.lit(sign).cast("long").alias("hours"), *[(values[n].cast(TOTAL_TYPE) * F.lit(sign)).cast(TOTAL_TYPE).alias(n) for n in SUMS]
    )


def tracking_table(state: DataFrame) -> DataFrame:
    """``series_id, hours, actual, forecast, nmae``; nmae is null if nothing was consumed."""
    # The mean error over the mean consumption: both are over the same hours.
    return state.select("series_id", "hours", F.col("actual").cast("double").alias("actual"), F.col("forecast").cast("double").alias("forecast"), safe_ratio("error", "actual").alias("nmae"))


def apply_tracking_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: StreamPaths, forecasts: DataFrame) -> None:
    """Merge one micro-batch of tagged readings into the sums and rewrite the tracking table."""
    earlier = versions_before(spark, paths.table, batch_id)
    append_batch(batch, paths.table, batch_id)
    latest = spark.read.parquet(f"{paths.table}/{BATCH}={int(batch_id)}")
    new, old = winner_change(earlier.drop(BATCH) if earlier is not None else None, latest)
    rows = _compared(new, forecasts, 1)
    if old is not None:
        rows = rows.unionByName(_compared(old, forecasts, -1))
    previous, slot = previous_state(spark, paths.state, batch_id)
    if previous is not None:
        rows = rows.unionByName(previous)
    state = rows.groupBy("series_id").agg(F.sum("hours").alias("hours"), *[F.sum(n).cast(TOTAL_TYPE).alias(n) for n in SUMS]).filter("hours > 0")
    tracking_table(write_state(spark, state, paths.state, slot, batch_id)).write.mode("overwrite").parquet(paths.profile)


def hourly_forecasts(hourly: DataFrame) -> DataFrame:
    """``series_id, timestamp, forecast``: an hour that two requests cover appears once."""
    known = hourly.filter(F.col("consumption").isNotNull())
    return known.groupBy("series_id", F.col("timestamp2").alias("timestamp")).agg(F.max("consumption").alias("forecast"))


def track_forecasts(
    spark: SparkSession, base: str, hourly: DataFrame, feed: FileFeed, max_files_per_trigger: int | None = None, available_now: bool = True
) -> str:
    """Follow the readings of ``feed`` and keep the tracking table, whose path is returned.

    Everything lies under ``base``. A restart there goes on with the forecasts that the first run wrote.
    """
    paths, written = StreamPaths.under(base), f"{base}/forecasts"
    forecasts = read_if_exists(spark, written)
    if forecasts is None:
        hourly_forecasts(hourly).write.parquet(written)
        forecasts = spark.read.parquet(written)

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_tracking_batch(batch.sparkSession, batch, batch_id, paths, forecasts)

    run_stream(reading_stream(spark, feed, OUTCOME, max_files_per_trigger), merge, paths.checkpoint, available_now, "forecast_tracking")
    return paths.profile


# ---- job over a folder of input tables -------------------------------------------------------


def stream_forecast_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings metered after the forecasts were due against the hourly floor forecast."""
    base = shared_dir(spark, "stream_forecast_tracking")
    table = track_forecasts(spark, base, Workspace(spark, folder).hourly("floor"), FileFeed.table(folder, HORIZON_READINGS))
    return spark.read.schema(TRACKING_SCHEMA).parquet(table)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB). ``{outcome}`` are the cleaned readings, ``{hourly}`` the hourly forecast.

FORECAST_TRACKING_SQL = """
SELECT series_id, count(*) AS hours, sum(consumption) AS actual, sum(forecast) AS forecast,
  CASE WHEN sum(consumption) <> 0 THEN sum(abs(forecast - consumption)) / sum(consumption) END AS nmae
FROM ({outcome}) o JOIN (
  SELECT series_id, timestamp2 AS "timestamp", max(consumption) AS forecast FROM ({hourly}) h WHERE consumption IS NOT NULL GROUP BY ALL
) f USING (series_id, "timestamp")
WHERE consumption IS NOT NULL AND source = 'outcome' GROUP BY series_id
"""
