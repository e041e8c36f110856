"""Runnable jobs over a folder of input tables: ``job(spark, folder) -> DataFrame``.

Each job reads ``meter_readings``, ``coldstart_readings``, ``series_meta`` and
``forecast_requests`` (``<folder>/<name>.parquet``) as needed and returns its result lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.operators import analogs as A
from voltcast.operators import backtest as B
from voltcast.operators import diagnostics as D
from voltcast.operators import enrich as E
from voltcast.operators import forecast as FC
from voltcast.operators import hourly as H
from voltcast.operators import ingest as I
from voltcast.operators import intervals as IV
from voltcast.operators import plausible as PL
from voltcast.operators import profiles as P
from voltcast.operators import quality as Q
from voltcast.operators import sites as S
from voltcast.plans.context import Workspace
from voltcast.sources.scratch import ScratchTable

# ---- ingest --------------------------------------------------------------------------------


def readings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned readings of both tables: one row per (source, series_id, timestamp)."""
    return Workspace(spark, folder).clean


def meta_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Site attributes with parsed boolean day-off flags."""
    return Workspace(spark, folder).meta


def requests_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests with ``valid`` and ``hours``."""
    return Workspace(spark, folder).requests


def enrich_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned readings with meta, calendar parts, ``offday`` and ``is_holiday``."""
    return Workspace(spark, folder).enriched


def expand_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested hour of every valid request."""
    return Workspace(spark, folder).horizon


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of every distinct reading instant."""
    return E.calendar_features(Workspace(spark, folder).tagged)


# ---- profiles ------------------------------------------------------------------------------


def _cube(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_cube(Workspace(spark, folder).history)


def _calendar_history(spark: SparkSession, folder: str) -> DataFrame:
    """The short history for profiles that need no site attributes."""
    return E.with_calendar(Workspace(spark, folder).history_clean)


def _calendar_cube(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_cube(_calendar_history(spark, folder), ("series_id", "weekday", "hour", "is_holiday"))


def profile_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_weekday_hour(_calendar_cube(spark, folder))


def profile_hour(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_hour(_calendar_cube(spark, folder))


def profile_offday_hour(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_offday_hour(_cube(spark, folder))


def profile_surface(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_surface(_cube(spark, folder))


def profile_holiday(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_holiday(_calendar_cube(spark, folder))


def workday_minimum(spark: SparkSession, folder: str) -> DataFrame:
    return P.workday_minimum(_cube(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.segment_summary(Workspace(spark, folder).history)


def series_weekday_mean(spark: SparkSession, folder: str) -> DataFrame:
    return P.series_weekday_mean(_calendar_history(spark, folder))


def series_daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    return P.series_daily_mean(_calendar_history(spark, folder))


def hour_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.hour_summary(_calendar_history(spark, folder))


# ---- forecasts -----------------------------------------------------------------------------


def hourly_forecast_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return Workspace(spark, folder).hourly("baseline")


def hourly_forecast_floor(spark: SparkSession, folder: str) -> DataFrame:
    return Workspace(spark, folder).hourly("floor")


def hourly_forecast_scaled(spark: SparkSession, folder: str) -> DataFrame:
    return Workspace(spark, folder).hourly("scaled")


def holiday_override_forecast(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return FC.holiday_override(ws.hourly("floor"), ws.profiles.holi)


def _submission(spark: SparkSession, folder: str, variant: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return FC.submission(ws.requests, ws.hourly(variant))


def baseline_forecast_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Request totals of the plain profile ladder."""
    return _submission(spark, folder, "baseline")


def floor_forecast_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Request totals of the floor ladder, in the request layout."""
    return _submission(spark, folder, "floor")


def scaled_forecast_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Request totals of the size-scaled ladder, in the request layout."""
    return _submission(spark, folder, "scaled")


def variant_totals(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return FC.variant_totals(ws.requests, ws.horizon, ws.profiles)


def forecast_tier_mix(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return FC.tier_mix(ws.horizon, ws.profiles)


def forecast_holiday_summary(spark: SparkSession, folder: str) -> DataFrame:
    return FC.forecast_holiday_summary(Workspace(spark, folder).hourly("floor"))


def unseen_offday_series(spark: SparkSession, folder: str) -> DataFrame:
    return FC.unseen_offday_series(Workspace(spark, folder).hourly("baseline"))


# ---- diagnostics ---------------------------------------------------------------------------


def series_span(spark: SparkSession, folder: str) -> DataFrame:
    # Resent and corrected readings repeat an instant, so the span needs no cleaning.
    return D.series_span(Workspace(spark, folder).raw.meter_readings)


def history_count(spark: SparkSession, folder: str) -> DataFrame:
    return D.history_count(Workspace(spark, folder).history_clean)


def horizon_count(spark: SparkSession, folder: str) -> DataFrame:
    return D.horizon_count(Workspace(spark, folder).requests)


def _horizon_ratio(ws: Workspace) -> DataFrame:
    return D.horizon_ratio(D.history_count(ws.history_clean), D.horizon_count(ws.requests))


def horizon_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _horizon_ratio(Workspace(spark, folder))


def ratio_by_window(spark: SparkSession, folder: str) -> DataFrame:
    return D.ratio_by_window(_horizon_ratio(Workspace(spark, folder)))


def ratio_histogram(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    return D.ratio_histogram(_horizon_ratio(Workspace(spark, folder)), bins)


def segment_daily_mean(spark: SparkSession, folder: str, surface: str = "xx-large") -> DataFrame:
    ws = Workspace(spark, folder)
    # Readings of other size classes needn't be cleaned.
    own = ws.train_tagged.join(ws.meta.filter(F.col("surface") == surface).select("series_id"), "series_id", "left_semi")
    return D.segment_daily_mean(I.latest_readings(own), ws.meta, surface)


def daily_mean_histogram(spark: SparkSession, folder: str, surface: str = "xx-large", bins: int = 20) -> DataFrame:
    return D.daily_mean_histogram(segment_daily_mean(spark, folder, surface), bins)


def temperature_response(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    return D.temperature_response(Workspace(spark, folder).history, k)


def dayoff_pattern(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return D.dayoff_pattern(ws.raw.coldstart_readings, ws.meta)


def sample_series(spark: SparkSession, folder: str, seed: int = 12345) -> DataFrame:
    return D.sample_series(Workspace(spark, folder).hourly("floor"), seed)


def compare_forecasts(spark: SparkSession, folder: str, series_id: int | None = None) -> DataFrame:
    ws = Workspace(spark, folder)
    both = FC.hourly_variants(ws.horizon, ws.profiles)
    return D.compare_forecasts(
        ws.history_clean,
        both.withColumn("consumption", F.col("floor")),
        both.withColumn("consumption", F.col("scaled")),
        D.horizon_count(ws.requests),
        ws.meta,
        series_id,
    )


# ---- backtest ------------------------------------------------------------------------------


def profile_backtest_nmae(
    spark: SparkSession, folder: str, history_days: int = 7, horizon_days: int = 7, variant: str = "floor"
) -> DataFrame:
    """NMAE of a profile variant on training series cut into stand-in history and horizon."""
    ws = Workspace(spark, folder)
    scored = B.backtest_scored(ws.train_tagged, ws.meta, variant, history_days, horizon_days)
    return B.backtest_nmae(scored, variant)


def backtest_by_surface(
    spark: SparkSession, folder: str, history_days: int = 7, horizon_days: int = 7, variant: str = "floor"
) -> DataFrame:
    """The profile backtest error per size class."""
    ws = Workspace(spark, folder)
    scored = B.backtest_scored(ws.train_tagged, ws.meta, variant, history_days, horizon_days)
    return B.backtest_by_surface(scored, variant)


def backtest_variants(spark: SparkSession, folder: str, history_days: int = 7, horizon_days: int = 7) -> DataFrame:
    """Backtest NMAE of the baseline, floor and scaled ladders side by side, to choose a variant."""
    ws = Workspace(spark, folder)
    return B.backtest_variants(ws.train_tagged, ws.meta, history_days, horizon_days)


# ---- data quality --------------------------------------------------------------------------


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return Q.hourly_rollup(Workspace(spark, folder).clean)


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Q.correction_audit(Workspace(spark, folder).tagged)


def readings_quality_summary(spark: SparkSession, folder: str, late_hours: int = 48) -> DataFrame:
    ws = Workspace(spark, folder)
    return Q.readings_quality_summary(ws.tagged, late_hours)


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return Q.history_gaps(Workspace(spark, folder).clean)


def arrival_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return Q.arrival_delay_histogram(Workspace(spark, folder).tagged)


def meta_flag_values(spark: SparkSession, folder: str) -> DataFrame:
    return I.meta_flag_values(Workspace(spark, folder).raw.series_meta)


def series_presence(spark: SparkSession, folder: str) -> DataFrame:
    raw = Workspace(spark, folder).raw
    return Q.series_presence(raw.meter_readings, raw.coldstart_readings, raw.series_meta, raw.forecast_requests)


def request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return Q.request_coverage(ws.requests, ws.meta, ws.history)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, resent rows and superseded rows per reading source."""
    return I.readings_ingest_counts(Workspace(spark, folder).tagged)


def unparsed_flag_texts(spark: SparkSession, folder: str) -> DataFrame:
    return I.unparsed_flag_texts(Workspace(spark, folder).raw.series_meta)


# ---- plausible readings and what they tell -----------------------------------------------------


def implausible_readings(spark: SparkSession, folder: str, factor: float = PL.SPIKE_FACTOR) -> DataFrame:
    """Meter resets and stuck-register readings of all three reading tables."""
    ws = Workspace(spark, folder)
    tagged = I.tag_readings(ws.raw.meter_readings, ws.raw.coldstart_readings, ws.horizon_readings)
    return PL.implausible_readings(I.latest_readings(tagged), factor)


def clean_hourly_series(spark: SparkSession, folder: str, max_gap: int = H.MAX_GAP) -> DataFrame:
    """A row for every hour of every series, short gaps filled."""
    return H.complete_hours(Q.hourly_rollup(Workspace(spark, folder).plausible), max_gap)


def observed_dayoffs(spark: SparkSession, folder: str, share: float = S.CLOSED_SHARE) -> DataFrame:
    """The weekdays on which each site's readings show it closed, beside what its meta declares."""
    ws = Workspace(spark, folder)
    return S.observed_dayoffs(ws.plausible, ws.meta, share)


def dayoff_factors(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each size class uses on working days than on days off, per hour."""
    ws = Workspace(spark, folder)
    return S.dayoff_factors(ws.train_plausible, ws.meta)


def forecast_intervals(spark: SparkSession, folder: str, history_days: int = 2, horizon_days: int = 7) -> DataFrame:
    """The hourly floor forecast with a range from backtest errors at the same tier."""
    ws = Workspace(spark, folder)
    scored = B.backtest_scored(ws.train_tagged, ws.meta, "floor", history_days, horizon_days)
    return IV.forecast_intervals(ws.hourly("floor"), scored)


def analog_forecast_submission(spark: SparkSession, folder: str, k: int = A.NEIGHBOURS) -> DataFrame:
    """Request totals forecast from the training sites shaped most like each new site."""
    ws = Workspace(spark, folder)
    # Judging readings takes several passes over them; cleaning them each time would cost more than writing them once.
    written = ScratchTable(spark, "readings")
    readings = written.replace(ws.clean.select("source", "series_id", "timestamp", "consumption"))
    forecast = analog_submission(ws, PL.plausible_readings(readings), k)
    written.drop()
    return forecast


def analog_submission(ws: Workspace, plausible: DataFrame, k: int = A.NEIGHBOURS) -> DataFrame:
    """The same from readings judged before, which aren't needed afterwards."""
    levels = A.analog_levels(A.site_profiles(plausible, ws.meta), k)
    return FC.submission(ws.requests, A.analog_forecast(ws.hourly("floor"), levels))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"DataFrame", "SparkSession", "F", "Workspace"}]
