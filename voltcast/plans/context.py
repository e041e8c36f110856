"""A lazy view of one data folder: raw tables and the cleaned and derived DataFrames built on them.

Properties only build (and memoise) logical plans, so a report that needs the cleaned history
never scans the training readings. The one exception is :attr:`Workspace.profiles`, which counts
the distinct size classes of meta (a small job) to decide whether their profile may be broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from voltcast.operators import enrich, ingest, plausible
from voltcast.operators.forecast import Profiles, hourly_forecast, size_classes_are_few
from voltcast.sources.tables import HORIZON_READINGS, RawTables, read_table


class Workspace:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.raw = RawTables.load(spark, folder)

    # -- cleaned inputs ------------------------------------------------------------------------
    @cached_property
    def tagged(self) -> DataFrame:
        """Raw readings of both tables with their source tag."""
        return ingest.tag_readings(self.raw.meter_readings, self.raw.coldstart_readings)

    @cached_property
    def clean(self) -> DataFrame:
        return ingest.latest_readings(self.tagged)

    @cached_property
    def train_tagged(self) -> DataFrame:
        return ingest.tag_readings(self.raw.meter_readings, None)

    @cached_property
    def train_clean(self) -> DataFrame:
        return ingest.clean_readings(self.raw.meter_readings, None)

    @cached_property
    def history_clean(self) -> DataFrame:
        return ingest.clean_readings(None, self.raw.coldstart_readings)

    @cached_property
    def horizon_readings(self) -> DataFrame:
        """Raw readings metered after the forecasts were due; only jobs that score forecasts read them."""
        return read_table(self.spark, self.folder, HORIZON_READINGS)

    @cached_property
    def outcome_clean(self) -> DataFrame:
        return ingest.latest_readings(ingest.tag_readings(None, None, self.horizon_readings))

    # -- without meter resets and stuck registers ----------------------------------------------
    @cached_property
    def plausible(self) -> DataFrame:
        """Cleaned readings of both tables without implausible ones."""
        return plausible.plausible_readings(self.clean)

    @cached_property
    def train_plausible(self) -> DataFrame:
        return plausible.plausible_readings(self.train_clean)

    @cached_property
    def history_plausible(self) -> DataFrame:
        return plausible.plausible_readings(self.history_clean)

    @cached_property
    def outcome_plausible(self) -> DataFrame:
        return plausible.plausible_readings(self.outcome_clean)

    @cached_property
    def meta(self) -> DataFrame:
        return ingest.parse_meta(self.raw.series_meta)

    @cached_property
    def requests(self) -> DataFrame:
        return ingest.clean_requests(self.raw.forecast_requests)

    # -- enriched ------------------------------------------------------------------------------
    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_readings(self.clean, self.meta)

    @cached_property
    def history(self) -> DataFrame:
        """Enriched short history (source 'history'), the input of every profile."""
        return enrich.enrich_readings(self.history_clean, self.meta)

    @cached_property
    def train(self) -> DataFrame:
        return enrich.enrich_readings(self.train_clean, self.meta)

    @cached_property
    def horizon(self) -> DataFrame:
        return enrich.expand_horizon(self.requests, self.meta)

    # -- forecasts -----------------------------------------------------------------------------
    @cached_property
    def profiles(self) -> Profiles:
        """Profiles of the short history."""
        return Profiles.from_history(self.history, broadcast_size_classes=size_classes_are_few(self.meta))

    def hourly(self, variant: str) -> DataFrame:
        return hourly_forecast(self.horizon, self.profiles, variant)
