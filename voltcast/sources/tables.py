"""Readers for the input tables.

Every reader takes a path (or a folder holding ``<name>.parquet``) and reads with the declared
schema, so Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voltcast.sources.schemas import META_SCHEMA, READINGS_SCHEMA, REQUESTS_SCHEMA

METER_READINGS = "meter_readings"
COLDSTART_READINGS = "coldstart_readings"
SERIES_META = "series_meta"
FORECAST_REQUESTS = "forecast_requests"
HORIZON_READINGS = "horizon_readings"

_SCHEMAS = {
    METER_READINGS: READINGS_SCHEMA,
    COLDSTART_READINGS: READINGS_SCHEMA,
    SERIES_META: META_SCHEMA,
    FORECAST_REQUESTS: REQUESTS_SCHEMA,
    HORIZON_READINGS: READINGS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    """The four raw input tables of one data folder, read lazily."""

    meter_readings: DataFrame
    coldstart_readings: DataFrame
    series_meta: DataFrame
    forecast_requests: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(
            meter_readings=read_table(spark, folder, METER_READINGS),
            coldstart_readings=read_table(spark, folder, COLDSTART_READINGS),
            series_meta=read_table(spark, folder, SERIES_META),
            forecast_requests=read_table(spark, folder, FORECAST_REQUESTS),
        )
