"""Declared schemas of the four input tables.

Reading with a declared schema keeps types stable (no inference pass over the data) and makes a
schema drift in the producer fail loudly at read time instead of silently retyping a column.
"""

from pyspark.sql import types as T

DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

# Raw day-off text columns of site meta, Monday first, as exported.
RAW_DAYOFF_COLUMNS = tuple(f"{d}_is_day_off" for d in DAYS)

# Parsed boolean day-off columns, Monday first.
DAYOFF_COLUMNS = tuple(f"{d}_off" for d in DAYS)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("consumption", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

META_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("surface", T.StringType()),
        T.StructField("base_temperature", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_DAYOFF_COLUMNS]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("pred_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("consumption", T.DoubleType()),
        T.StructField("prediction_window", T.StringType()),
    ]
)

# Output layout of a forecast submission: the request columns, consumption replaced.
SUBMISSION_COLUMNS = ("pred_id", "series_id", "timestamp", "temperature", "consumption", "prediction_window")

CLEAN_READINGS_COLUMNS = (
    "source",
    "row_id",
    "series_id",
    "timestamp",
    "consumption",
    "temperature",
    "received_at",
)

# Source tags of the reading tables: long training history, short history, and what was metered
# after the forecast was due.
TRAIN = "train"
HISTORY = "history"
OUTCOME = "outcome"
