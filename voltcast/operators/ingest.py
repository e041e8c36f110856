"""Cleaning of the raw input tables.

* Readings: resent rows (exact copies) count once and, per series and instant, the latest arrival
  wins (largest ``received_at``, then largest ``row_id``). Values are never filtered or rounded.
* Meta: the exported day-off texts become booleans by exact match.
* Requests: exact resends count once, unknown windows are kept but marked invalid, and two
  different rows for one ``pred_id`` fail the job.

Scale notes: each cleaning step is a single shuffle on the full natural key. The key of the
readings includes the timestamp, so a meter holding a large share of all rows (a feeder with
sub-hourly reads) spreads over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltcast.functions.flags import parse_flag
from voltcast.sources.schemas import (
    CLEAN_READINGS_COLUMNS,
    DAYOFF_COLUMNS,
    HISTORY,
    OUTCOME,
    RAW_DAYOFF_COLUMNS,
    TRAIN,
)

READING_KEY = ("source", "series_id", "timestamp")

# Request columns besides the key, in table order.
REQUEST_BODY_COLUMNS = ("series_id", "timestamp", "temperature", "consumption", "prediction_window")

# Known forecast windows and the hours each covers.
WINDOW_HOURS = {"hourly": 1, "daily": 24, "weekly": 168}


def tag_readings(train: DataFrame | None, history: DataFrame | None, outcome: DataFrame | None = None) -> DataFrame:
    """Stack the reading tables with a ``source`` column ('train' / 'history' / 'outcome')."""
    parts = []
    if train is not None:
        parts.append(train.withColumn("source", F.lit(TRAIN)))
    if history is not None:
        parts.append(history.withColumn("source", F.lit(HISTORY)))
    if outcome is not None:
        parts.append(outcome.withColumn("source", F.lit(OUTCOME)))
    if not parts:
        raise ValueError("at least one reading table is needed")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*CLEAN_READINGS_COLUMNS)


def latest_arrival_rank() -> Window:
    return Window.partitionBy(*READING_KEY).orderBy(F.col("received_at").desc(), F.col("row_id").desc())


def latest_readings(tagged: DataFrame) -> DataFrame:
    """Keep one row per (source, series_id, timestamp): the latest arrival.

    Spark plans the ``row_number() == 1`` filter as a window group limit, so a partial top-1 runs
    before the shuffle and resent or superseded rows are dropped map-side.
    """
    return (
        tagged.withColumn("_rank", F.row_number().over(latest_arrival_rank()))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def clean_readings(train: DataFrame | None, history: DataFrame | None) -> DataFrame:
    """Cleaned readings of both sources: ``source, row_id, series_id, timestamp, consumption,
    temperature, received_at``, unique on (source, series_id, timestamp)."""
    return latest_readings(tag_readings(train, history))


def counted_versions(tagged: DataFrame) -> DataFrame:
    """Distinct rows with ``copies``, how often each was sent, and ``_rank``, 1 for the one that the
    cleaned table keeps. Copies are counted map-side, before any row is shuffled."""
    distinct = tagged.groupBy(*CLEAN_READINGS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.withColumn("_rank", F.row_number().over(latest_arrival_rank()))


def readings_ingest_counts(tagged: DataFrame) -> DataFrame:
    """Per source: input rows, resent rows (rows minus distinct rows) and superseded rows
    (distinct rows that the cleaned table does not keep)."""
    return counted_versions(tagged).groupBy("source").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("resent_rows"),
        F.count_if(F.col("_rank") > 1).alias("superseded_rows"),
    )


def parse_meta(meta_raw: DataFrame) -> DataFrame:
    """Site attributes with boolean day-off flags ``monday_off`` .. ``sunday_off``."""
    return meta_raw.select(
        "series_id",
        "surface",
        "base_temperature",
        *[parse_flag(raw).alias(parsed) for raw, parsed in zip(RAW_DAYOFF_COLUMNS, DAYOFF_COLUMNS)],
    )


def unparsed_flag_texts(meta_raw: DataFrame) -> DataFrame:
    """Day-off texts that parse to null: ``day, raw, rows``."""
    return meta_flag_values(meta_raw).filter(F.col("parsed").isNull()).drop("parsed")


def meta_flag_values(meta_raw: DataFrame) -> DataFrame:
    """Every (day, raw text) pair that occurs, its row count and what it parses to."""
    stacked = meta_raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(raw.split("_")[0]).alias("day"), F.col(raw).alias("raw"))
                    for raw in RAW_DAYOFF_COLUMNS
                ]
            )
        ).alias("f")
    ).select("f.day", "f.raw")
    return stacked.groupBy("day", "raw").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "parsed", parse_flag("raw")
    )


def window_hours(window: str = "prediction_window"):
    c = F.col(window)
    expr = None
    for name, hours in WINDOW_HOURS.items():
        expr = F.when(c == name, F.lit(hours)) if expr is None else expr.when(c == name, F.lit(hours))
    return expr.cast("int")


def clean_requests(requests_raw: DataFrame) -> DataFrame:
    """Distinct requests with ``valid`` and ``hours``; fails on two different rows for one pred_id.

    One aggregation by ``pred_id`` keeps the least and the greatest row (as structs of the other
    five columns): exact copies make them equal, and any difference is a conflict. Both are
    combined map-side before the shuffle, so however many copies a request has, each task sends
    at most one pair per ``pred_id``.
    """
    body = F.struct(*REQUEST_BODY_COLUMNS)
    pairs = requests_raw.groupBy("pred_id").agg(F.min(body).alias("_lo"), F.max(body).alias("_hi"))
    conflict = F.raise_error(F.concat(F.lit("conflicting rows for pred_id "), F.col("pred_id").cast("string")))
    # As a filter the check also holds for readers that need only some of the columns.
    same = F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.lit(True)).otherwise(conflict.cast("boolean"))
    rows = pairs.filter(same).select("pred_id", "_lo.*")
    hours = window_hours()
    return rows.select(
        "pred_id",
        *REQUEST_BODY_COLUMNS,
        hours.isNotNull().alias("valid"),
        hours.alias("hours"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the test-suite to check the operators above.

TAGGED_READINGS_SQL = """
SELECT 'train' AS source, row_id, series_id, "timestamp", consumption, temperature, received_at
FROM meter_readings
UNION ALL
SELECT 'history' AS source, row_id, series_id, "timestamp", consumption, temperature, received_at
FROM coldstart_readings
"""

CLEAN_READINGS_SQL = f"""
SELECT source, row_id, series_id, "timestamp", consumption, temperature, received_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY source, series_id, "timestamp" ORDER BY received_at DESC, row_id DESC) AS rn
  FROM ({TAGGED_READINGS_SQL}) tagged
) ranked
WHERE rn = 1
"""

PARSED_META_SQL = """
SELECT series_id, surface, base_temperature,
  CASE WHEN monday_is_day_off IN ('True','true','TRUE','T') THEN TRUE
       WHEN monday_is_day_off IN ('False','false','FALSE','F') THEN FALSE END AS monday_off,
  CASE WHEN tuesday_is_day_off IN ('True','true','TRUE','T') THEN TRUE
       WHEN tuesday_is_day_off IN ('False','false','FALSE','F') THEN FALSE END AS tuesday_off,
  CASE WHEN wednesday_is_day_off IN ('True','true','TRUE','T') THEN TRUE
       WHEN wednesday_is_day_off IN ('False','false','FALSE','F') THEN FALSE END AS wednesday_off,
  CASE WHEN thursday_is_day_off IN ('True','true','TRUE','T') THEN TRUE
       WHEN thursday_is_day_off IN ('False','false','FALSE','F') THEN FALSE END AS thursday_off,
  CASE WHEN friday_is_day_off IN ('True','true','TRUE','T') THEN TRUE
       WHEN friday_is_day_off IN ('False','false','FALSE','F') THEN FALSE END AS friday_off,
  CASE WHEN saturday_is_day_off IN ('True','true','TRUE','T') THEN TRUE
       WHEN saturday_is_day_off IN ('False','false','FALSE','F') THEN FALSE END AS saturday_off,
  CASE WHEN sunday_is_day_off IN ('True','true','TRUE','T') THEN TRUE
       WHEN sunday_is_day_off IN ('False','false','FALSE','F') THEN FALSE END AS sunday_off
FROM series_meta
"""

CLEAN_REQUESTS_SQL = """
SELECT DISTINCT pred_id, series_id, "timestamp", temperature, consumption, prediction_window,
  prediction_window IN ('hourly', 'daily', 'weekly') AS valid,
  CAST(CASE prediction_window WHEN 'hourly' THEN 1 WHEN 'daily' THEN 24 WHEN 'weekly' THEN 168 END
       AS INTEGER) AS hours
FROM forecast_requests
"""

META_FLAG_VALUES_SQL = """
WITH stacked AS (
  SELECT 'monday' AS day, monday_is_day_off AS raw FROM series_meta
  UNION ALL SELECT 'tuesday', tuesday_is_day_off FROM series_meta
  UNION ALL SELECT 'wednesday', wednesday_is_day_off FROM series_meta
  UNION ALL SELECT 'thursday', thursday_is_day_off FROM series_meta
  UNION ALL SELECT 'friday', friday_is_day_off FROM series_meta
  UNION ALL SELECT 'saturday', saturday_is_day_off FROM series_meta
  UNION ALL SELECT 'sunday', sunday_is_day_off FROM series_meta
)
SELECT day, raw, count(*) AS rows,
  CASE WHEN raw IN ('True','true','TRUE','T') THEN TRUE
       WHEN raw IN ('False','false','FALSE','F') THEN FALSE END AS parsed
FROM stacked
GROUP BY day, raw
"""

UNPARSED_FLAG_TEXTS_SQL = f"""
SELECT day, raw, rows FROM ({META_FLAG_VALUES_SQL}) v WHERE parsed IS NULL
"""
