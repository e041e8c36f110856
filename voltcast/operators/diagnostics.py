"""Diagnostics of history, horizon and forecasts: the tables behind the analysis' plots.

Each function returns a DataFrame; nothing is collected. Histograms and smoothing are restated as
aggregations (equal-width bins, a range window over temperature bins) rather than plot calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltcast.functions.aggregates import safe_ratio, strict_avg
from voltcast.functions.histogram import equal_width_histogram
from voltcast.operators.profiles import daily_totals_mean
from voltcast.sources.schemas import DAYOFF_COLUMNS


def series_span(readings: DataFrame) -> DataFrame:
    """First and last timestamp of each series and the whole seconds between them."""
    g = readings.groupBy("series_id").agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return g.withColumn("span_seconds", F.timestamp_diff("SECOND", F.col("first_ts"), F.col("last_ts")).cast("long"))


def history_count(history_clean: DataFrame) -> DataFrame:
    """``series_id, data_count``: cleaned history rows per series, null consumption included."""
    return history_clean.groupBy("series_id").agg(F.count(F.lit(1)).alias("data_count"))


def horizon_count(requests: DataFrame) -> DataFrame:
    """``series_id, to_pred, pred_type``: hours that valid requests cover and the alphabetically first window."""
    return requests.filter("valid").groupBy("series_id").agg(
        F.sum("hours").alias("to_pred"), F.min("prediction_window").alias("pred_type")
    )


def horizon_ratio(data_count: DataFrame, pred_count: DataFrame) -> DataFrame:
    """Hours to predict per hour of history, for series with history."""
    return data_count.join(pred_count, "series_id", "left").select(
        "series_id", "data_count", "to_pred", "pred_type", safe_ratio("to_pred", "data_count").alias("ratio")
    )


def ratio_by_window(ratios: DataFrame) -> DataFrame:
    """Strict mean ratio and series count per window type; a null window type is a group."""
    return ratios.groupBy("pred_type").agg(strict_avg("ratio").alias("ratio"), F.count(F.lit(1)).alias("count"))


def ratio_histogram(ratios: DataFrame, bins: int = 100) -> DataFrame:
    """Equal-width histogram of the ratio per window type (at most three window types)."""
    rows = ratios.filter(F.col("pred_type").isNotNull() & F.col("ratio").isNotNull())
    return equal_width_histogram(rows, "ratio", bins, ["pred_type"])


def segment_daily_mean(train: DataFrame, meta: DataFrame, surface: str = "xx-large") -> DataFrame:
    """Average daily consumption of every training series of one size class, with its meta.

    ``train`` are cleaned readings; those of other size classes are dropped before any is summed.
    """
    sites = meta.filter(F.col("surface") == surface)
    own = train.join(sites.select("series_id"), "series_id", "left_semi")
    means = daily_totals_mean(own.withColumn("day", F.dayofmonth("timestamp")), "avg_wk_consum")
    return means.join(sites.select("series_id", "surface", "base_temperature", *DAYOFF_COLUMNS), "series_id")


def daily_mean_histogram(segment_means: DataFrame, bins: int = 20) -> DataFrame:
    return equal_width_histogram(segment_means, "avg_wk_consum", bins)


def temperature_response(history: DataFrame, k: int = 2) -> DataFrame:
    """Mean consumption per (surface, whole-degree temperature bin), smoothed over +-k bins.

    The smoothing window runs over the aggregated bins (a few hundred rows per size class), so
    no raw reading is ever gathered into one task.
    """
    rows = history.filter(F.col("consumption").isNotNull() & F.col("temperature").isNotNull())
    binned = rows.groupBy("surface", F.floor("temperature").cast("int").alias("temperature_bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("consumption").alias("_total")
    )
    w = Window.partitionBy("surface").orderBy("temperature_bin").rangeBetween(-k, k)
    return binned.select(
        "surface",
        "temperature_bin",
        "n",
        (F.col("_total") / F.col("n")).alias("mean"),
        (F.sum("_total").over(w) / F.sum("n").over(w)).alias("smoothed"),
    )


def dayoff_pattern(readings: DataFrame, meta: DataFrame) -> DataFrame:
    """Parsed day-off flags of every series with history; all null without a meta row."""
    ids = readings.select("series_id").distinct()
    return ids.join(meta.select("series_id", *DAYOFF_COLUMNS), "series_id", "left")


def seeded_digest(seed: int, *parts) -> F.Column:
    """Lower-case hex md5 of ``seed`` and the parts joined by the separator given first."""
    sep, *cols = parts
    return F.md5(F.concat_ws(sep, F.lit(str(seed)), *[F.col(c).cast("string") if isinstance(c, str) else c for c in cols]))


def sample_series(forecast: DataFrame, seed: int = 12345) -> DataFrame:
    """One series picked at random under ``seed``: least md5 of ``seed:series_id``.

    A seeded digest of the key, not ``rand``, so the choice does not depend on partitioning.
    """
    ids = forecast.select("series_id").distinct()
    return (
        ids.withColumn("_digest", seeded_digest(seed, ":", "series_id"))
        .orderBy("_digest", "series_id")
        .limit(1)
        .select("series_id")
    )


def series_label(pred_count: DataFrame, meta: DataFrame) -> DataFrame:
    """``series_id, label``: id, window type, surface and base temperature, comma-joined, NA for null."""
    parts = ["series_id", "pred_type", "surface", "base_temperature"]
    j = pred_count.select("series_id", "pred_type").join(meta.select("series_id", "surface", "base_temperature"), "series_id", "left")
    return j.select("series_id", F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("NA")) for c in parts]).alias("label"))


def compare_forecasts(
    history_clean: DataFrame,
    forecast_1: DataFrame,
    forecast_2: DataFrame,
    pred_count: DataFrame,
    meta: DataFrame,
    series_id: int | None = None,
) -> DataFrame:
    """Each series' history beside two hourly forecasts, labelled, in one long table."""
    labels = series_label(pred_count, meta)
    if series_id is not None:
        labels = labels.filter(F.col("series_id") == series_id)
    hist = history_clean.select("series_id", F.lit("history").alias("source"), "timestamp", "consumption")
    f1 = forecast_1.select("series_id", F.lit("forecast_1").alias("source"), F.col("timestamp2").alias("timestamp"), "consumption")
    f2 = forecast_2.select("series_id", F.lit("forecast_2").alias("source"), F.col("timestamp2").alias("timestamp"), "consumption")
    rows = hist.unionByName(f1).unionByName(f2)
    return rows.join(labels, "series_id", "inner").select("series_id", "label", "source", "timestamp", "consumption")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB). CTEs: ``clean``, ``history``, ``horizon``, ``meta``, ``enriched``.

SERIES_SPAN_SQL = """
SELECT series_id, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
  (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 1000000 AS span_seconds
FROM clean WHERE source = 'train' GROUP BY series_id
"""
HISTORY_COUNT_SQL = "SELECT series_id, count(*) AS data_count FROM clean WHERE source = 'history' GROUP BY series_id"
HORIZON_COUNT_SQL = "SELECT series_id, count(*) AS to_pred, min(prediction_window) AS pred_type FROM horizon GROUP BY series_id"
HORIZON_RATIO_SQL = f"""
SELECT d.series_id, d.data_count, p.to_pred, p.pred_type, p.to_pred / d.data_count AS ratio
FROM ({HISTORY_COUNT_SQL}) d LEFT JOIN ({HORIZON_COUNT_SQL}) p ON d.series_id = p.series_id
"""
RATIO_BY_WINDOW_SQL = f"""
SELECT pred_type, CASE WHEN count(ratio) = count(*) THEN avg(ratio) END AS ratio, count(*) AS count
FROM ({HORIZON_RATIO_SQL}) r GROUP BY pred_type
"""


def histogram_sql(values_sql: str, value: str, bins: int, group: str | None) -> str:
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group}" if group else ""
    return f"""
SELECT {g}bin, lo + (bin - 1) * ((hi - lo) / {bins}) AS bin_lo, lo + bin * ((hi - lo) / {bins}) AS bin_hi,
  count(*) AS count
FROM (
  SELECT {g}lo, hi,
    CASE WHEN hi = lo THEN 1
         ELSE least(greatest(CAST(ceil((v - lo) / ((hi - lo) / {bins})) AS INTEGER), 1), {bins}) END AS bin
  FROM (SELECT {g}{value} AS v, min({value}) OVER ({part}) AS lo, max({value}) OVER ({part}) AS hi
        FROM ({values_sql}) s WHERE {value} IS NOT NULL) b
) x GROUP BY {g}bin, lo, hi
"""


RATIO_HISTOGRAM_SQL = histogram_sql(
    f"SELECT * FROM ({HORIZON_RATIO_SQL}) r WHERE pred_type IS NOT NULL", "ratio", 100, "pred_type"
)

SEGMENT_DAILY_MEAN_SQL = """
SELECT d.series_id, d.avg_wk_consum, m.surface, m.base_temperature, m.monday_off, m.tuesday_off,
  m.wednesday_off, m.thursday_off, m.friday_off, m.saturday_off, m.sunday_off
FROM (
  SELECT series_id, CASE WHEN count(t) = count(*) THEN avg(t) END AS avg_wk_consum
  FROM (
    SELECT series_id, day, CASE WHEN count(consumption) = count(*) THEN sum(consumption) END AS t
    FROM enriched WHERE source = 'train' AND surface = 'xx-large' GROUP BY series_id, day
  ) x GROUP BY series_id
) d LEFT JOIN meta m ON d.series_id = m.series_id
"""

DAILY_MEAN_HISTOGRAM_SQL = histogram_sql(SEGMENT_DAILY_MEAN_SQL, "avg_wk_consum", 20, None)

TEMPERATURE_RESPONSE_SQL = """
SELECT surface, temperature_bin, n, total / n AS mean,
  sum(total) OVER w / sum(n) OVER w AS smoothed
FROM (
  SELECT surface, CAST(floor(temperature) AS INTEGER) AS temperature_bin, count(*) AS n, sum(consumption) AS total
  FROM history WHERE consumption IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
) b
WINDOW w AS (PARTITION BY surface ORDER BY temperature_bin RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)
"""

DAYOFF_PATTERN_SQL = """
SELECT i.series_id, m.monday_off, m.tuesday_off, m.wednesday_off, m.thursday_off, m.friday_off,
  m.saturday_off, m.sunday_off
FROM (SELECT DISTINCT series_id FROM clean WHERE source = 'history') i
LEFT JOIN meta m ON i.series_id = m.series_id
"""

SAMPLE_SERIES_SQL = """
SELECT series_id FROM (SELECT DISTINCT series_id FROM horizon) s
ORDER BY md5('12345:' || CAST(series_id AS VARCHAR)), series_id LIMIT 1
"""

COMPARE_FORECASTS_SQL_TEMPLATE = """
SELECT * FROM (WITH labels AS (
  SELECT p.series_id, concat_ws(',', CAST(p.series_id AS VARCHAR), coalesce(p.pred_type, 'NA'),
    coalesce(m.surface, 'NA'), coalesce(m.base_temperature, 'NA')) AS label
  FROM ({horizon_count}) p LEFT JOIN meta m ON p.series_id = m.series_id
), rows AS (
  SELECT series_id, 'history' AS source, "timestamp", consumption FROM clean WHERE source = 'history'
  UNION ALL SELECT series_id, 'forecast_1', timestamp2, consumption FROM ({f1}) a
  UNION ALL SELECT series_id, 'forecast_2', timestamp2, consumption FROM ({f2}) b
)
SELECT r.series_id, l.label, r.source, r."timestamp", r.consumption
FROM rows r JOIN labels l ON r.series_id = l.series_id) compared
"""
