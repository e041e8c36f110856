"""End-to-end jobs that write their results, for scheduled runs.

Each job reads the input tables of ``folder``, runs the same plan as the matching report in
``voltcast.plans.reports`` and writes the result under ``out_dir``. They return small summaries
(counts, paths) for the caller to log; no input rows pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.operators import forecast as FC
from voltcast.operators import ingest as I
from voltcast.operators import plausible as PL
from voltcast.plans import modeling as M
from voltcast.plans import reports as R
from voltcast.plans.context import Workspace
from voltcast.sources.delimited import scored_name, write_delimited


def ingest_readings(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the cleaned readings (Parquet, partitioned by source) and return per-source counts
    of input, resent and superseded rows."""
    ws = Workspace(spark, folder)
    ws.clean.write.mode("overwrite").partitionBy("source").parquet(f"{out_dir}/readings")
    return I.readings_ingest_counts(ws.tagged)


def quarantine_readings(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the cleaned readings of all three tables, implausible ones apart, and return those.

    Both parts lie in ``readings``, split by the folders ``implausible=true`` and ``=false``.
    """
    ws = Workspace(spark, folder)
    clean = I.latest_readings(I.tag_readings(ws.raw.meter_readings, ws.raw.coldstart_readings, ws.horizon_readings))
    judged = PL.judged_readings(clean).withColumn("implausible", F.col("reason").isNotNull())
    judged.write.mode("overwrite").partitionBy("implausible").parquet(f"{out_dir}/readings")
    return spark.read.schema(judged.schema).parquet(f"{out_dir}/readings").filter("implausible")


def ingest_meta(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the parsed meta table and return the flag texts that parsed to null."""
    ws = Workspace(spark, folder)
    ws.meta.write.mode("overwrite").parquet(f"{out_dir}/meta")
    return I.unparsed_flag_texts(ws.raw.series_meta)


def ingest_requests(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write valid requests and, separately, quarantined requests with an unknown window.

    Fails when two different rows share a ``pred_id``. Returns the quarantined rows.
    """
    ws = Workspace(spark, folder)
    requests = ws.requests
    requests.write.mode("overwrite").partitionBy("valid").parquet(f"{out_dir}/requests")
    return spark.read.parquet(f"{out_dir}/requests").filter(~F.col("valid"))


def write_submission(requests: DataFrame, result: DataFrame, out_path: str, quarantine: str | None, single_file: bool) -> str:
    """Write a submission as delimited text in request order, and requests with an unknown window to ``quarantine``."""
    if quarantine is not None:
        requests.filter(~F.col("valid")).drop("valid", "hours").write.mode("overwrite").parquet(quarantine)
    return write_delimited(result.orderBy("pred_id"), out_path, single_file=single_file)


def tree_submission(spark: SparkSession, folder: str, out_dir: str, single_file: bool = False) -> DataFrame:
    """Fit the tree model and write its forecasts and what they rest on under ``out_dir``.

    The forecasts are named after the validation error, so that submissions sort by quality;
    ``importance`` holds the share of each feature and ``quarantine`` the requests with an unknown
    window. Returns ``best_round, validation_mae, path``.
    """
    fit = M.submission_model(spark, folder).fit
    M.feature_importance(spark, folder).write.mode("overwrite").parquet(f"{out_dir}/importance")
    path = f"{out_dir}/{scored_name('trees_', fit.best_score)}"
    write_submission(Workspace(spark, folder).requests, M.gbt_forecast_submission(spark, folder), path, f"{out_dir}/quarantine", single_file)
    return spark.createDataFrame([(fit.best_round, fit.best_score, path)], "best_round int, validation_mae double, path string")


def forecast_submission(
    spark: SparkSession,
    folder: str,
    out_path: str,
    variant: str = "scaled",
    single_file: bool = False,
    quarantine: str | None = None,
) -> str:
    """Forecast every request with a profile variant, or from like sites (``variant="analog"``), and
    write the submission as delimited text. Requests with an unknown window have no forecast; they
    are also written to ``quarantine`` if given.

    The rows are range-sorted by ``pred_id`` and written in parallel, so the part files read in
    name order give the submission in request order. ``single_file=True`` writes one file through
    one task, for small request sets only."""
    ws = Workspace(spark, folder)
    result = R.analog_forecast_submission(spark, folder) if variant == "analog" else FC.submission(ws.requests, ws.hourly(variant))
    return write_submission(ws.requests, result, out_path, quarantine, single_file)
