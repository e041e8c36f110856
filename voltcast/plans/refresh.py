"""Refresh stored forecast totals as late or corrected history arrives.

The stored table holds one floor-forecast total per request, partitioned into ``buckets`` by
``pred_id``. Applying an arrival batch:

1. merges the batch into the cleaned history (merge-on-read, latest arrival wins) and into the
   profile-cube state, touching only the reading keys of the batch
   (:func:`voltcast.streaming.profile_state.apply_cube_batch`);
2. recomputes every request total from the cube - the size-class profile pools all series, so
   one series' new readings can move another series' forecast. This reads the requests and the
   cube, never the whole history;
3. compares with the stored totals and rewrites only the buckets in which a total changed,
   using dynamic partition overwrite;
4. records the batch number in a log, so a restart skips batches already applied.

Every step is idempotent, so re-running a batch, or restarting after a failure between steps,
leaves the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.operators.enrich import expand_horizon
from voltcast.operators.forecast import Profiles, hourly_forecast, size_classes_are_few, submission
from voltcast.operators.ingest import clean_requests, parse_meta
from voltcast.sources.schemas import HISTORY, SUBMISSION_COLUMNS
from voltcast.sources.tables import COLDSTART_READINGS, FORECAST_REQUESTS, SERIES_META, read_table
from voltcast.streaming.profile_state import apply_cube_batch
from voltcast.streaming.upsert import applied_batches, as_tagged, read_if_exists, record_batch, shared_dir

BUCKET = "bucket"


class ForecastStore:
    """Paths of one refreshed forecast: cleaned history, stored totals and the applied-batch log."""

    def __init__(self, base: str, buckets: int = 16):
        self.history = f"{base}/history"
        self.cube = f"{base}/cube"
        self.totals = f"{base}/totals"
        self.log = f"{base}/applied"
        self.buckets = buckets

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.totals).select(*SUBMISSION_COLUMNS)


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.col("pred_id"), F.lit(buckets)).cast("int"))


def apply_batch(
    spark: SparkSession,
    store: ForecastStore,
    batch_no: int,
    readings: DataFrame,
    meta: DataFrame,
    requests: DataFrame,
) -> bool:
    """Apply one batch of raw cold-start readings; returns False when it was applied before."""
    if batch_no in applied_batches(spark, store.log):
        return False
    cube = apply_cube_batch(spark, as_tagged(readings, HISTORY), batch_no, store.history, store.cube, meta)
    profiles = Profiles.from_cube(cube, broadcast_size_classes=size_classes_are_few(meta))
    hourly = hourly_forecast(expand_horizon(requests, meta), profiles, "floor")
    fresh = _with_bucket(submission(requests, hourly), store.buckets)
    stored = read_if_exists(spark, store.totals)
    if stored is None:
        changed = fresh
    else:
        old = stored.select("pred_id", F.col("consumption").alias("_old"))
        diff = fresh.join(old, "pred_id", "full_outer").filter(~F.col("consumption").eqNullSafe(F.col("_old")))
        buckets = [r[0] for r in diff.select(F.pmod(F.col("pred_id"), F.lit(store.buckets))).distinct().collect()]
        changed = fresh.filter(F.col(BUCKET).isin(buckets)) if buckets else None
    if changed is not None:
        (
            changed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(store.totals)
        )
    record_batch(spark, store.log, batch_no)
    return True


def arrival_batches(readings: DataFrame, batches: int) -> list[DataFrame]:
    """Split readings into ``batches`` consecutive, equal-length ``received_at`` ranges."""
    bounds = readings.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return []
    lo, hi = bounds["lo"], bounds["hi"]
    step = (hi - lo) / batches
    cuts = [lo + step * i for i in range(1, batches)]
    parts = []
    prev = None
    for cut in [*cuts, None]:
        cond = F.lit(True)
        if prev is not None:
            cond = cond & (F.col("received_at") >= F.lit(prev))
        if cut is not None:
            cond = cond & (F.col("received_at") < F.lit(cut))
        parts.append(readings.filter(cond))
        prev = cut
    return parts


def forecast_refresh_upsert(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Feed the cold-start readings of ``folder`` in arrival order, in ``batches`` batches, through
    :func:`apply_batch`, and return the stored totals."""
    store = ForecastStore(shared_dir(spark, "forecast_refresh"))
    meta = parse_meta(read_table(spark, folder, SERIES_META))
    requests = clean_requests(read_table(spark, folder, FORECAST_REQUESTS))
    readings = read_table(spark, folder, COLDSTART_READINGS)
    parts = arrival_batches(readings, batches) or [readings.filter(F.lit(False))]
    for i, part in enumerate(parts):
        apply_batch(spark, store, i, part, meta, requests)
    return store.read(spark)
