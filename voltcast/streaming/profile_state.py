"""Incremental upkeep of the weekday-hour profile while readings and corrections arrive.

The profile is kept as running sums per (series, weekday, hour): the exact decimal total of the
non-null consumption, the number of non-null values and the number of readings. A micro-batch
changes the sums only at the reading keys (series, instant) it touches, so applying it needs:

1. the batch's latest arrival per key;
2. the previous winner of each of those keys, looked up in the earlier batches of the cleaned
   table by a semi join on the batch keys (no dedupe or aggregation of the whole history). The
   lookup is first narrowed to the batch's span of instants, a range filter that reaches the
   Parquet scan; batches are written sorted by instant, so row groups outside it are skipped;
3. the new winner per key, the latest of the two;
4. a signed delta: +1 times the new winner's contribution, -1 times the old winner's. A row
   arriving after its superseding row, or a resent row, wins nowhere and cancels to zero.

The deltas are summed per profile key and added to the previous state version. Totals are
decimals so that subtracting a superseded value is exact: with doubles, removing a stuck-register
reading a thousand times larger than the rest would wipe out the small values' digits.

Each batch's state is computed only from the state before it and the batches before it, so a
replayed batch recomputes the same state. States live in two slots that take turns (see
:func:`previous_state`), so storage stays at two versions however long the stream runs. The
profile table is then the mean of the newest version.

Two steps read history: the lookup of earlier winners, narrowed to the batch's span of instants,
and, for the cube only, the recompute of a minimum whose holder was removed, limited to the
series concerned. Everything else reads and writes data sized by the batch or by the profile (at
most 168 rows per series in the weekday-hour state).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltcast.functions import calendar as C
from voltcast.operators.enrich import enrich_readings
from voltcast.operators.ingest import READING_KEY, latest_readings
from voltcast.operators.profiles import CUBE_KEYS
from voltcast.sources.schemas import CLEAN_READINGS_COLUMNS
from voltcast.streaming.upsert import append_batch, read_if_exists

PROFILE_KEYS = ("series_id", "weekday", "hour")
# Exact running totals: 26 integer and 12 fractional digits.
TOTAL_TYPE = T.DecimalType(38, 12)
BATCH = "batch_id"


def _signed_contributions(rows: DataFrame, keys: dict[str, Column], sign: int) -> DataFrame:
    """Each reading's share of the sums of its group (``keys``), multiplied by ``sign``; the
    reading's value is kept as ``value`` for minima."""
    value = F.col("consumption").cast(TOTAL_TYPE)
    return rows.select(
        *[c.alias(name) for name, c in keys.items()],
        (F.coalesce(value, F.lit(0).cast(TOTAL_TYPE)) * F.lit(sign)).cast(TOTAL_TYPE).alias("total"),
        (F.col("consumption").isNotNull().cast("long") * F.lit(sign)).alias("values"),
        F.lit(sign).cast("long").alias("rows"),
        F.col("consumption").alias("value"),
    )


def winner_change(earlier: DataFrame | None, batch_latest: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``(new, old)``: the winning reading of every key in ``batch_latest`` after the merge, and
    its winner before it among ``earlier`` (all arrivals of earlier batches, or None)."""
    batch_latest = batch_latest.select(*CLEAN_READINGS_COLUMNS)
    if earlier is None:
        return batch_latest, None
    # The span travels as text and is cast back, so no time zone ever shifts it.
    span = batch_latest.agg(
        F.min("timestamp").cast("string").alias("lo"), F.max("timestamp").cast("string").alias("hi")
    ).first()
    if span["lo"] is None:
        return batch_latest, None
    lo, hi = (F.lit(span[k]).cast(batch_latest.schema["timestamp"].dataType) for k in ("lo", "hi"))
    # Only instants within the batch's span can match; the range reaches the Parquet scan.
    candidates = earlier.filter(F.col("timestamp").between(lo, hi))
    keys = batch_latest.select(*READING_KEY)
    old = latest_readings(candidates.select(*CLEAN_READINGS_COLUMNS).join(keys, list(READING_KEY), "left_semi"))
    return latest_readings(old.unionByName(batch_latest)), old


def _delta(new: DataFrame, old: DataFrame | None, keys) -> DataFrame:
    plus = _signed_contributions(new, keys(new), 1)
    return plus if old is None else plus.unionByName(_signed_contributions(old, keys(old), -1))


def _weekday_hour_keys(rows: DataFrame) -> dict[str, Column]:
    return {"series_id": F.col("series_id"), "weekday": C.weekday("timestamp"), "hour": C.hour("timestamp")}


def batch_delta(earlier: DataFrame | None, batch_latest: DataFrame) -> DataFrame:
    """Change of the weekday-hour sums when ``batch_latest`` (one row per reading key) is merged
    into the cleaned readings ``earlier``."""
    new, old = winner_change(earlier, batch_latest)
    return _delta(new, old, _weekday_hour_keys).drop("value")


def apply_delta(previous: DataFrame | None, delta: DataFrame, keys=PROFILE_KEYS) -> DataFrame:
    """The next state: previous sums plus the delta, per group."""
    parts = delta if previous is None else previous.select(*keys, "total", "values", "rows").unionByName(delta)
    return parts.groupBy(*keys).agg(
        F.sum("total").cast(TOTAL_TYPE).alias("total"),
        F.sum("values").alias("values"),
        F.sum("rows").alias("rows"),
    ).filter(F.col("rows") > 0)


def state_means(state: DataFrame) -> DataFrame:
    """``series_id, weekday, hour, mean_consum_wh`` from a state version."""
    return state.select(
        *PROFILE_KEYS,
        F.when(F.col("values") > 0, F.col("total").cast("double") / F.col("values")).alias("mean_consum_wh"),
    )


def versions_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    rows = read_if_exists(spark, path)
    if rows is None:
        return None
    return rows.filter(F.col(BATCH) < F.lit(int(batch_id)))


SLOTS = (0, 1)


def _slot_path(state_path: str, slot: int) -> str:
    return f"{state_path}/slot={slot}"


def _slot_version(spark: SparkSession, state_path: str, slot: int) -> int | None:
    """The batch whose state a slot holds, from the folder listing; no data is read."""
    rows = read_if_exists(spark, _slot_path(state_path, slot))
    if rows is None:
        return None
    marker = f"/{BATCH}="
    found = {int(f.split(marker, 1)[1].split("/", 1)[0]) for f in rows.inputFiles() if marker in f}
    return max(found) if found else None


def previous_state(spark: SparkSession, state_path: str, batch_id: int) -> tuple[DataFrame | None, int]:
    """``(state, slot)``: the newest state written before ``batch_id`` (or None), and the slot
    the state after ``batch_id`` goes to.

    The state lives in two slots that take turns. A batch writes to the slot that does not hold
    its base, so a replayed batch still finds its base, a slot is never read and overwritten by
    the same job, and only two versions are ever stored.
    """
    versions = {k: _slot_version(spark, state_path, k) for k in SLOTS}
    usable = {k: v for k, v in versions.items() if v is not None and v < int(batch_id)}
    if not usable:
        return None, SLOTS[0]
    base = max(usable, key=lambda k: usable[k])
    state = spark.read.parquet(_slot_path(state_path, base)).filter(F.col(BATCH) == F.lit(usable[base])).drop(BATCH)
    return state, SLOTS[1 - base]


def write_state(spark: SparkSession, state: DataFrame, state_path: str, slot: int, batch_id: int) -> DataFrame:
    """Replace the slot's content by ``state`` as the version of ``batch_id`` and read it back."""
    versioned = state.withColumn(BATCH, F.lit(int(batch_id)))
    (
        versioned.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(BATCH)
        .parquet(_slot_path(state_path, slot))
    )
    # An empty state leaves no files to learn the columns from.
    return spark.read.schema(versioned.schema).parquet(_slot_path(state_path, slot)).drop(BATCH)


def apply_profile_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, table: str, state_path: str, profile_path: str
) -> None:
    """Merge one micro-batch of tagged readings into the cleaned table and the profile state,
    then rewrite the profile table. Replaying a batch leaves every table as it was."""
    earlier = versions_before(spark, table, batch_id)
    append_batch(batch, table, batch_id)
    batch_latest = spark.read.parquet(f"{table}/{BATCH}={int(batch_id)}")
    delta = batch_delta(earlier.drop(BATCH) if earlier is not None else None, batch_latest)
    previous, slot = previous_state(spark, state_path, batch_id)
    written = write_state(spark, apply_delta(previous, delta), state_path, slot, batch_id)
    state_means(written).write.mode("overwrite").parquet(profile_path)


# ---- the profile cube behind the forecast ---------------------------------------------------

# Cube cells are keyed by these columns; the size class is a function of the series, so joins
# between cells use them alone and never compare a null size class.
CELL_KEYS = ("series_id", "weekday", "hour", "offday", "is_holiday")


def cube_step(
    earlier: DataFrame | None,
    batch_latest: DataFrame,
    meta: DataFrame,
    previous: DataFrame | None,
    table_rows: DataFrame,
) -> DataFrame:
    """The next profile-cube state (``CUBE_KEYS`` with exact ``total``, ``values``, ``rows`` and
    ``lowest``) after merging ``batch_latest``.

    ``table_rows`` are all arrivals of the cleaned table including this batch. Sums and counts
    move by the signed deltas. A cell's minimum is the lesser of its previous minimum and the
    values added, unless a removed winner held the previous minimum; only such cells are
    recomputed, from the latest rows of their series.
    """
    new, old = winner_change(earlier, batch_latest)
    enriched_new = enrich_readings(new, meta)
    enriched_old = enrich_readings(old, meta) if old is not None else None
    delta = _delta(enriched_new, enriched_old, lambda rows: {k: F.col(k) for k in CUBE_KEYS})
    parts = delta.select(
        *CUBE_KEYS,
        "total",
        "values",
        "rows",
        F.lit(None).cast("double").alias("_prev_low"),
        F.when(F.col("rows") > 0, F.col("value")).alias("_added"),
        F.when(F.col("rows") < 0, F.col("value")).alias("_removed"),
    )
    if previous is not None:
        parts = previous.select(
            *CUBE_KEYS,
            "total",
            "values",
            "rows",
            F.col("lowest").alias("_prev_low"),
            F.lit(None).cast("double").alias("_added"),
            F.lit(None).cast("double").alias("_removed"),
        ).unionByName(parts)
    cells = (
        parts.groupBy(*CUBE_KEYS)
        .agg(
            F.sum("total").cast(TOTAL_TYPE).alias("total"),
            F.sum("values").alias("values"),
            F.sum("rows").alias("rows"),
            F.min("_prev_low").alias("_prev_low"),
            F.min("_added").alias("_added"),
            F.min("_removed").alias("_removed"),
        )
        .filter(F.col("rows") > 0)
        .withColumn("_recompute", F.coalesce(F.col("_removed") <= F.col("_prev_low"), F.lit(False)))
    )
    suspect = cells.filter("_recompute").select(*CELL_KEYS)
    series = suspect.select("series_id").distinct()
    latest = latest_readings(table_rows.select(*CLEAN_READINGS_COLUMNS).join(series, "series_id", "left_semi"))
    recomputed = (
        enrich_readings(latest, meta)
        .join(suspect, list(CELL_KEYS), "left_semi")
        .groupBy(*CELL_KEYS)
        .agg(F.min("consumption").alias("_recomputed"))
    )
    return cells.join(recomputed, list(CELL_KEYS), "left").select(
        *CUBE_KEYS,
        "total",
        "values",
        "rows",
        F.when(F.col("_recompute"), F.col("_recomputed"))
        .otherwise(F.least("_prev_low", "_added"))
        .alias("lowest"),
    )


def cube_view(state: DataFrame) -> DataFrame:
    """A cube state in the layout of :func:`voltcast.operators.profiles.profile_cube`."""
    total = F.when(F.col("values") > 0, F.col("total").cast("double"))
    return state.select(*CUBE_KEYS, total.alias("total"), "values", "rows", "lowest")


def apply_cube_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, table: str, state_path: str, meta: DataFrame
) -> DataFrame:
    """Merge one batch of tagged readings into the cleaned table and the cube state; returns the
    new state in profile-cube layout. Replaying a batch recomputes the same state."""
    earlier = versions_before(spark, table, batch_id)
    append_batch(batch, table, batch_id)
    batch_latest = spark.read.parquet(f"{table}/{BATCH}={int(batch_id)}")
    table_rows = spark.read.parquet(table).filter(F.col(BATCH) <= F.lit(int(batch_id)))
    previous, slot = previous_state(spark, state_path, batch_id)
    state = cube_step(
        earlier.drop(BATCH) if earlier is not None else None, batch_latest, meta, previous, table_rows.drop(BATCH)
    )
    return cube_view(write_state(spark, state, state_path, slot, batch_id))
