"""Hourly profile forecasts and their request totals.

Every requested hour takes the first profile value that exists, from most to least specific:

====  ======================================  ==============  ===================  ==============
tier  profile                                 baseline        floor                scaled
====  ======================================  ==============  ===================  ==============
1     same series, weekday and hour           wh              wh                   wh
2     same series, day type and hour          offh            offh                 offh
3     same series, hour (day off)             h               1.3 * low, then h    h / k
3     same series, hour (working day)         h               1.2 * h              h * k
4     same size class and day type            sf              sf                   sf
====  ======================================  ==============  ===================  ==============

``low`` is the series' lowest working-day reading and ``k`` is 2 for the largest size classes,
otherwise 1.2. Tier 3 is reached only when this hour was never seen on this day type, so the
hour mean then comes from the opposite day type, which is why it is scaled.

Scale notes: the requested hours are shuffled once, for a single left join on ``series_id``
against one row per series that holds all series-level profile values in calendar-bounded maps;
no join multiplies rows, and adaptive execution can split a skewed series on the horizon side.
The size-class profile has one row per (surface, day type) and is broadcast once a check on meta
has shown the number of size classes is small; a shuffle join on so few keys would pile every
requested hour of a size class into one task.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcast.functions.aggregates import strict_sum
from voltcast.operators import profiles as P

VARIANTS = ("baseline", "floor", "scaled")

# Scaling of the hour mean on an unseen day type.
FLOOR_OFFDAY_FACTOR = 1.3  # times the lowest working-day reading, on a day off
FLOOR_WORKDAY_FACTOR = 1.2  # times the hour mean, on a working day
LARGE_SURFACES = ("x-large", "xx-large")  # size classes scaled by LARGE_FACTOR
LARGE_FACTOR = 2.0
DEFAULT_FACTOR = 1.2

HOURLY_COLUMNS = ("pred_id", "series_id", "timestamp2", "offday", "is_holiday", "hour", "wh", "consumption", "tier")


class Profiles:
    """The lookup tables of the fallback ladder, all derived from one profile cube.

    ``series`` holds the series-level values (weekday-hour, day-type-hour and hour means, the
    working-day minimum) as one row of bounded maps per series, ``sf`` the size-class means and
    ``holi`` the holiday means. Each is planned when first used.
    """

    def __init__(self, cube: DataFrame, broadcast_size_classes: bool = False):
        self.cube = cube
        self.broadcast_size_classes = broadcast_size_classes

    @classmethod
    def from_history(cls, history: DataFrame, broadcast_size_classes: bool = False) -> "Profiles":
        """Build every profile from one cube of ``history``.

        The cube isn't cached: within a query Spark reuses its shuffle for all profiles, and a
        cached cube would outlive changes of the input files. Set ``broadcast_size_classes`` only
        after :func:`size_classes_are_few` has confirmed the size-class profile is small.
        """
        return cls(P.profile_cube(history), broadcast_size_classes)

    @classmethod
    def from_cube(cls, cube: DataFrame, broadcast_size_classes: bool = False) -> "Profiles":
        """Every profile from a profile cube (the layout of ``profiles.profile_cube``)."""
        return cls(cube, broadcast_size_classes)

    @cached_property
    def series(self) -> DataFrame:
        return P.series_lookup(self.cube)

    @cached_property
    def sf(self) -> DataFrame:
        return P.profile_surface(self.cube)

    @cached_property
    def holi(self) -> DataFrame:
        return P.profile_holiday(self.cube)


# Largest number of distinct size classes for which the size-class profile (one row per size
# class and day type) is broadcast; beyond it the lookup is an ordinary join.
MAX_BROADCAST_SIZE_CLASSES = 10_000


def size_classes_are_few(meta: DataFrame, limit: int = MAX_BROADCAST_SIZE_CLASSES) -> bool:
    """True when meta has at most ``limit`` distinct size classes (null counted as one).

    A join on (size class, day type) has only a handful of keys, so as a shuffle join it would
    send all requested hours of a size class to one task; it must be broadcast, which this check
    makes safe. It reads only the meta table and stops counting past ``limit``.
    """
    return meta.select("surface").distinct().limit(limit + 1).count() <= limit


def _lookups(horizon: DataFrame, profiles: Profiles) -> DataFrame:
    """Attach every profile value to the requested hours: one join on ``series_id`` for the
    series-level values, one on (surface, day type) for the size-class mean."""
    df = horizon.join(profiles.series, "series_id", "left").select(
        *horizon.columns,
        F.try_element_at("wh_by_slot", F.col("weekday") * 24 + F.col("hour")).alias("mean_consum_wh"),
        F.try_element_at("offh_by_slot", F.col("offday") * 24 + F.col("hour")).alias("mean_consum_offh"),
        F.try_element_at("h_by_hour", F.col("hour")).alias("mean_consum_h"),
        "min_consum",
    )
    sf = profiles.sf.select(
        F.col("surface").alias("_sf_surface"), F.col("offday").alias("_sf_offday"), "mean_consum_sf"
    )
    # A null surface (no meta row, or null in meta) matches the null-surface group.
    cond = F.col("surface").eqNullSafe(F.col("_sf_surface")) & (F.col("offday") == F.col("_sf_offday"))
    return df.join(F.broadcast(sf) if profiles.broadcast_size_classes else sf, cond, "left")


def _tier3(variant: str) -> Column:
    h = F.col("mean_consum_h")
    off = F.col("offday") == 1
    if variant == "baseline":
        return h
    if variant == "floor":
        return F.when(off, F.coalesce(F.col("min_consum") * FLOOR_OFFDAY_FACTOR, h)).otherwise(
            h * FLOOR_WORKDAY_FACTOR
        )
    if variant == "scaled":
        k = F.when(F.col("surface").isin(*LARGE_SURFACES), F.lit(LARGE_FACTOR)).otherwise(F.lit(DEFAULT_FACTOR))
        return F.when(off, h / k).otherwise(h * k)
    raise ValueError(f"unknown variant {variant!r}; expected one of {VARIANTS}")


def hourly_forecast(
    horizon: DataFrame, profiles: Profiles, variant: str = "baseline", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Forecast every expanded hour with the ``baseline``, ``floor`` or ``scaled`` ladder.

    Returns ``pred_id, series_id, timestamp2, offday, is_holiday, hour, wh, consumption, tier``
    followed by the horizon columns named in ``carry``.
    """
    df = _lookups(horizon, profiles)
    wh, offh, sf = F.col("mean_consum_wh"), F.col("mean_consum_offh"), F.col("mean_consum_sf")
    t3 = _tier3(variant)
    tier = (
        F.when(wh.isNotNull(), 1)
        .when(offh.isNotNull(), 2)
        .when(t3.isNotNull(), 3)
        .when(sf.isNotNull(), 4)
        .cast("int")
    )
    return df.select(
        "pred_id",
        "series_id",
        "timestamp2",
        "offday",
        "is_holiday",
        "hour",
        wh.alias("wh"),
        F.coalesce(wh, offh, t3, sf).alias("consumption"),
        tier.alias("tier"),
        *carry,
    )


def hourly_variants(horizon: DataFrame, profiles: Profiles, carry: tuple[str, ...] = ()) -> DataFrame:
    """The forecast of every variant for each expanded hour from one set of lookups: columns
    ``pred_id, series_id, timestamp2``, one column per variant, then the ``carry`` columns."""
    df = _lookups(horizon, profiles)
    wh, offh, sf = F.col("mean_consum_wh"), F.col("mean_consum_offh"), F.col("mean_consum_sf")
    return df.select(
        "pred_id",
        "series_id",
        "timestamp2",
        *[F.coalesce(wh, offh, _tier3(v), sf).alias(v) for v in VARIANTS],
        *carry,
    )


def holiday_override(hourly: DataFrame, holi: DataFrame) -> DataFrame:
    """On holiday hours, replace the forecast by the all-series holiday mean of that hour.

    The holiday profile has at most one row per hour of day (24 rows), so it is broadcast.
    """
    h1 = holi.filter(F.col("is_holiday") == 1).select("hour", F.col("mean_consum_holi").alias("_holi"))
    joined = hourly.join(F.broadcast(h1), "hour", "left")
    return joined.select(
        "pred_id",
        "series_id",
        "timestamp2",
        "is_holiday",
        "hour",
        F.when(F.col("is_holiday") == 1, F.col("_holi")).otherwise(F.col("consumption")).alias("consumption"),
    )


def request_totals(hourly: DataFrame, name: str = "consumption") -> DataFrame:
    """Strict sum of the hourly forecast per request: null if any hour has no forecast."""
    return hourly.groupBy("pred_id").agg(strict_sum("consumption").alias(name))


def submission(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """One row per request in the request layout, ``consumption`` replaced by the total.

    Requests with an unknown window have no hours and so get a null total.
    """
    totals = request_totals(hourly)
    return (
        requests.drop("consumption")
        .join(totals, "pred_id", "left")
        .select("pred_id", "series_id", "timestamp", "temperature", "consumption", "prediction_window")
    )


def variant_totals(requests: DataFrame, horizon: DataFrame, profiles: Profiles) -> DataFrame:
    """Request totals of the three variants and the holiday override side by side.

    The four hourly forecasts share one set of lookups: the floor ladder's joins carry every
    profile column needed, so each variant is only a different projection of the same rows.
    """
    df = _lookups(horizon, profiles)
    h1 = profiles.holi.filter(F.col("is_holiday") == 1).select("hour", F.col("mean_consum_holi").alias("_holi"))
    df = df.join(F.broadcast(h1), "hour", "left")
    wh, offh, sf = F.col("mean_consum_wh"), F.col("mean_consum_offh"), F.col("mean_consum_sf")
    values = {v: F.coalesce(wh, offh, _tier3(v), sf) for v in VARIANTS}
    hourly = df.select(
        "pred_id",
        *[values[v].alias(v) for v in VARIANTS],
        F.when(F.col("is_holiday") == 1, F.col("_holi")).otherwise(values["floor"]).alias("holiday"),
        (wh.isNotNull() | offh.isNotNull()).alias("_specific"),
    )
    totals = hourly.groupBy("pred_id").agg(
        *[strict_sum(v).alias(v) for v in (*VARIANTS, "holiday")],
        F.bool_and("_specific").alias("all_specific"),
    )
    valid = requests.filter(F.col("valid")).select("pred_id", "hours")
    return valid.join(totals, "pred_id", "left").select(
        "pred_id", "hours", *VARIANTS, "holiday", "all_specific"
    )


def tier_mix(horizon: DataFrame, profiles: Profiles) -> DataFrame:
    """Hours and null forecasts per (variant, tier).

    The three ladders read the same looked-up hours, so the lookups run once and each hour is
    expanded into one (variant, tier) entry per variant before a single aggregation.
    """
    df = _lookups(horizon, profiles)
    wh, offh, sf = F.col("mean_consum_wh"), F.col("mean_consum_offh"), F.col("mean_consum_sf")
    entries = []
    for v in VARIANTS:
        t3 = _tier3(v)
        tier = F.when(wh.isNotNull(), 1).when(offh.isNotNull(), 2).when(t3.isNotNull(), 3).when(sf.isNotNull(), 4)
        value = F.coalesce(wh, offh, t3, sf)
        entries.append(
            F.struct(F.lit(v).alias("variant"), tier.cast("int").alias("tier"), value.isNull().alias("_null"))
        )
    return (
        df.select(F.inline(F.array(*entries)))
        .groupBy("variant", "tier")
        .agg(F.count(F.lit(1)).alias("hours"), F.count(F.when(F.col("_null"), 1)).alias("null_forecast"))
        .select("variant", "tier", "hours", "null_forecast")
    )


def forecast_holiday_summary(hourly: DataFrame) -> DataFrame:
    """Mean of non-null forecasts and hour count per (hour, is_holiday)."""
    return hourly.groupBy("hour", "is_holiday").agg(
        F.avg("consumption").alias("mean"), F.count(F.lit(1)).alias("n")
    )


def unseen_offday_series(hourly: DataFrame) -> DataFrame:
    """Series with a day-off hour to forecast whose weekday-hour profile does not exist."""
    return hourly.filter((F.col("offday") == 1) & F.col("wh").isNull()).select("series_id").distinct()


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the CTEs ``horizon``, ``history`` and ``requests``.

def _lookup_sql() -> str:
    return """
SELECT z.*, wh.mean_consum_wh, oh.mean_consum_offh, hh.mean_consum_h, lo.min_consum, sf.mean_consum_sf,
  ho.mean_consum_holi
FROM horizon z
LEFT JOIN (SELECT series_id, weekday, hour, avg(consumption) AS mean_consum_wh FROM history GROUP BY ALL) wh
  ON z.series_id = wh.series_id AND z.weekday = wh.weekday AND z.hour = wh.hour
LEFT JOIN (SELECT series_id, offday, hour, avg(consumption) AS mean_consum_offh FROM history GROUP BY ALL) oh
  ON z.series_id = oh.series_id AND z.offday = oh.offday AND z.hour = oh.hour
LEFT JOIN (SELECT series_id, hour, avg(consumption) AS mean_consum_h FROM history GROUP BY ALL) hh
  ON z.series_id = hh.series_id AND z.hour = hh.hour
LEFT JOIN (SELECT series_id, min(consumption) AS min_consum FROM history WHERE offday = 0 GROUP BY ALL) lo
  ON z.series_id = lo.series_id
LEFT JOIN (SELECT surface, offday, avg(consumption) AS mean_consum_sf FROM history GROUP BY ALL) sf
  ON z.surface IS NOT DISTINCT FROM sf.surface AND z.offday = sf.offday
LEFT JOIN (SELECT hour, avg(consumption) AS mean_consum_holi FROM history WHERE is_holiday = 1 GROUP BY ALL) ho
  ON z.hour = ho.hour
"""


TIER3_SQL = {
    "baseline": "mean_consum_h",
    "floor": "CASE WHEN offday = 1 THEN coalesce(min_consum * 1.3, mean_consum_h) ELSE mean_consum_h * 1.2 END",
    "scaled": (
        "CASE WHEN offday = 1 THEN mean_consum_h / "
        "(CASE WHEN surface IN ('x-large', 'xx-large') THEN 2.0 ELSE 1.2 END) "
        "ELSE mean_consum_h * (CASE WHEN surface IN ('x-large', 'xx-large') THEN 2.0 ELSE 1.2 END) END"
    ),
}

LOOKUPS_SQL = _lookup_sql()


def hourly_forecast_sql(variant: str) -> str:
    t3 = TIER3_SQL[variant]
    return f"""
SELECT pred_id, series_id, timestamp2, offday, is_holiday, hour, mean_consum_wh AS wh,
  coalesce(mean_consum_wh, mean_consum_offh, {t3}, mean_consum_sf) AS consumption,
  CAST(CASE WHEN mean_consum_wh IS NOT NULL THEN 1 WHEN mean_consum_offh IS NOT NULL THEN 2
       WHEN ({t3}) IS NOT NULL THEN 3 WHEN mean_consum_sf IS NOT NULL THEN 4 END AS INTEGER) AS tier
FROM ({LOOKUPS_SQL}) l
"""


HOLIDAY_OVERRIDE_SQL = f"""
SELECT pred_id, series_id, timestamp2, is_holiday, hour,
  CASE WHEN is_holiday = 1 THEN mean_consum_holi
       ELSE coalesce(mean_consum_wh, mean_consum_offh, {TIER3_SQL['floor']}, mean_consum_sf) END AS consumption
FROM ({LOOKUPS_SQL}) l
"""


def submission_sql(hourly_sql: str) -> str:
    return f"""
SELECT r.pred_id, r.series_id, r."timestamp", r.temperature, t.consumption, r.prediction_window
FROM requests r LEFT JOIN (
  SELECT pred_id, CASE WHEN count(consumption) = count(*) THEN sum(consumption) END AS consumption
  FROM ({hourly_sql}) f GROUP BY pred_id
) t ON r.pred_id = t.pred_id
"""


VARIANT_TOTALS_SQL = f"""
SELECT r.pred_id, r.hours, t.baseline, t.floor, t.scaled, t.holiday, t.all_specific
FROM requests r LEFT JOIN (
  SELECT pred_id,
    CASE WHEN count(b) = count(*) THEN sum(b) END AS baseline,
    CASE WHEN count(f) = count(*) THEN sum(f) END AS floor,
    CASE WHEN count(s) = count(*) THEN sum(s) END AS scaled,
    CASE WHEN count(o) = count(*) THEN sum(o) END AS holiday,
    bool_and(mean_consum_wh IS NOT NULL OR mean_consum_offh IS NOT NULL) AS all_specific
  FROM (
    SELECT *,
      coalesce(mean_consum_wh, mean_consum_offh, {TIER3_SQL['baseline']}, mean_consum_sf) AS b,
      coalesce(mean_consum_wh, mean_consum_offh, {TIER3_SQL['floor']}, mean_consum_sf) AS f,
      coalesce(mean_consum_wh, mean_consum_offh, {TIER3_SQL['scaled']}, mean_consum_sf) AS s,
      CASE WHEN is_holiday = 1 THEN mean_consum_holi
           ELSE coalesce(mean_consum_wh, mean_consum_offh, {TIER3_SQL['floor']}, mean_consum_sf) END AS o
    FROM ({LOOKUPS_SQL}) l
  ) x GROUP BY pred_id
) t ON r.pred_id = t.pred_id
WHERE r.valid
"""


def tier_mix_sql() -> str:
    parts = [
        f"SELECT '{v}' AS variant, tier, count(*) AS hours, count(*) FILTER (WHERE consumption IS NULL) "
        f"AS null_forecast FROM ({hourly_forecast_sql(v)}) f{i} GROUP BY tier"
        for i, v in enumerate(VARIANTS)
    ]
    return "\nUNION ALL\n".join(parts)


FORECAST_HOLIDAY_SUMMARY_SQL = f"""
SELECT hour, is_holiday, avg(consumption) AS mean, count(*) AS n
FROM ({hourly_forecast_sql('floor')}) f GROUP BY hour, is_holiday
"""

UNSEEN_OFFDAY_SERIES_SQL = f"""
SELECT DISTINCT series_id FROM ({hourly_forecast_sql('baseline')}) f WHERE offday = 1 AND wh IS NULL
"""
