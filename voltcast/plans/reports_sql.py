"""Reference SQL (DuckDB) for the jobs in ``reports``, over views named like the input tables.

Each statement restates one job's definition directly in SQL, independent of the Spark plan, so
the test-suite can compare the two on the same tables.
"""

from __future__ import annotations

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

COMMON_CTES_SQL = f"""
WITH tagged AS ({I.TAGGED_READINGS_SQL}),
clean AS ({I.CLEAN_READINGS_SQL}),
meta AS ({I.PARSED_META_SQL}),
requests AS ({I.CLEAN_REQUESTS_SQL}),
enriched AS ({E.ENRICHED_READINGS_SQL}),
history AS (SELECT * FROM enriched WHERE source = 'history'),
horizon AS ({E.HORIZON_SQL})
"""


def _q(body: str) -> str:
    return f"{COMMON_CTES_SQL}\n{body}"


# Cleaned readings without implausible ones, plain and enriched.
SOUND_CTES_SQL = f"""{COMMON_CTES_SQL},
plausible AS MATERIALIZED (SELECT * EXCLUDE (typical, reason) FROM ({PL.JUDGED_READINGS_SQL.format(clean="FROM clean")}) j WHERE reason IS NULL),
sound AS MATERIALIZED ({E.ENRICHED_READINGS_SQL.replace("FROM clean c", "FROM plausible c")})
"""

ALL_CLEAN_SQL = f"""
SELECT source, row_id, series_id, "timestamp", consumption, temperature, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY source, series_id, "timestamp" ORDER BY received_at DESC, row_id DESC) AS rn
  FROM (FROM tagged UNION ALL BY NAME SELECT 'outcome' AS source, * FROM horizon_readings) t
) r WHERE rn = 1
"""

ANALOG_SUBMISSION_SQL = FC.submission_sql(A.ANALOG_HOURLY_SQL.format(hourly=FC.hourly_forecast_sql("floor")))

REPORTS_SQL: dict[str, str] = {
    "readings_ingest": _q("SELECT * FROM clean"),
    "meta_ingest": _q("SELECT * FROM meta"),
    "requests_ingest": _q("SELECT * FROM requests"),
    "enrich_readings": _q("SELECT * FROM enriched"),
    "expand_horizon": _q("SELECT * FROM horizon"),
    "calendar_features": _q(E.CALENDAR_FEATURES_SQL),
    "profile_weekday_hour": _q(P.PROFILE_WEEKDAY_HOUR_SQL),
    "profile_hour": _q(P.PROFILE_HOUR_SQL),
    "profile_offday_hour": _q(P.PROFILE_OFFDAY_HOUR_SQL),
    "profile_surface": _q(P.PROFILE_SURFACE_SQL),
    "profile_holiday": _q(P.PROFILE_HOLIDAY_SQL),
    "workday_minimum": _q(P.WORKDAY_MINIMUM_SQL),
    "segment_summary": _q(P.SEGMENT_SUMMARY_SQL),
    "series_weekday_mean": _q(P.SERIES_WEEKDAY_MEAN_SQL),
    "series_daily_mean": _q(P.SERIES_DAILY_MEAN_SQL),
    "hour_summary": _q(P.HOUR_SUMMARY_SQL),
    "hourly_forecast_baseline": _q(FC.hourly_forecast_sql("baseline")),
    "hourly_forecast_floor": _q(FC.hourly_forecast_sql("floor")),
    "hourly_forecast_scaled": _q(FC.hourly_forecast_sql("scaled")),
    "holiday_override_forecast": _q(FC.HOLIDAY_OVERRIDE_SQL),
    "baseline_forecast_submission": _q(FC.submission_sql(FC.hourly_forecast_sql("baseline"))),
    "floor_forecast_submission": _q(FC.submission_sql(FC.hourly_forecast_sql("floor"))),
    "scaled_forecast_submission": _q(FC.submission_sql(FC.hourly_forecast_sql("scaled"))),
    "variant_totals": _q(FC.VARIANT_TOTALS_SQL),
    "forecast_tier_mix": _q(FC.tier_mix_sql()),
    "forecast_holiday_summary": _q(FC.FORECAST_HOLIDAY_SUMMARY_SQL),
    "unseen_offday_series": _q(FC.UNSEEN_OFFDAY_SERIES_SQL),
    "series_span": _q(D.SERIES_SPAN_SQL),
    "history_count": _q(D.HISTORY_COUNT_SQL),
    "horizon_count": _q(D.HORIZON_COUNT_SQL),
    "horizon_ratio": _q(D.HORIZON_RATIO_SQL),
    "ratio_by_window": _q(D.RATIO_BY_WINDOW_SQL),
    "ratio_histogram": _q(D.RATIO_HISTOGRAM_SQL),
    "segment_daily_mean": _q(D.SEGMENT_DAILY_MEAN_SQL),
    "daily_mean_histogram": _q(D.DAILY_MEAN_HISTOGRAM_SQL),
    "temperature_response": _q(D.TEMPERATURE_RESPONSE_SQL),
    "dayoff_pattern": _q(D.DAYOFF_PATTERN_SQL),
    "sample_series": _q(D.SAMPLE_SERIES_SQL),
    "compare_forecasts": _q(
        D.COMPARE_FORECASTS_SQL_TEMPLATE.format(
            horizon_count=D.HORIZON_COUNT_SQL,
            f1=FC.hourly_forecast_sql("floor"),
            f2=FC.hourly_forecast_sql("scaled"),
        )
    ),
    "profile_backtest_nmae": _q(B.PROFILE_BACKTEST_NMAE_SQL),
    "backtest_by_surface": _q(B.BACKTEST_BY_SURFACE_SQL),
    "backtest_variants": _q(B.BACKTEST_VARIANTS_SQL),
    "ingest_counts": _q(Q.INGEST_COUNTS_SQL),
    "unparsed_flag_texts": I.UNPARSED_FLAG_TEXTS_SQL,
    "hourly_rollup": _q(Q.HOURLY_ROLLUP_SQL),
    "correction_audit": _q(Q.CORRECTION_AUDIT_SQL),
    "readings_quality_summary": _q(Q.READINGS_QUALITY_SUMMARY_SQL),
    "history_gaps": _q(Q.HISTORY_GAPS_SQL),
    "arrival_delay_histogram": _q(Q.ARRIVAL_DELAY_HISTOGRAM_SQL),
    "meta_flag_values": I.META_FLAG_VALUES_SQL,
    "series_presence": Q.SERIES_PRESENCE_SQL,
    "request_coverage": _q(Q.REQUEST_COVERAGE_SQL),
    "implausible_readings": _q(
        'SELECT source, series_id, "timestamp", consumption, typical, reason '
        f"FROM ({PL.JUDGED_READINGS_SQL.format(clean=ALL_CLEAN_SQL)}) j WHERE reason IS NOT NULL"
    ),
    "clean_hourly_series": (
        f"{SOUND_CTES_SQL}, rollup AS MATERIALIZED ({Q.HOURLY_ROLLUP_SQL.replace('FROM clean', 'FROM plausible')}), "
        f"spine AS MATERIALIZED ({H.SPINE_SQL}) {H.COMPLETE_HOURS_SQL}"
    ),
    "observed_dayoffs": f"{SOUND_CTES_SQL} SELECT * FROM ({S.OBSERVED_DAYOFFS_SQL}) o",
    "dayoff_factors": f"{SOUND_CTES_SQL} SELECT * FROM ({S.DAYOFF_FACTORS_SQL}) f",
    "analog_forecast_submission": f"{SOUND_CTES_SQL} {ANALOG_SUBMISSION_SQL}",
    "forecast_intervals": _q(
        "SELECT * FROM ("
        + IV.FORECAST_INTERVALS_SQL.format(
            hourly=FC.hourly_forecast_sql("floor"),
            scored=B.BACKTEST_SCORED_SQL_TEMPLATE.format(history_days=2, horizon_days=7, tier3=FC.TIER3_SQL["floor"]),
        )
        + ") i"
    ),
}
