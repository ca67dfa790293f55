"""UV reports against expected-result SQL at sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from helioguard.plans import uv_reports as U
from tests.compare import assert_matches_sql

CASES = [
    (U.enriched_readings, U.ENRICHED_READINGS_SQL, False),
    (U.undated_rows, U.UNDATED_ROWS_SQL, False),
    (U.yearly_stats, U.YEARLY_STATS_SQL, True),
    (U.territory_year, U.TERRITORY_YEAR_SQL, False),
    (U.month_summary, U.MONTH_SUMMARY_SQL, False),
    (U.max_territory_year, U.MAX_TERRITORY_YEAR_SQL, False),
    (U.avg_territory_year, U.AVG_TERRITORY_YEAR_SQL, False),
    (U.max_year_month, U.MAX_YEAR_MONTH_SQL, True),
    (U.peak_month, U.PEAK_MONTH_SQL, False),
    (U.peak_month_distinct, U.PEAK_MONTH_DISTINCT_SQL, True),
    (U.daily_max_territory, U.DAILY_MAX_TERRITORY_SQL, False),
    (U.month_profile, U.MONTH_PROFILE_SQL, False),
    (U.reading_quality, U.READING_QUALITY_SQL, False),
    (U.station_territory_map, U.STATION_TERRITORY_MAP_SQL, False),
    (U.station_gaps, U.STATION_GAPS_SQL, False),
    (U.protection_hours, U.PROTECTION_HOURS_SQL, False),
]

ODD_CASES = CASES[:5] + CASES[-4:]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_expected_sql(spark, sf001, job, sql, ordered):
    assert_matches_sql(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_report_matches_expected_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql, ordered=ordered)
