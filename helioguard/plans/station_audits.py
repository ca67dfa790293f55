"""Jobs over ``uv_readings`` that look at single stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helioguard.operators import stations as S
from helioguard.operators import trust as T
from helioguard.plans.uv_reports import RAW_TYPED_SQL, READING_TERRITORY_SQL, raw_readings
from helioguard.schemas import STATION_DIRECTORY
from helioguard.session import work_dir
from helioguard.sources.sinks import write_table

FORECAST_YEAR = 2017


def nearest_territories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations that the territory lookup misplaces show a nearest territory
    other than the one they are given."""
    return S.nearest_territories(raw_readings(spark, base_dir))


def reading_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station times with contradictory UV values, written as a table."""
    return write_table(S.reading_conflicts(raw_readings(spark, base_dir)), work_dir(spark, "uv_reading_conflicts"))


def year_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """UV predicted for every reading of 2017 from the years before."""
    return S.forecast_year(raw_readings(spark, base_dir), FORECAST_YEAR)


def trusted_territory_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each territory's yearly UV changes without the readings that cannot
    be trusted. Trusted readings and rejected rows are written as tables."""
    root = work_dir(spark, "uv_trusted_territory_year")
    judged = write_table(T.judge_readings(raw_readings(spark, base_dir)), f"{root}/judged_rows")
    write_table(T.trusted_readings(judged), f"{root}/trusted_readings")
    write_table(T.rejected_rows(judged), f"{root}/rejected_rows")
    return T.trusted_territory_year(judged)


def station_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station-year's UV against the same station's other years."""
    return T.station_drift(T.trusted_readings(T.judge_readings(raw_readings(spark, base_dir))))


def country_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly UV to expect at every whole degree of the country."""
    return T.country_map(T.trusted_readings(T.judge_readings(raw_readings(spark, base_dir))))


# Expected-result SQL (DuckDB) over the raw table uv_readings.
_DIRECTORY = ", ".join(f"({lat}::DOUBLE, {lon}::DOUBLE, '{name}')" for lat, lon, name in STATION_DIRECTORY)

NEAREST_TERRITORIES_SQL = f"""
WITH s AS (
  SELECT lat, lon, {READING_TERRITORY_SQL} AS territory, count(*) AS readings FROM ({RAW_TYPED_SQL})
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL
), d AS (
  SELECT s.*, k.name, 2 * 6371 * asin(sqrt(pow(sin(radians(s.lat - k.lat) / 2), 2)
         + cos(radians(s.lat)) * cos(radians(k.lat)) * pow(sin(radians(s.lon - k.lon) / 2), 2))) AS km
  FROM s CROSS JOIN (VALUES {_DIRECTORY}) k(lat, lon, name)
)
SELECT lat, lon, territory, name, km, readings FROM d
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY km, name) = 1
"""

READING_CONFLICTS_SQL = rf"""
WITH t AS (
  SELECT lat, lon, uv, regexp_replace(ts, '^\s+|\s+$', '', 'g') AS written FROM ({RAW_TYPED_SQL})
  WHERE dated AND isfinite(lat) AND isfinite(lon) AND isfinite(uv)
), c AS (
  SELECT lat, lon, uv, coalesce(
    try_strptime(substr(replace(written, 'T', ' '), 1, 19), '%Y-%m-%d %H:%M:%S'),
    try_strptime(substr(replace(written, 'T', ' '), 1, 16), '%Y-%m-%d %H:%M')) AS reading_ts
  FROM t WHERE regexp_matches(written, '^.{{10}}[ T]\d{{2}}:[0-5]\d(:[0-5]\d)?(Z|[+-]\d{{2}}:\d{{2}})?$')
)
SELECT lat, lon, reading_ts, count(*) AS readings, min(uv) AS min_uv, max(uv) AS max_uv
FROM c WHERE reading_ts IS NOT NULL GROUP BY ALL HAVING min(uv) < max(uv)
"""

# Dated rows with the time written in them and whether they can be trusted.
_JUDGED_SQL = rf"""
WITH t AS (
  SELECT lat, lon, uv, {READING_TERRITORY_SQL} AS territory, regexp_replace(ts, '^\s+|\s+$', '', 'g') AS written
  FROM ({RAW_TYPED_SQL}) WHERE dated
), c AS (
  SELECT *, CASE WHEN regexp_matches(written, '^.{{10}}[ T]\d{{2}}:[0-5]\d(:[0-5]\d)?(Z|[+-]\d{{2}}:\d{{2}})?$') THEN coalesce(
    try_strptime(substr(replace(written, 'T', ' '), 1, 19), '%Y-%m-%d %H:%M:%S'),
    try_strptime(substr(replace(written, 'T', ' '), 1, 16), '%Y-%m-%d %H:%M')) END AS reading_ts
  FROM t
), f AS (
  SELECT *, coalesce(reading_ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND isfinite(uv), false) AS compared FROM c
)
SELECT *, CAST(substr(written, 1, 4) AS INTEGER) AS year, compared AND uv BETWEEN 0 AND 20
  AND min(uv) OVER same = max(uv) OVER same AS trusted
FROM f WINDOW same AS (PARTITION BY lat, lon, reading_ts, compared)
"""
_TRUSTED_SQL = f"""
SELECT lat, lon, reading_ts, any_value(territory) AS territory, any_value(year) AS year,
       month(reading_ts) AS month, hour(reading_ts) AS hour, any_value(uv) AS uv
FROM ({_JUDGED_SQL}) WHERE trusted GROUP BY lat, lon, reading_ts
"""

TRUSTED_TERRITORY_YEAR_SQL = f"""
WITH r AS (
  SELECT territory, year, max(uv) AS reported_max_uv, avg(uv::DOUBLE) AS reported_avg_uv,
         count(*) FILTER (WHERE NOT trusted) AS rejected_rows
  FROM ({_JUDGED_SQL}) GROUP BY ALL
), k AS (
  SELECT territory, year, max(uv) AS max_uv, avg(uv::DOUBLE) AS avg_uv, count(*) AS readings FROM ({_TRUSTED_SQL}) GROUP BY ALL
)
SELECT territory, year, reported_max_uv, max_uv, reported_avg_uv, avg_uv, coalesce(readings, 0) AS readings, rejected_rows
FROM r LEFT JOIN k USING (territory, year)
"""

STATION_DRIFT_SQL = f"""
WITH s AS (
  SELECT lat, lon, month, hour, year, count(*) AS n, sum(uv::DOUBLE) AS uv FROM ({_TRUSTED_SQL}) GROUP BY ALL
), e AS (
  SELECT a.lat, a.lon, a.year, a.n, a.uv, sum(b.uv) / sum(b.n) AS expected
  FROM s a JOIN s b ON a.lat = b.lat AND a.lon = b.lon AND a.month = b.month AND a.hour = b.hour AND a.year <> b.year
  GROUP BY a.lat, a.lon, a.month, a.hour, a.year, a.n, a.uv
), d AS (
  SELECT lat, lon, year, sum(n)::BIGINT AS readings, sum(uv) / sum(n) AS mean_uv, sum(expected * n) / sum(n) AS expected_uv
  FROM e GROUP BY lat, lon, year
)
SELECT *, CASE WHEN expected_uv <> 0 THEN mean_uv / expected_uv END AS ratio FROM d
"""

COUNTRY_MAP_SQL = f"""
WITH s AS (
  SELECT lat, lon, month, avg(uv::DOUBLE) AS uv FROM ({_TRUSTED_SQL})
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL
), d AS (
  SELECT p.lat, o.lon, s.month, s.uv, 2 * 6371 * asin(sqrt(pow(sin(radians(s.lat - p.lat) / 2), 2)
         + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(s.lon - o.lon) / 2), 2))) AS km
  FROM s CROSS JOIN range(-44, -9) p(lat) CROSS JOIN range(112, 155) o(lon)
)
SELECT lat, lon, month, CASE WHEN min(km) = 0 THEN max(uv) FILTER (WHERE km = 0)
       ELSE sum(uv / (km * km)) FILTER (WHERE km > 0) / sum(1 / (km * km)) FILTER (WHERE km > 0) END AS avg_uv, min(km) AS nearest_km
FROM d GROUP BY lat, lon, month
"""
