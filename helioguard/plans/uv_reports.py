"""UV report jobs over the ``uv_readings`` table.

Each job reads the raw readings, cleans them and aggregates. Reports that
need more than one action (the cross-tabs first list the years or months
present) build the small month summary once and checkpoint it, so the
readings are scanned a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helioguard.operators import readings as R
from helioguard.operators import reports as P
from helioguard.schemas import DEFAULT_TERRITORY, STATION_DIRECTORY
from helioguard.session import reliable_checkpoint
from helioguard.sources.tables import load_table


def raw_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "uv_readings")


def enriched_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated readings, typed, with calendar parts and territory."""
    return R.enrich_readings(raw_readings(spark, base_dir))


def undated_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw readings that cleaning drops because their timestamp has no date."""
    return R.undated_readings(raw_readings(spark, base_dir))


def reading_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-territory validation counts of the raw readings."""
    return R.reading_quality(raw_readings(spark, base_dir))


def station_territory_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of the territory lookup over every raw coordinate spelling."""
    return R.station_territory_map(raw_readings(spark, base_dir))


def typed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw reading typed; undated rows keep NULL calendar parts."""
    return R.typed_readings(raw_readings(spark, base_dir))


def protection_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours per territory and day in which UV reached 3."""
    return R.protection_hours(raw_readings(spark, base_dir))


def station_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days without readings inside each station's reporting span."""
    return R.station_gaps(enriched_readings(spark, base_dir))


def month_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (territory, year, month) max, sum, count of UV and dated rows."""
    return P.month_summary(typed_readings(spark, base_dir))


def _checkpointed_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reliable_checkpoint(month_summary(spark, base_dir))


def yearly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Max and mean UV per year over the whole country."""
    return P.yearly_stats(month_summary(spark, base_dir))


def territory_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Max and mean UV per territory and year."""
    return P.territory_year(month_summary(spark, base_dir))


def max_territory_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territory by year cross-tab of the max UV."""
    return P.territory_year_pivot(_checkpointed_summary(spark, base_dir), "max")


def avg_territory_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territory by year cross-tab of the mean UV."""
    return P.territory_year_pivot(_checkpointed_summary(spark, base_dir), "avg")


def max_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year by month cross-tab of the max UV."""
    return P.year_month_pivot(_checkpointed_summary(spark, base_dir))


def peak_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month of each year's max UV, one row per reading at the max."""
    return P.peak_months(typed_readings(spark, base_dir))


def peak_month_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct months in which each year's max UV occurs."""
    return P.peak_months_distinct(month_summary(spark, base_dir))


def month_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonal UV profile: max and mean per territory and calendar month."""
    return P.month_profile(month_summary(spark, base_dir))


def daily_max_territory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's max UV per territory."""
    return P.daily_max_by_territory(typed_readings(spark, base_dir))


# The station lookup in SQL, from the same directory the jobs use.
_TERRITORY_CASE = (
    "CASE "
    + " ".join(
        f"WHEN lat = {la}::DOUBLE AND lon = {lo}::DOUBLE THEN '{name}'" for la, lo, name in STATION_DIRECTORY
    )
    + f" ELSE '{DEFAULT_TERRITORY}' END"
)

# Expected-result SQL (DuckDB) for the jobs above, over the raw table uv_readings.
# It restates the cleaning rules independently of the Spark expressions.
def enriched_readings_sql(source: str = "uv_readings") -> str:
    """Cleaned readings from a relation with the four raw text columns."""
    return _ENRICHED_TEMPLATE.replace("{source}", source).replace("{territory}", _TERRITORY_CASE)


_ENRICHED_TEMPLATE = r"""
WITH t AS (
  SELECT regexp_replace(ts, '^\s+|\s+$', '', 'g') AS ts_t,
         regexp_replace(lat, '^\s+|\s+$', '', 'g') AS lat_t,
         regexp_replace(lon, '^\s+|\s+$', '', 'g') AS lon_t,
         regexp_replace(uv_index, '^\s+|\s+$', '', 'g') AS uv_t
  FROM {source}
), typed AS (
  SELECT CASE WHEN regexp_matches(ts_t, '^\d{4}-\d{2}-\d{2}($|[ T])')
              THEN CAST(try_strptime(substr(ts_t, 1, 10), '%Y-%m-%d') AS DATE) END AS reading_date,
         CASE WHEN regexp_matches(lat_t, '^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))$')
              THEN TRY_CAST(lat_t AS DOUBLE) END AS lat,
         CASE WHEN regexp_matches(lon_t, '^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))$')
              THEN TRY_CAST(lon_t AS DOUBLE) END AS lon,
         CASE WHEN regexp_matches(uv_t, '^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))$')
              THEN TRY_CAST(uv_t AS FLOAT) END AS uv_index
  FROM t
)
SELECT reading_date, lat, lon, uv_index,
       CAST(year(reading_date) AS INTEGER) AS year,
       CAST(month(reading_date) AS INTEGER) AS month,
       CAST(dayofyear(reading_date) AS INTEGER) AS day_of_year,
       {territory} AS territory
FROM typed
WHERE reading_date IS NOT NULL
"""
ENRICHED_READINGS_SQL = enriched_readings_sql()

YEARLY_STATS_SQL = f"""
WITH e AS ({ENRICHED_READINGS_SQL})
SELECT year, max(uv_index) AS max_uv, avg(CAST(uv_index AS DOUBLE)) AS avg_uv
FROM e GROUP BY year ORDER BY year
"""

def territory_year_sql(source: str = "uv_readings") -> str:
    return f"""
WITH e AS ({enriched_readings_sql(source)})
SELECT territory, year, max(uv_index) AS max_uv, avg(CAST(uv_index AS DOUBLE)) AS avg_uv
FROM e GROUP BY territory, year
"""


TERRITORY_YEAR_SQL = territory_year_sql()

MONTH_SUMMARY_SQL = f"""
WITH e AS ({ENRICHED_READINGS_SQL})
SELECT territory, year, month, max(uv_index) AS max_uv, sum(CAST(uv_index AS DOUBLE)) AS sum_uv,
       count(uv_index) AS uv_count, count(*) AS readings
FROM e GROUP BY territory, year, month
"""

_YEARS = range(2010, 2018)

MAX_TERRITORY_YEAR_SQL = (
    f"WITH e AS ({ENRICHED_READINGS_SQL}) SELECT territory, "
    + ", ".join(f"max(uv_index) FILTER (WHERE year = {y}) AS y{y}" for y in _YEARS)
    + " FROM e GROUP BY territory"
)

AVG_TERRITORY_YEAR_SQL = (
    f"WITH e AS ({ENRICHED_READINGS_SQL}) SELECT territory, "
    + ", ".join(f"avg(CAST(uv_index AS DOUBLE)) FILTER (WHERE year = {y}) AS y{y}" for y in _YEARS)
    + " FROM e GROUP BY territory"
)

MAX_YEAR_MONTH_SQL = (
    f"WITH e AS ({ENRICHED_READINGS_SQL}) SELECT year, "
    + ", ".join(f"max(uv_index) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13))
    + " FROM e GROUP BY year ORDER BY year"
)

# The arg-max in its plain self-join form: each year's maximum joined back
# to the readings that equal it.
PEAK_MONTH_SQL = f"""
WITH e AS ({ENRICHED_READINGS_SQL}),
     ym AS (SELECT year, max(uv_index) AS max_uv FROM e GROUP BY year)
SELECT e.year, e.month, ym.max_uv
FROM ym JOIN e ON e.year = ym.year AND e.uv_index = ym.max_uv
ORDER BY e.year
"""

PEAK_MONTH_DISTINCT_SQL = f"""
WITH p AS ({PEAK_MONTH_SQL})
SELECT DISTINCT year, month, max_uv FROM p ORDER BY year, month
"""

MONTH_PROFILE_SQL = f"""
WITH e AS ({ENRICHED_READINGS_SQL})
SELECT territory, month, max(uv_index) AS max_uv, avg(CAST(uv_index AS DOUBLE)) AS avg_uv, count(*) AS readings
FROM e GROUP BY territory, month
"""

DAILY_MAX_TERRITORY_SQL = f"""
WITH e AS ({ENRICHED_READINGS_SQL})
SELECT territory, reading_date, max(uv_index) AS max_uv, count(*) AS readings
FROM e GROUP BY territory, reading_date
"""

UNDATED_ROWS_SQL = r"""
SELECT ts, lat, lon, uv_index FROM uv_readings
WHERE ts IS NULL
   OR NOT regexp_matches(regexp_replace(ts, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}($|[ T])')
   OR try_strptime(substr(regexp_replace(ts, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') IS NULL
"""

READING_TERRITORY_SQL = _TERRITORY_CASE
_NUM = r"'^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))$'"
RAW_TYPED_SQL = rf"""
SELECT ts, lat AS lat_text, lon AS lon_text,
       CASE WHEN regexp_matches(regexp_replace(lat, '^\s+|\s+$', '', 'g'), {_NUM})
            THEN TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
       CASE WHEN regexp_matches(regexp_replace(lon, '^\s+|\s+$', '', 'g'), {_NUM})
            THEN TRY_CAST(regexp_replace(lon, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon,
       CASE WHEN regexp_matches(regexp_replace(uv_index, '^\s+|\s+$', '', 'g'), {_NUM})
            THEN TRY_CAST(regexp_replace(uv_index, '^\s+|\s+$', '', 'g') AS FLOAT) END AS uv,
       regexp_matches(regexp_replace(ts, '^\s+|\s+$', '', 'g'), '^\d{{4}}-\d{{2}}-\d{{2}}($|[ T])')
         AND try_strptime(substr(regexp_replace(ts, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') IS NOT NULL AS dated
FROM uv_readings
"""

READING_QUALITY_SQL = f"""
SELECT {READING_TERRITORY_SQL} AS territory, count(*) AS total_rows,
       count(*) FILTER (WHERE NOT coalesce(dated, false)) AS undated_rows,
       count(*) FILTER (WHERE coalesce(dated, false) AND uv IS NULL) AS null_uv_rows,
       count(*) FILTER (WHERE coalesce(dated, false) AND uv < 0) AS negative_uv_rows
FROM ({RAW_TYPED_SQL}) GROUP BY 1
"""

STATION_TERRITORY_MAP_SQL = f"""
SELECT lat_text AS lat, lon_text AS lon, any_value({READING_TERRITORY_SQL}) AS territory, count(*) AS readings
FROM ({RAW_TYPED_SQL}) GROUP BY lat_text, lon_text
"""

STATION_GAPS_SQL = f"""
WITH d AS (
  SELECT DISTINCT lat, lon, territory, reading_date FROM ({ENRICHED_READINGS_SQL})
  WHERE isfinite(lat) AND isfinite(lon)
), g AS (
  SELECT *, date_diff('day', lag(reading_date) OVER (PARTITION BY lat, lon ORDER BY reading_date), reading_date) - 1 AS gap
  FROM d
)
SELECT lat, lon, territory, min(reading_date) AS first_day, max(reading_date) AS last_day,
       count(*) AS days_reported, coalesce(sum(gap) FILTER (WHERE gap > 0), 0) AS missing_days,
       count(*) FILTER (WHERE gap > 0) AS gaps, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY lat, lon, territory
"""

PROTECTION_HOURS_SQL = rf"""
WITH t AS (
  SELECT {READING_TERRITORY_SQL} AS territory,
         CAST(try_strptime(substr(regexp_replace(ts, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) AS reading_date,
         CAST(NULLIF(regexp_extract(ts, '^\s*\d{{4}}-\d{{2}}-\d{{2}}[ T](\d{{2}}):\d{{2}}', 1), '') AS INTEGER) AS hour,
         uv
  FROM ({RAW_TYPED_SQL}) WHERE dated
), h AS (
  SELECT territory, reading_date, CASE WHEN hour <= 23 THEN hour END AS hour,
         max(uv) FILTER (WHERE NOT isnan(uv)) AS max_uv FROM t GROUP BY ALL
)
SELECT territory, reading_date, count(hour) AS hours_with_readings,
       count(*) FILTER (WHERE hour IS NOT NULL AND max_uv >= 3) AS protection_hours, max(max_uv) AS max_uv
FROM h GROUP BY territory, reading_date
"""
