"""Health-outcome jobs: the melanoma cohort of ``cancer_stats`` and its
join with the UV of ``uv_readings``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioguard.operators import outcomes as O
from helioguard.operators import reports as P
from helioguard.plans.uv_reports import enriched_readings, territory_year_sql, typed_readings
from helioguard.schemas import COHORT_YEARS
from helioguard.session import reliable_checkpoint
from helioguard.sources.sinks import show_report
from helioguard.sources.tables import load_table

FLAGSHIP_YEAR = 2014
TOP_K = 5


def raw_cancer(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "cancer_stats")


def cancer_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cancer row with typed year, count and rate."""
    return O.type_cancer_stats(raw_cancer(spark, base_dir))


def cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-sexes melanoma rows of 2014 and 2015."""
    return O.select_cohort(cancer_typed(spark, base_dir))


def incidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Melanoma incidence rows of the cohort, largest count first."""
    return O.by_count(O.outcome_rows(cohort(spark, base_dir), "Incidence"))


def mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Melanoma mortality rows of the cohort, largest count first."""
    return O.by_count(O.outcome_rows(cohort(spark, base_dir), "Mortality"))


def count_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort rows whose count text is not a number."""
    return O.count_rejects(raw_cancer(spark, base_dir))


def _territory_year(spark: SparkSession, base_dir: str, years=COHORT_YEARS) -> DataFrame:
    # The outcome rows only cover ``years``, so only those years of UV are
    # summarised; on a year-partitioned store this filter prunes partitions.
    typed = typed_readings(spark, base_dir).where(F.col("year").isin(list(years)))
    return P.territory_year(reliable_checkpoint(P.month_summary(typed)))


def _joined(spark: SparkSession, base_dir: str, data_type: str, stat: str = "max", years=COHORT_YEARS) -> DataFrame:
    return O.uv_vs_outcome(
        _territory_year(spark, base_dir, years), O.outcome_rows(cohort(spark, base_dir), data_type), stat
    )


def uv_vs_incidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territory-year max UV beside melanoma incidence."""
    return O.by_count(_joined(spark, base_dir, "Incidence"))


def uv_vs_mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territory-year max UV beside melanoma mortality."""
    return O.by_count(_joined(spark, base_dir, "Mortality"))


def uv_avg_vs_incidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territory-year mean UV beside melanoma incidence."""
    return O.by_count(_joined(spark, base_dir, "Incidence", "avg"))


def uv_avg_vs_mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territory-year mean UV beside melanoma mortality."""
    return O.by_count(_joined(spark, base_dir, "Mortality", "avg"))


def top5_mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five territories with the most melanoma deaths in 2014."""
    return O.top_k(_joined(spark, base_dir, "Mortality", years=(FLAGSHIP_YEAR,)), FLAGSHIP_YEAR, TOP_K)


def top_mortality_each_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-five mortality ranking for every cohort year."""
    return O.top_k_each_year(_joined(spark, base_dir, "Mortality"), TOP_K)


def uv_melanoma_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of territory-year max UV with incidence and with
    mortality counts."""
    ty = _territory_year(spark, base_dir)
    both = O.uv_vs_outcome(ty, cohort(spark, base_dir).where("data_type IN ('Incidence', 'Mortality')"))
    return O.outcome_correlation(both)


def rate_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each cancer group's age-standardised rate changes with mean UV."""
    summary = reliable_checkpoint(P.month_summary(typed_readings(spark, base_dir)))
    return O.rate_regression(P.territory_year(summary), cancer_typed(spark, base_dir))


def batch_previews(spark: SparkSession, base_dir: str, rows: int = 20) -> DataFrame:
    """Print the first ``rows`` cleaned readings, incidence and mortality rows
    with all their columns, and return (preview, place, territory, year,
    uv_index, case_count) of the rows shown."""
    shown = []
    for name, df in (
        ("readings", enriched_readings(spark, base_dir)),
        ("incidence", incidence(spark, base_dir)),
        ("mortality", mortality(spark, base_dir)),
    ):
        first = reliable_checkpoint(df.limit(rows).coalesce(1).withColumn("place", F.monotonically_increasing_id().cast("int") + 1))
        show_report(first.orderBy("place").drop("place"), rows)
        numbers = [(F.col(c) if c in df.columns else F.lit(None)).cast("float").alias(c) for c in ("uv_index", "case_count")]
        shown.append(first.select(F.lit(name).alias("preview"), "place", "territory", "year", *numbers))
    return reduce(DataFrame.unionByName, shown)


# Expected-result SQL (DuckDB) over the raw tables cancer_stats and uv_readings.
_INT_TEXT = r"'^[+-]?\d+$'"
_NUM_TEXT = r"'^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))$'"

def cancer_typed_sql(source: str = "cancer_stats") -> str:
    """Typed rows from a relation with the eight raw text columns."""
    return _CANCER_TYPED_TEMPLATE.replace("{source}", source)


_CANCER_TYPED_TEMPLATE = rf"""
WITH t AS (
  SELECT *, regexp_replace(year, '^\s+|\s+$', '', 'g') AS year_t,
         regexp_replace(case_count, '^\s+|\s+$', '', 'g') AS count_t,
         regexp_replace(age_standardised_rate, '^\s+|\s+$', '', 'g') AS rate_t
  FROM {{source}}
)
SELECT data_type, cancer_group,
       CASE WHEN regexp_matches(year_t, {_INT_TEXT}) THEN TRY_CAST(year_t AS INTEGER) END AS year,
       sex, territory,
       CASE WHEN regexp_matches(count_t, {_NUM_TEXT}) THEN TRY_CAST(count_t AS FLOAT) END AS case_count,
       CASE WHEN regexp_matches(rate_t, {_NUM_TEXT}) THEN TRY_CAST(rate_t AS DOUBLE) END AS age_standardised_rate,
       icd10_codes
FROM t
"""

CANCER_TYPED_SQL = cancer_typed_sql()


def cohort_sql(source: str = "cancer_stats") -> str:
    return f"""
SELECT territory, year, case_count, data_type FROM ({cancer_typed_sql(source)})
WHERE cancer_group = 'Melanoma of the skin' AND sex = 'Persons' AND year IN (2014, 2015)
"""


COHORT_SQL = cohort_sql()

INCIDENCE_SQL = f"SELECT * FROM ({COHORT_SQL}) WHERE data_type = 'Incidence' ORDER BY case_count DESC NULLS LAST"
MORTALITY_SQL = f"SELECT * FROM ({COHORT_SQL}) WHERE data_type = 'Mortality' ORDER BY case_count DESC NULLS LAST"

COUNT_REJECTS_SQL = f"""
SELECT c.territory, c.year, c.data_type, s.case_count AS case_count_text
FROM (SELECT *, row_number() OVER () AS rid FROM ({CANCER_TYPED_SQL})) c
JOIN (SELECT *, row_number() OVER () AS rid FROM cancer_stats) s USING (rid)
WHERE c.cancer_group = 'Melanoma of the skin' AND c.sex = 'Persons' AND c.year IN (2014, 2015)
  AND c.case_count IS NULL
"""

COUNT_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT data_type, cancer_group, year, territory,
         min(n) FILTER (sex = 'Persons') AS persons_min, max(n) FILTER (sex = 'Persons') AS persons_max,
         min(n) FILTER (sex = 'Males') + min(n) FILTER (sex = 'Females') AS sexes_min,
         max(n) FILTER (sex = 'Males') + max(n) FILTER (sex = 'Females') AS sexes_max
  FROM (SELECT *, CAST(case_count AS DOUBLE) AS n FROM ({CANCER_TYPED_SQL})) WHERE year IS NOT NULL AND isfinite(n) GROUP BY ALL
) WHERE least(persons_min, persons_max, sexes_min, sexes_max) <> greatest(persons_min, persons_max, sexes_min, sexes_max)
"""


def _join_sql(data_type: str, value: str, uv_source: str = "uv_readings", cancer_source: str = "cancer_stats") -> str:
    return f"""
SELECT m.territory, m.year, u.{value}, m.case_count, m.data_type
FROM ({cohort_sql(cancer_source)}) m JOIN ({territory_year_sql(uv_source)}) u
  ON m.territory = u.territory AND m.year = u.year
WHERE m.data_type = '{data_type}'
ORDER BY m.case_count DESC NULLS LAST
"""


UV_VS_INCIDENCE_SQL = _join_sql("Incidence", "max_uv")
UV_VS_MORTALITY_SQL = _join_sql("Mortality", "max_uv")
UV_AVG_VS_INCIDENCE_SQL = _join_sql("Incidence", "avg_uv")
UV_AVG_VS_MORTALITY_SQL = _join_sql("Mortality", "avg_uv")

def top5_mortality_sql(uv_source: str = "uv_readings", cancer_source: str = "cancer_stats") -> str:
    return f"""
SELECT * FROM ({_join_sql('Mortality', 'max_uv', uv_source, cancer_source)}) WHERE year = 2014
ORDER BY case_count DESC NULLS LAST, territory LIMIT 5
"""


TOP5_MORTALITY_SQL = top5_mortality_sql()

TOP_MORTALITY_EACH_YEAR_SQL = f"""
SELECT year, place, territory, max_uv, case_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY case_count DESC NULLS LAST, territory) AS INTEGER) AS place
  FROM ({UV_VS_MORTALITY_SQL})
) WHERE place <= 5
"""

UV_MELANOMA_CORRELATION_SQL = f"""
WITH j AS (
  SELECT * FROM ({_join_sql('Incidence', 'max_uv')}) UNION ALL SELECT * FROM ({_join_sql('Mortality', 'max_uv')})
), p AS (
  SELECT data_type, CAST(max_uv AS DOUBLE) AS x, CAST(case_count AS DOUBLE) AS y FROM j
  WHERE max_uv IS NOT NULL AND case_count IS NOT NULL
), s AS (
  SELECT data_type, count(*) AS pairs, corr(x, y) AS c, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1
  FROM p GROUP BY data_type
)
SELECT k.data_type, coalesce(s.pairs, 0) AS pairs,
       CASE WHEN s.pairs >= 2 AND s.x0 <> s.x1 AND s.y0 <> s.y1 THEN s.c END AS corr
FROM (VALUES ('Incidence'), ('Mortality')) k(data_type) LEFT JOIN s USING (data_type)
"""

RATE_REGRESSION_SQL = f"""
WITH p AS (
  SELECT cancer_group, data_type, u.avg_uv AS x, c.age_standardised_rate AS y
  FROM ({CANCER_TYPED_SQL}) c JOIN ({territory_year_sql()}) u ON c.territory = u.territory AND c.year = u.year
  WHERE c.sex = 'Persons' AND isfinite(u.avg_uv) AND isfinite(c.age_standardised_rate)
), s AS (
  SELECT cancer_group, data_type, count(*) AS pairs, min(x) < max(x) AND min(y) < max(y) AS varies,
         covar_pop(x, y) / nullif(var_pop(x), 0) AS slope, avg(x) AS mx, avg(y) AS my, corr(x, y) AS c
  FROM p GROUP BY ALL
)
SELECT cancer_group, data_type, pairs, CASE WHEN varies THEN slope END,
       CASE WHEN varies THEN my - slope * mx END, CASE WHEN varies THEN c * c END FROM s
"""
