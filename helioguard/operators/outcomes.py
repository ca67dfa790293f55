"""Cancer statistics and their join with UV.

The UV side of every join is the per-(territory, year) aggregate. Territory
has eight values and year comes from a four-digit date, so that side has at
most 80,000 rows whatever the size of the readings: it is the side that is
broadcast (after a count confirms the bound), and the cancer rows stream
past it without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioguard.functions.parsing import parse_int, parse_number
from helioguard.operators.joins import small_side
from helioguard.schemas import COHORT_GROUP, COHORT_SEX, COHORT_YEARS

DATA_TYPES = ("Incidence", "Mortality")


def type_cancer_stats(raw: DataFrame) -> DataFrame:
    """Every cancer row, typed: year int (integer text only), case_count
    float and age_standardised_rate double (decimal text only); other texts
    unchanged. Suppressed or junk numbers become NULL and the row stays."""
    return raw.select(
        "data_type",
        "cancer_group",
        parse_int(F.col("year")).alias("year"),
        "sex",
        "territory",
        parse_number(F.col("case_count"), "float").alias("case_count"),
        parse_number(F.col("age_standardised_rate")).alias("age_standardised_rate"),
        "icd10_codes",
    )


def _cohort_filter(typed: DataFrame, cancer_group: str, years: Sequence[int], sex: str) -> DataFrame:
    return typed.where(
        (F.col("cancer_group") == F.lit(cancer_group))
        & (F.col("sex") == F.lit(sex))
        & F.col("year").isin(list(years))
    )


def select_cohort(
    typed: DataFrame,
    cancer_group: str = COHORT_GROUP,
    years: Sequence[int] = COHORT_YEARS,
    sex: str = COHORT_SEX,
) -> DataFrame:
    """(territory, year, case_count, data_type) of one cancer group, sex and
    set of years. Matching is exact in case and white space; repeated rows
    stay repeated."""
    return _cohort_filter(typed, cancer_group, years, sex).select(
        "territory", "year", "case_count", "data_type"
    )


def count_rejects(
    raw: DataFrame,
    cancer_group: str = COHORT_GROUP,
    years: Sequence[int] = COHORT_YEARS,
    sex: str = COHORT_SEX,
) -> DataFrame:
    """Cohort rows whose count text is not a number, with that text.

    These rows stay in the reports with a NULL count; this is their audit."""
    typed = raw.select(
        "territory",
        "data_type",
        "cancer_group",
        "sex",
        parse_int(F.col("year")).alias("year"),
        F.col("case_count").alias("case_count_text"),
        parse_number(F.col("case_count"), "float").alias("_count"),
    )
    return (
        _cohort_filter(typed, cancer_group, years, sex)
        .where(F.col("_count").isNull())
        .select("territory", "year", "data_type", "case_count_text")
    )


def by_count(df: DataFrame) -> DataFrame:
    """Largest count first, NULL counts last."""
    return df.orderBy(F.desc_nulls_last("case_count"))


def outcome_rows(cohort: DataFrame, data_type: str) -> DataFrame:
    """The cohort rows of one measure ('Incidence' or 'Mortality')."""
    return cohort.where(F.col("data_type") == F.lit(data_type))


def uv_vs_outcome(territory_year: DataFrame, outcome: DataFrame, stat: str = "max") -> DataFrame:
    """Each outcome row beside its territory-year UV statistic.

    Inner join on territory (exact text) and year: an outcome row without a
    UV match disappears; repeated rows stay repeated; counts are never
    summed. Columns: territory, year, max_uv or avg_uv, case_count,
    data_type. Unordered; apply :func:`by_count` for the report order.
    ``territory_year`` should be cheap to count (built from a stored or
    checkpointed summary).
    """
    value = {"max": "max_uv", "avg": "avg_uv"}[stat]
    uv = small_side(territory_year.select("territory", "year", value))
    return outcome.join(uv, ["territory", "year"], "inner").select(
        "territory", "year", value, "case_count", "data_type"
    )


def top_k(joined: DataFrame, year: int, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``year`` with the largest count, NULLs last, then by
    territory."""
    return (
        joined.where(F.col("year") == F.lit(year))
        .orderBy(F.desc_nulls_last("case_count"), F.asc("territory"))
        .limit(k)
    )


def top_k_each_year(joined: DataFrame, k: int = 5) -> DataFrame:
    """(year, place, territory, max_uv, case_count): the top-``k`` ranking of
    :func:`top_k` for every year at once."""
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last("case_count"), F.asc("territory"))
    return (
        joined.withColumn("place", F.row_number().over(w))
        .where(F.col("place") <= k)
        .select("year", "place", "territory", "max_uv", "case_count")
    )


def outcome_correlation(joined: DataFrame, value: str = "max_uv") -> DataFrame:
    """(data_type, pairs, corr): Pearson correlation of a territory-year UV
    statistic with the outcome count, per measure.

    Pairs with a NULL on either side are left out. corr is NULL with fewer
    than two pairs or when either side does not vary. Both measures always
    get a row.
    """
    pairs = joined.where(F.col(value).isNotNull() & F.col("case_count").isNotNull()).select(
        "data_type", F.col(value).cast("double").alias("x"), F.col("case_count").cast("double").alias("y")
    )
    stats = pairs.groupBy("data_type").agg(
        F.count(F.lit(1)).alias("pairs"),
        # F.corr fails on a side that does not vary when ANSI mode is on.
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("_corr"),
        F.min("x").alias("_x0"),
        F.max("x").alias("_x1"),
        F.min("y").alias("_y0"),
        F.max("y").alias("_y1"),
    )
    spark = joined.sparkSession
    kinds = spark.createDataFrame([(t,) for t in DATA_TYPES], "data_type string")
    varies = (F.col("_x0") != F.col("_x1")) & (F.col("_y0") != F.col("_y1"))
    return kinds.join(stats, "data_type", "left").select(
        "data_type",
        F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
        F.when((F.col("pairs") >= 2) & varies, F.col("_corr")).cast("double").alias("corr"),
    )


def rate_regression(territory_year: DataFrame, typed: DataFrame, sex: str = COHORT_SEX) -> DataFrame:
    """(cancer_group, data_type, pairs, slope, intercept, r2): the
    least-squares line of the age-standardised rate over a territory-year's
    mean UV. Pairs need two finite numbers; the line is NULL when either side
    takes a single value. ``territory_year`` should be cheap to count."""
    x, y = F.col("avg_uv").cast("double"), F.col("age_standardised_rate")
    uv = small_side(territory_year.select("territory", "year", "avg_uv"))
    pairs = typed.where(F.col("sex") == F.lit(sex)).join(uv, ["territory", "year"])
    stats = (
        pairs.where((F.abs(x) < float("inf")) & (F.abs(y) < float("inf")))
        .groupBy("cancer_group", "data_type")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_r2(y, x).alias("r2"),
            ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"),
        )
    )
    line = [F.when(F.col("varies"), F.col(c)).alias(c) for c in ("slope", "intercept", "r2")]
    return stats.select("cancer_group", "data_type", "pairs", *line)


def count_conflicts(typed: DataFrame) -> DataFrame:
    """Groups of data type, cancer group, year and territory whose counts
    contradict each other: revised, or not adding up over the sexes.

    ``persons_min`` and ``persons_max`` bound the counts for all persons,
    ``sexes_min`` and ``sexes_max`` those of males and females together. The
    latter are NULL unless both sexes have a count.
    """
    count = F.col("case_count").cast("double")
    usable = typed.where(F.col("year").isNotNull() & (F.abs("case_count") < float("inf")))

    def of(function, sex: str):
        return function(F.when(F.col("sex") == sex, count))

    bounds = usable.groupBy("data_type", "cancer_group", "year", "territory").agg(
        of(F.min, "Persons").alias("persons_min"),
        of(F.max, "Persons").alias("persons_max"),
        (of(F.min, "Males") + of(F.min, "Females")).alias("sexes_min"),
        (of(F.max, "Males") + of(F.max, "Females")).alias("sexes_max"),
    )
    values = [F.col(c) for c in ("persons_min", "persons_max", "sexes_min", "sexes_max")]
    return bounds.where(F.least(*values) != F.greatest(*values))
