"""UV reports over cleaned readings.

Every aggregate report is rebuilt from one compact summary with a row per
(territory, year, month): the max, the sum and count of non-NULL UV, and
the number of dated rows. Max, sum and count merge across any coarser
grouping, so one scan of the readings serves every yearly, territorial and
monthly report, and each report only touches the summary. Territory has
eight values and year comes from a four-digit date, so the summary holds at
most 8 x 10,000 x 12 rows however many readings there are.

Only the peak-month report with one row per tied reading needs the readings
themselves: it counts them by month and UV value, in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def month_summary(readings: DataFrame) -> DataFrame:
    """(territory, year, month, max_uv, sum_uv, uv_count, readings).

    max_uv is NULL and sum_uv is NULL when the group has no UV value;
    uv_count counts non-NULL UV; readings counts dated rows. Undated rows
    in the input form one group of their own, dropped after aggregating.
    """
    return (
        readings.groupBy("territory", "year", "month")
        .agg(
            F.max("uv_index").alias("max_uv"),
            F.sum(F.col("uv_index").cast("double")).alias("sum_uv"),
            F.count("uv_index").alias("uv_count"),
            F.count("reading_date").alias("readings"),
        )
        .where(F.col("readings") > 0)
    )


def _mean(sum_col: str = "sum_uv", count_col: str = "uv_count") -> Column:
    return F.try_divide(F.sum(sum_col), F.sum(count_col))


def yearly_stats(summary: DataFrame) -> DataFrame:
    """Max and mean UV per year, over readings (not over station means),
    ordered by year."""
    return (
        summary.groupBy("year")
        .agg(F.max("max_uv").alias("max_uv"), _mean().alias("avg_uv"))
        .orderBy("year")
    )


def territory_year(summary: DataFrame) -> DataFrame:
    """Max and mean UV per territory and year."""
    return summary.groupBy("territory", "year").agg(
        F.max("max_uv").alias("max_uv"), _mean().alias("avg_uv")
    )


def _present(summary: DataFrame, col: str) -> list[int]:
    # The summary is small (see module notes), so listing the distinct
    # years or months on the driver is a bounded, metadata-sized action.
    return sorted(r[0] for r in summary.select(col).distinct().collect() if r[0] is not None)


def territory_year_pivot(summary: DataFrame, stat: str = "max", years: Sequence[int] | None = None) -> DataFrame:
    """One row per territory, one column ``y<year>`` per year: the max or the
    mean UV of that territory and year, NULL where there is none."""
    value = {"max": "max_uv", "avg": "avg_uv"}[stat]
    if years is None:
        years = _present(summary, "year")
    cells = territory_year(summary).groupBy("territory").pivot("year", list(years)).agg(F.max(value))
    return cells.select("territory", *[F.col(str(y)).alias(f"y{y:04d}") for y in years])


def year_month_pivot(summary: DataFrame, months: Sequence[int] | None = None) -> DataFrame:
    """One row per year, one column ``m<MM>`` per month: the max UV over all
    territories; ordered by year."""
    if months is None:
        months = _present(summary, "month")
    cells = (
        summary.groupBy("year", "month")
        .agg(F.max("max_uv").alias("max_uv"))
        .groupBy("year")
        .pivot("month", list(months))
        .agg(F.max("max_uv"))
    )
    return cells.select("year", *[F.col(str(m)).alias(f"m{m:02d}") for m in months]).orderBy("year")


def _year_maxima(summary: DataFrame) -> DataFrame:
    return (
        summary.groupBy("year")
        .agg(F.max("max_uv").alias("max_uv"))
        .where(F.col("max_uv").isNotNull())
    )


def peak_counts(readings: DataFrame) -> DataFrame:
    """(year, month, max_uv, n): the months in which each year's maximum
    occurs, and in how many readings.

    One pass over the readings: they are counted by month and UV value, each
    month keeps its largest value with its count, and then each year does.
    """
    values = readings.groupBy("year", "month", "uv_index").agg(F.count("uv_index").alias("n"))
    # Undated readings and those without UV go only after counting, so that
    # no filter makes Spark parse their text a second time.
    months = values.where("n > 0 and year is not null").groupBy("year", "month").agg(F.max(F.struct("uv_index", "n")).alias("top"))
    in_year = F.max("top.uv_index").over(Window.partitionBy("year"))
    peaks = months.withColumn("max_uv", in_year).where(F.col("top.uv_index") == F.col("max_uv"))
    return peaks.select("year", "month", "max_uv", F.col("top.n").alias("n"))


def peak_months(readings: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """(year, month, max_uv): one row per reading that reaches its year's
    maximum, ties and exact repeats included; ordered by year and month.

    The ties are counted, not kept, and only the counts are sorted. They then
    become rows again in stretches of ``rows_per_task`` at most, spread over
    many tasks. A year whose UV is all NULL gives no row.
    """
    tasks = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(rows_per_task))).alias("first")
    stretches = peak_counts(readings).select("year", "month", "max_uv", "n", first)
    ordered = stretches.repartitionByRange(tasks, "year", "month", "first").sortWithinPartitions("year", "month", "first")
    size = F.least(F.lit(rows_per_task), F.col("n") - F.col("first"))
    return ordered.select("year", "month", "max_uv", F.explode(F.sequence(F.lit(1), size)).alias("_")).drop("_")


def peak_months_distinct(summary: DataFrame) -> DataFrame:
    """(year, month, max_uv): the distinct months in which each year's
    maximum occurs, from the summary alone."""
    monthly = summary.groupBy("year", "month").agg(F.max("max_uv").alias("_m"))
    maxima = _year_maxima(summary)
    return (
        monthly.join(maxima, "year")
        .where(F.col("_m") == F.col("max_uv"))
        .select("year", "month", "max_uv")
        .orderBy("year", "month")
    )


def daily_max_by_territory(enriched: DataFrame) -> DataFrame:
    """(territory, reading_date, max_uv, readings): each day's max UV per
    territory, with the number of dated rows that day. Undated input rows
    are dropped after aggregating."""
    return (
        enriched.groupBy("territory", "reading_date")
        .agg(F.max("uv_index").alias("max_uv"), F.count("reading_date").alias("readings"))
        .where(F.col("readings") > 0)
    )


def month_profile(summary: DataFrame) -> DataFrame:
    """(territory, month, max_uv, avg_uv, readings): the seasonal UV profile
    of each territory, pooling every year's readings of a calendar month."""
    return summary.groupBy("territory", "month").agg(
        F.max("max_uv").alias("max_uv"), _mean().alias("avg_uv"), F.sum("readings").alias("readings")
    )
