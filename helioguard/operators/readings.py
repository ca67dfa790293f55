"""Cleaning and validation of raw UV readings.

Raw readings are four text columns (ts, lat, lon, uv_index). Cleaning keeps
the rows whose timestamp gives a calendar date, parses the numbers leniently
and assigns each station its territory. All of it is per-row projection and
filtering; the validation reports add one partially aggregated group-by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioguard.functions.parsing import has_leading_date, leading_date, parse_number, written_hour
from helioguard.functions.territory import territory_of

ENRICHED_COLUMNS = (
    "reading_date",
    "lat",
    "lon",
    "uv_index",
    "year",
    "month",
    "day_of_year",
    "territory",
)


def typed_readings(raw: DataFrame, keep: Sequence[str] = (), **territory_kw) -> DataFrame:
    """Every raw row typed, with calendar parts and territory; rows without
    a date keep a NULL reading_date, year, month and day_of_year. Columns
    named in ``keep`` stay as they are.

    Aggregates can take these rows directly and drop the undated group
    after aggregating, so each timestamp is parsed once per row.
    """
    typed = raw.select(
        leading_date(F.col("ts")).alias("reading_date"),
        parse_number(F.col("lat")).alias("lat"),
        parse_number(F.col("lon")).alias("lon"),
        parse_number(F.col("uv_index"), "float").alias("uv_index"),
        *keep,
    )
    return typed.select(
        "reading_date",
        "lat",
        "lon",
        "uv_index",
        F.year("reading_date").alias("year"),
        F.month("reading_date").alias("month"),
        F.dayofyear("reading_date").alias("day_of_year"),
        territory_of(F.col("lat"), F.col("lon"), **territory_kw).alias("territory"),
        *keep,
    )


def enrich_readings(raw: DataFrame, **territory_kw) -> DataFrame:
    """Dated readings with typed columns, calendar parts and territory.

    Columns: reading_date date, lat double, lon double, uv_index float,
    year, month, day_of_year int, territory string. A reading whose UV is not
    a number stays, with a NULL uv_index; there is no range check and no
    de-duplication.
    """
    return typed_readings(raw.where(has_leading_date(F.col("ts"))), **territory_kw)


def undated_readings(raw: DataFrame) -> DataFrame:
    """Raw rows the cleaning drops because their timestamp gives no date."""
    return raw.where(~has_leading_date(F.col("ts"))).select("ts", "lat", "lon", "uv_index")


def reading_quality(raw: DataFrame, **territory_kw) -> DataFrame:
    """Per territory: rows in, undated rows, dated rows with a missing or a
    negative UV. Territory depends on coordinates only, so undated rows
    have one too."""
    dated = has_leading_date(F.col("ts"))
    uv = parse_number(F.col("uv_index"), "float")
    return (
        raw.select(
            territory_of(parse_number(F.col("lat")), parse_number(F.col("lon")), **territory_kw).alias(
                "territory"
            ),
            dated.alias("_dated"),
            uv.alias("_uv"),
        )
        .groupBy("territory")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(~F.col("_dated")).alias("undated_rows"),
            F.count_if(F.col("_dated") & F.col("_uv").isNull()).alias("null_uv_rows"),
            F.count_if(F.col("_dated") & (F.col("_uv") < 0)).alias("negative_uv_rows"),
        )
    )


def station_territory_map(raw: DataFrame, **territory_kw) -> DataFrame:
    """Every raw (lat, lon) spelling, the territory it maps to and how many
    rows carry it. NULL is a value of its own; spellings are kept as written."""
    counted = raw.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("readings"))
    return counted.select(
        "lat",
        "lon",
        territory_of(parse_number(F.col("lat")), parse_number(F.col("lon")), **territory_kw).alias(
            "territory"
        ),
        "readings",
    )


def station_gaps(enriched: DataFrame) -> DataFrame:
    """Reporting gaps per station: (lat, lon, territory, first_day, last_day,
    days_reported, missing_days, gaps, longest_gap_days).

    A station is a parsed pair of finite coordinates; readings without them
    belong to none. A missing day lies between the station's first and last
    reading day with no reading. Readings are first reduced to distinct
    station days, so the window that finds the gaps holds at most one row
    per station and day, however many readings a station sends.
    """
    days = (
        enriched.where((F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf")))
        .groupBy("lat", "lon", "territory", "reading_date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("lat", "lon").orderBy("reading_date")
    gap = F.datediff("reading_date", F.lag("reading_date").over(w)) - 1
    return (
        days.withColumn("_gap", gap)
        .groupBy("lat", "lon", "territory")
        .agg(
            F.min("reading_date").alias("first_day"),
            F.max("reading_date").alias("last_day"),
            F.count(F.lit(1)).alias("days_reported"),
            F.coalesce(F.sum(F.when(F.col("_gap") > 0, F.col("_gap"))), F.lit(0)).cast("bigint").alias("missing_days"),
            F.count_if(F.col("_gap") > 0).alias("gaps"),
            F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
        )
    )


def protection_hours(raw: DataFrame, threshold: float = 3.0, **territory_kw) -> DataFrame:
    """Sun-protection hours per territory and day: (territory, reading_date,
    hours_with_readings, protection_hours, max_uv).

    An hour counts as a protection hour when a reading of the territory in
    that clock hour (as written, local time) reaches ``threshold``; NaN
    reaches nothing. Readings without a clock time count for ``max_uv`` alone.
    Readings are first reduced to one row per territory, day and hour, so the
    second aggregation never sees more than 25 rows per territory and day.
    """
    hourly = (
        raw.where(has_leading_date(F.col("ts")))
        .select(
            territory_of(parse_number(F.col("lat")), parse_number(F.col("lon")), **territory_kw).alias("territory"),
            leading_date(F.col("ts")).alias("reading_date"),
            written_hour(F.col("ts")).alias("hour"),
            parse_number(F.col("uv_index"), "float").alias("uv_index"),
        )
        .groupBy("territory", "reading_date", "hour")
        .agg(F.max(F.when(~F.isnan("uv_index"), F.col("uv_index"))).alias("max_uv"))
    )
    timed = F.col("hour").isNotNull()
    return hourly.groupBy("territory", "reading_date").agg(
        F.count_if(timed).alias("hours_with_readings"),
        F.count_if(timed & (F.col("max_uv") >= F.lit(threshold))).alias("protection_hours"),
        F.max("max_uv").alias("max_uv"),
    )
