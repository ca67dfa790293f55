"""Readings that reports can trust, and what only those can show.

A reading is trusted when it has a clock time, its numbers are finite, no
other reading of its station gives another UV value for the same time, and
its UV is one that occurs in nature. Station drift and the map of the country
compare stations with each other, where one broken instrument would show.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from helioguard.functions.parsing import has_leading_date
from helioguard.functions.territory import territory_of
from helioguard.operators.stations import comparable, distance_km, timed_readings

NO_CLOCK_TIME = "no clock time"
NOT_FINITE = "number missing or not finite"
CONTRADICTED = "contradicted at the same time"
OUT_OF_RANGE = "uv out of range"

# UV values that the sun can cause at ground level.
LOWEST_UV, HIGHEST_UV = 0.0, 20.0

# Rows that one task judges, and the number of tasks for few and for many rows.
# Spark deals rows to up to 200 tasks straight into files; for more tasks it
# first gathers a whole input split in memory (spark.shuffle.sort.bypassMergeThreshold).
TASK_ROWS = 500_000
_FEWEST_TASKS, _MOST_TASKS = 8, 200

# Whole degrees around Australia.
MAP_LATITUDES, MAP_LONGITUDES = range(-44, -9), range(112, 155)


def count_copies(rows: DataFrame) -> DataFrame:
    """The distinct rows of each batch that a task reads, with their number in
    the batch as ``copies``. However often a row is delivered, few are left."""

    def count(batches):
        import pyarrow as pa

        for batch in batches:
            names = batch.schema.names
            counted = pa.Table.from_batches([batch]).group_by(names, use_threads=False).aggregate([([], "count_all")])
            yield from counted.select([*names, "count_all"]).rename_columns([*names, "copies"]).to_batches()

    return rows.mapInArrow(count, StructType([*rows.schema.fields, StructField("copies", LongType())]))


def judge_readings(raw: DataFrame, lowest: float = LOWEST_UV, highest: float = HIGHEST_UV) -> DataFrame:
    """Every distinct dated row with a ``reason`` why it is not trusted (NULL
    for trusted rows).

    ``written`` holds the row as delivered and ``copies`` how often it was.
    ``repeated`` marks all but one of the rows that state the same station
    and time, in another spelling.

    Copies are counted within each batch of rows that a task reads, then
    brought together by station and time, so one row delivered over and over
    does not fill a task. Each task judges about :data:`TASK_ROWS` rows, or a
    200th of a table of more than 100 million, and sorts them once.
    """
    text = ("ts", "lat", "lon", "uv_index")
    tasks = min(max(_FEWEST_TASKS, -(-raw.count() // TASK_ROWS)), _MOST_TASKS)
    rows = count_copies(raw.where(has_leading_date(F.col("ts"))).select(*text))
    # Rows that are compared with none are told apart by their own text.
    typed = timed_readings(rows, F.struct(*text).alias("written"), F.col("copies")).withColumn(
        "_apart", F.when(~comparable(), F.xxhash64("written"))
    )
    # Adding 0.0 makes -0.0 and 0.0 one.
    place = F.hash(F.col("lat") + 0.0, F.col("lon") + 0.0, "reading_ts", "_apart")
    timed = typed.withColumn("_place", place).repartition(tasks, "_place")
    # All frames share one order, so the rows are sorted once.
    same_time = Window.partitionBy("_place", "lat", "lon", "reading_ts", "_apart").orderBy("written")
    all_of_it = same_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_text = same_time.rangeBetween(Window.currentRow, Window.currentRow)
    compared = timed.select(
        "written",
        F.sum("copies").over(same_text).alias("copies"),
        "lat",
        "lon",
        "reading_date",
        "reading_ts",
        "uv_index",
        "_apart",
        F.row_number().over(same_time).alias("_row"),
        F.rank().over(same_time).alias("_first_of_text"),
        (F.min("uv_index").over(all_of_it) < F.max("uv_index").over(all_of_it)).alias("_contradicted"),
    )
    reason = (
        F.when(F.col("reading_ts").isNull(), NO_CLOCK_TIME)
        .when(F.col("_apart").isNotNull(), NOT_FINITE)
        .when(F.col("_contradicted"), CONTRADICTED)
        .when(~F.col("uv_index").between(lowest, highest), OUT_OF_RANGE)
    )
    return compared.where("_row = _first_of_text").select(
        "written",
        "copies",
        "lat",
        "lon",
        "reading_date",
        "reading_ts",
        "uv_index",
        (F.col("_row") > 1).alias("repeated"),
        reason.alias("reason"),
    )


def trusted_readings(judged: DataFrame) -> DataFrame:
    """(lat, lon, reading_date, reading_ts, uv_index), one row per station and
    time with a trusted reading."""
    return judged.where("reason is null and not repeated").select("lat", "lon", "reading_date", "reading_ts", "uv_index")


def rejected_rows(judged: DataFrame) -> DataFrame:
    """(ts, lat, lon, uv_index, copies, reason): the dated rows that are not
    trusted, as delivered."""
    return judged.where("reason is not null").select("written.*", "copies", "reason")


def trusted_territory_year(judged: DataFrame) -> DataFrame:
    """Maximum and mean UV per territory and year, over all dated rows
    (``reported_``) and over trusted readings only, with the number of these
    and of the rejected rows."""
    uv, copies = F.col("uv_index").cast("double"), F.col("copies")
    trusted = F.col("reason").isNull() & ~F.col("repeated")
    return judged.groupBy(
        territory_of(F.col("lat"), F.col("lon")).alias("territory"), F.year("reading_date").alias("year")
    ).agg(
        F.max("uv_index").alias("reported_max_uv"),
        F.max(F.when(trusted, F.col("uv_index"))).alias("max_uv"),
        F.try_divide(F.sum(uv * copies), F.sum(F.when(uv.isNotNull(), copies))).alias("reported_avg_uv"),
        F.avg(F.when(trusted, uv)).alias("avg_uv"),
        F.count(F.when(trusted, True)).alias("readings"),
        F.sum(F.when(F.col("reason").isNotNull(), copies).otherwise(0)).alias("rejected_rows"),
    )


def station_drift(trusted: DataFrame) -> DataFrame:
    """(lat, lon, year, readings, mean_uv, expected_uv, ratio) per station and
    year: its mean UV beside the mean that the same station measured in the
    same months and clock hours of other years.

    A ratio that leaves 1 at one station only points at its instrument; one
    that does so everywhere, at the sun. Readings without a counterpart in
    another year have no part. The other years are added up anew for each
    year, not subtracted from a total, so a year's own values never reach its
    expectation; a station, month and hour has one entry a year.
    """
    hour = F.floor(F.pmod(F.unix_seconds("reading_ts"), F.lit(86400)) / 3600)
    sums = trusted.groupBy(
        "lat", "lon", F.month("reading_date").alias("month"), hour.alias("hour"), F.year("reading_date").alias("year")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("uv_index").cast("double")).alias("uv"))
    years = sums.groupBy("lat", "lon", "month", "hour").agg(F.array_sort(F.collect_list(F.struct("year", "n", "uv"))).alias("years"))
    each = years.select("lat", "lon", "years", F.inline("years"))

    def others(member: str, zero: Column) -> Column:
        return F.aggregate("years", zero, lambda total, y: total + F.when(y["year"] != F.col("year"), y[member]).otherwise(zero))

    expected = F.try_divide(others("uv", F.lit(0.0)), others("n", F.lit(0).cast("long")))
    drift = (
        each.select("lat", "lon", "year", "n", "uv", expected.alias("expected"))
        .where("expected is not null")
        .groupBy("lat", "lon", "year")
        .agg(
            F.sum("n").alias("readings"),
            (F.sum("uv") / F.sum("n")).alias("mean_uv"),
            (F.sum(F.col("expected") * F.col("n")) / F.sum("n")).alias("expected_uv"),
        )
    )
    return drift.withColumn("ratio", F.try_divide("mean_uv", "expected_uv"))


def country_map(
    trusted: DataFrame, latitudes: Sequence[int] = MAP_LATITUDES, longitudes: Sequence[int] = MAP_LONGITUDES
) -> DataFrame:
    """(lat, lon, month, avg_uv, nearest_km) for every pair of the given
    latitudes and longitudes and every month in which a station has readings.

    The UV at a point is the mean of the stations' monthly means, each
    weighted by one over its squared distance; at a station it is that
    station's own. Each station's month meets the fixed points of the map and
    is added up there at once, so the shuffle carries partial sums of points.
    """
    months = (
        trusted.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
        .groupBy("lat", "lon", F.month("reading_date").alias("month"))
        .agg(F.avg(F.col("uv_index").cast("double")).alias("uv"))
    )
    met = months.withColumn("to_lat", F.explode(F.lit(list(latitudes)))).withColumn("to_lon", F.explode(F.lit(list(longitudes))))
    here = (F.col("lat") == F.col("to_lat")) & (F.col("lon") == F.col("to_lon"))
    km = distance_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    weighed = met.select("to_lat", "to_lon", "month", "uv", here.alias("here"), km.alias("km")).withColumn(
        "weight", F.try_divide(F.lit(1.0), F.col("km") * F.col("km"))
    )
    estimate = F.sum(F.col("uv") * F.col("weight")) / F.sum("weight")
    return weighed.groupBy(F.col("to_lat").alias("lat"), F.col("to_lon").alias("lon"), "month").agg(
        F.coalesce(F.max(F.when(F.col("here"), F.col("uv"))), estimate).alias("avg_uv"),
        F.min("km").alias("nearest_km"),
    )
