"""Audits and forecasts of readings per station, a numeric pair of coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioguard.functions.parsing import has_leading_date, leading_date, parse_number, written_hour
from helioguard.functions.territory import territory_of
from helioguard.operators.joins import small_side
from helioguard.schemas import STATION_DIRECTORY
from helioguard.session import reliable_checkpoint

EARTH_RADIUS_KM = 6371.0

# A date, a clock time HH:mm or HH:mm:ss, and at most a zone behind it.
_CLOCK_RE = r"^\s*\d{4}-\d{2}-\d{2}[ T]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)(?:Z|[+-]\d{2}:\d{2})?\s*$"


def is_finite(x: Column) -> Column:
    # NaN orders above every number, so it fails this too.
    return F.abs(x) < float("inf")


def distance_km(lat: Column, lon: Column, to_lat: Column | float, to_lon: Column | float) -> Column:
    """Great-circle distance (haversine form)."""
    north = F.sin(F.radians(lat - F.lit(to_lat)) / 2)
    east = F.sin(F.radians(lon - F.lit(to_lon)) / 2)
    part = north * north + F.cos(F.radians(lat)) * F.cos(F.radians(F.lit(to_lat))) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def nearest_territories(raw: DataFrame) -> DataFrame:
    """(lat, lon, territory, nearest_territory, distance_km, readings) per
    station with coordinates on the globe: the territory that the lookup gives
    it beside that of the nearest station in the directory, equal distances
    going to the first name. Undated readings count too."""
    lat, lon = F.col("lat"), F.col("lon")
    stations = (
        raw.select(parse_number(lat).alias("lat"), parse_number(lon).alias("lon"))
        .where(lat.between(-90, 90) & lon.between(-180, 180))
        .groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    known = [F.struct(distance_km(lat, lon, a, o).alias("km"), F.lit(name).alias("name")) for a, o, name in STATION_DIRECTORY]
    nearest = F.array_min(F.array(*known))
    return stations.select(
        "lat",
        "lon",
        territory_of(lat, lon).alias("territory"),
        nearest["name"].alias("nearest_territory"),
        nearest["km"].alias("distance_km"),
        "readings",
    )


def timed_readings(raw: DataFrame, *more: Column) -> DataFrame:
    """(lat, lon, uv_index, reading_date, reading_ts) of every raw row, behind
    the columns ``more``. The time is the one written, whatever its zone, and
    NULL for rows without a date and a clock time."""
    typed = raw.select(
        *more,
        parse_number(F.col("lat")).alias("lat"),
        parse_number(F.col("lon")).alias("lon"),
        parse_number(F.col("uv_index"), "float").alias("uv_index"),
        leading_date(F.col("ts")).alias("reading_date"),
        F.regexp_extract("ts", _CLOCK_RE, 1).alias("_clock"),
    )
    seconds = F.substring("_clock", 1, 2).cast("int") * 3600 + F.substring("_clock", 4, 2).cast("int") * 60
    seconds += F.when(F.length("_clock") > 5, F.substring("_clock", 7, 2).cast("int")).otherwise(0)
    time = F.timestamp_seconds(F.unix_date("reading_date").cast("long") * 86400 + seconds)
    return typed.withColumn("reading_ts", F.when(F.col("_clock") != "", time)).drop("_clock")


def comparable() -> Column:
    """Whether a timed reading can agree with or contradict another one: it
    has a clock time, and all its numbers are finite."""
    finite = is_finite(F.col("lat")) & is_finite(F.col("lon")) & is_finite(F.col("uv_index"))
    return F.coalesce(F.col("reading_ts").isNotNull() & finite, F.lit(False))


def reading_conflicts(raw: DataFrame) -> DataFrame:
    """(lat, lon, reading_ts, readings, min_uv, max_uv) per station and time,
    as written, for which the readings give different UV values. Readings
    without a clock time or with a number that is not finite have no part."""
    timed = timed_readings(raw).where(comparable())
    found = timed.groupBy("lat", "lon", "reading_ts").agg(
        F.count(F.lit(1)).alias("readings"), F.min("uv_index").alias("min_uv"), F.max("uv_index").alias("max_uv")
    )
    return found.where("min_uv < max_uv")


def forecast_year(raw: DataFrame, year: int) -> DataFrame:
    """(ts, lat, lon, uv_index, predicted_uv) of every dated reading of
    ``year``: the median UV that earlier years had at the same station, month
    and clock hour; where they had none, at any station in that month and
    hour; failing that too, over all their readings (0 without any).

    Medians ignore rare spikes. A missing clock time or coordinate is a value
    of its own. The medians take one row per station, month and hour, however
    many readings there are.
    """
    day = leading_date(F.col("ts"))
    typed = raw.where(has_leading_date(F.col("ts"))).select(
        "ts",
        parse_number(F.col("lat")).alias("lat"),
        parse_number(F.col("lon")).alias("lon"),
        parse_number(F.col("uv_index"), "float").alias("uv_index"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.coalesce(written_hour(F.col("ts")), F.lit(-1)).alias("hour"),
    )
    typed = typed.withColumn("station", F.concat_ws(",", F.coalesce("lat", F.lit(float("nan"))), F.coalesce("lon", F.lit(float("nan")))))
    past = typed.where((F.col("year") < year) & is_finite(F.col("uv_index")))
    median = F.percentile_approx("uv_index", 0.5, 1000).cast("double")
    near = small_side(reliable_checkpoint(past.groupBy("station", "month", "hour").agg(median.alias("near"))))
    wide = small_side(reliable_checkpoint(past.groupBy("month", "hour").agg(median.alias("wide"))))
    overall = past.agg(median).first()[0] or 0.0
    coming = typed.where(F.col("year") == year)
    return (
        coming.join(near, ["station", "month", "hour"], "left")
        .join(wide, ["month", "hour"], "left")
        .select("ts", "lat", "lon", "uv_index", F.coalesce("near", "wide", F.lit(overall)).alias("predicted_uv"))
    )
