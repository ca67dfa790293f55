"""How late live readings arrive, and how good the provider's forecasts are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioguard.functions.parsing import utc_day
from helioguard.operators.joins import small_side
from helioguard.operators.messages import accepted_rows, message_identity, with_tokens
from helioguard.session import reliable_checkpoint

# Minutes that a live job could wait for late readings.
ALLOWANCES = (0, 1, 5, 15, 60, 180, 720, 1440)
_INFINITY = float("inf")


def distinct_readings(messages: DataFrame) -> DataFrame:
    """Decoded readings of the messages, each once however often it was sent."""
    decodable = with_tokens(messages).where("_reason is null").withColumn("_message", message_identity())
    return accepted_rows(decodable.dropDuplicates(["_message"]))


def forecast_accuracy(readings: DataFrame) -> DataFrame:
    """(city, hours_ahead, forecasts, mean_abs_error, too_low) of the daily
    maxima that readings forecast, against the largest UV observed that day.

    A forecast counts if its peak lies ahead on the same UTC day, by its full
    hours ahead. City days without an observed UV are left out.
    """
    timed = readings.where(F.col("event_ts").isNotNull()).withColumn("day", utc_day(F.col("event_ts")))
    observed = timed.where(F.abs("uv_index") < _INFINITY).groupBy("city", "day").agg(F.max("uv_index").alias("observed"))
    ahead = F.unix_micros("uv_max_ts") - F.unix_micros("event_ts")
    forecasts = timed.where((F.abs("uv_index_max") < _INFINITY) & (ahead > 0) & (utc_day(F.col("uv_max_ts")) == F.col("day")))
    compared = forecasts.join(small_side(reliable_checkpoint(observed)), ["city", "day"])
    return compared.groupBy("city", F.floor(ahead / 3_600_000_000).cast("int").alias("hours_ahead")).agg(
        F.count("*").alias("forecasts"),
        F.avg(F.abs(F.col("uv_index_max") - F.col("observed"))).alias("mean_abs_error"),
        F.count_if(F.col("uv_index_max") < F.col("observed")).alias("too_low"),
    )


def lateness(readings: DataFrame, allowances: Sequence[int] = ALLOWANCES, interval_seconds: int = 21) -> DataFrame:
    """(allowance_minutes, lost_readings, lost_share, windows_changed): what a
    live job loses if it waits that long for late readings.

    A reading is late by the time that its poll lies behind the latest poll
    among all readings that arrived earlier. Arrivals are compared within their
    hour, and hours by their latest polls, so a long history spreads over many
    tasks. Redelivered records count once.
    """
    once = readings.where(F.col("event_ts").isNotNull()).dropDuplicates(["kafka_partition", "kafka_offset"])
    polled = once.select(F.unix_micros("event_ts").alias("poll"), F.unix_micros("arrival_ts").alias("arrival")).withColumn(
        "hour", F.floor(F.col("arrival") / 3_600_000_000)
    )
    hours = polled.groupBy("hour").agg(F.max("poll").alias("latest"))
    # One row for each hour of the stream, so one task can order them.
    before = F.max("latest").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = small_side(reliable_checkpoint(hours.select("hour", before.alias("before"))))
    earlier = Window.partitionBy("hour").orderBy("arrival").rangeBetween(Window.unboundedPreceding, -1)
    seen = polled.withColumn("within", F.max("poll").over(earlier)).join(hours, "hour")
    late = F.coalesce(F.greatest("before", "within") - F.col("poll"), F.lit(0))
    lost = {f"lost_{minutes}": late > minutes * 60_000_000 for minutes in allowances}
    window = F.floor(F.col("poll") / (interval_seconds * 1_000_000)).alias("window")
    windows = seen.groupBy(window).agg(F.count("*").alias("n"), *(F.count_if(c).alias(name) for name, c in lost.items()))
    totals = windows.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        *(F.struct(F.coalesce(F.sum(name), F.lit(0)).alias("lost"), F.count_if(F.col(name) > 0).alias("windows")).alias(name) for name in lost),
    )
    rows = F.array(*(F.struct(F.lit(minutes).alias("minutes"), F.col(f"lost_{minutes}").alias("of")) for minutes in allowances))
    return totals.select("n", F.explode(rows).alias("row")).select(
        F.col("row.minutes").alias("allowance_minutes"),
        F.col("row.of.lost").alias("lost_readings"),
        F.try_divide("row.of.lost", "n").alias("lost_share"),
        F.col("row.of.windows").alias("windows_changed"),
    )
