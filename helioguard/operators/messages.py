"""Live UV messages: decoding, rejects and the advisory aggregates.

A message value is ``UV UV_MAX_TIME UV_MAX CITY``. Decoding splits it on
runs of white space; a message with fewer than four tokens is rejected
alone, never taking the rest of its batch with it. Everything here is a
native expression or a standard aggregate, so the same functions run on a
batch DataFrame and inside a streaming query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioguard.functions.advice import advice_for
from helioguard.functions.parsing import parse_iso_utc, parse_number, utc_day
from helioguard.schemas import ADVICE_INTERVAL, HEARTBEAT_TOPIC, UNKNOWN_ADVICE

NULL_VALUE = "null value"
TOO_FEW_TOKENS = "too few tokens"

READING_COLUMNS = (
    "kafka_partition",
    "kafka_offset",
    "event_ts",
    "uv_index",
    "uv_max_ts",
    "uv_index_max",
    "city",
    "arrival_ts",
)

# Order of "latest": poll time, then arrival, then position in the topic.
_LATEST_ORDER = ("event_ts", "arrival_ts", "kafka_partition", "kafka_offset")


def is_heartbeat() -> Column:
    return F.col("topic").eqNullSafe(F.lit(HEARTBEAT_TOPIC))


def idle_readings(records: DataFrame) -> DataFrame:
    """The heartbeats among topic ``records`` as readings without a value, so
    that their windows exist."""
    return accepted_rows(with_tokens(records.where(is_heartbeat()).withColumn("msg_value", F.lit("- - - -")))).withColumn(
        "city", F.lit(None).cast("string")
    )


def with_tokens(messages: DataFrame) -> DataFrame:
    """Adds ``_tokens`` (the value's white-space separated tokens) and
    ``_reason`` (NULL when the message decodes)."""
    tokens = F.regexp_extract_all(F.col("msg_value"), F.lit(r"\S+"), 0)
    reason = F.when(F.col("msg_value").isNull(), F.lit(NULL_VALUE)).when(
        F.size("_tokens") < 4, F.lit(TOO_FEW_TOKENS)
    )
    return messages.withColumn("_tokens", tokens).withColumn("_reason", reason)


def accepted_rows(tokenized: DataFrame) -> DataFrame:
    tok = F.col("_tokens")
    return tokenized.where(F.col("_reason").isNull()).select(
        "kafka_partition",
        "kafka_offset",
        parse_iso_utc(F.col("msg_key")).alias("event_ts"),
        parse_number(F.get(tok, 0)).alias("uv_index"),
        parse_iso_utc(F.get(tok, 1)).alias("uv_max_ts"),
        parse_number(F.get(tok, 2)).alias("uv_index_max"),
        F.get(tok, 3).alias("city"),
        "arrival_ts",
    )


def rejected_rows(tokenized: DataFrame) -> DataFrame:
    return tokenized.where(F.col("_reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "msg_key", "msg_value", F.col("_reason").alias("reason")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed readings of the messages that decode: kafka_partition,
    kafka_offset, event_ts (the key as a UTC instant), uv_index, uv_max_ts,
    uv_index_max, city (the fourth token) and arrival_ts. Numbers and times
    that do not parse are NULL and the row stays."""
    return accepted_rows(with_tokens(messages))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, unchanged, with the reason: 'null value'
    or 'too few tokens'."""
    return rejected_rows(with_tokens(messages))


def window_advice(
    readings: DataFrame,
    time_col: str = "arrival_ts",
    by: Sequence[str] = (),
    interval: str = ADVICE_INTERVAL,
) -> DataFrame:
    """Mean UV and advice per tumbling window of ``time_col`` (aligned to the
    Unix epoch), optionally per ``by`` columns. Columns: *by, window_start,
    window_end, avg_uv, advice. A window exists when it holds a reading."""
    agg = readings.groupBy(*by, F.window(time_col, interval).alias("_w")).agg(
        F.avg("uv_index").alias("avg_uv")
    )
    return agg.select(
        *by,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "avg_uv",
        advice_for(F.col("avg_uv")).alias("advice"),
    )


def window_sums(
    readings: DataFrame,
    time_col: str = "arrival_ts",
    by: Sequence[str] = (),
    interval: str = ADVICE_INTERVAL,
) -> DataFrame:
    """Sum and count of UV per window (and ``by`` columns), for part of the
    readings. Merged with :data:`SUMS_MERGE`, the sums of all parts give
    :func:`advice_from_sums`."""
    agg = readings.groupBy(*by, F.window(time_col, interval).alias("_w")).agg(
        F.sum(F.col("uv_index").cast("double")).alias("sum_uv"), F.count("uv_index").alias("uv_count")
    )
    window = F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    return agg.select(*by, *window, "sum_uv", "uv_count")


SUMS_MERGE = {"sum_uv": F.sum, "uv_count": F.sum}


def advice_from_sums(sums: DataFrame) -> DataFrame:
    """The rows of :func:`window_advice`, from merged sums."""
    mean = sums.withColumn("avg_uv", F.try_divide("sum_uv", "uv_count")).drop("sum_uv", "uv_count")
    return mean.withColumn("advice", advice_for(F.col("avg_uv")))


def batch_advice(readings: DataFrame) -> DataFrame:
    """One row for a whole batch of readings: its mean UV over all cities and
    the advice; an empty batch gives a NULL mean and the unknown advice."""
    return readings.agg(F.avg("uv_index").alias("avg_uv")).select(
        "avg_uv", advice_for(F.col("avg_uv")).alias("advice")
    )


def dense_window_advice(advice: DataFrame, interval_seconds: int = 21) -> DataFrame:
    """The advice series with every window from the first to the last,
    windows without readings included with a NULL mean and unknown advice.

    The window numbers are generated with a distributed ``range`` and joined
    to the advice on the window start, so no window list passes through the
    driver; only the first and last window numbers do.
    """
    spark = advice.sparkSession
    secs = F.unix_seconds("window_start")
    lo, hi = advice.agg(F.min(secs), F.max(secs)).first()
    schema = "window_start timestamp, window_end timestamp, avg_uv double, advice string"
    if lo is None:
        return spark.createDataFrame([], schema)
    first, last = lo // interval_seconds, hi // interval_seconds
    # About a million window numbers per partition of the generated grid.
    parts = max(1, (last - first + 1) // 1_000_000 + 1)
    grid = spark.range(first, last + 1, 1, parts).select(
        F.timestamp_seconds(F.col("id") * interval_seconds).alias("window_start")
    )
    return grid.join(advice.select("window_start", "avg_uv", "advice"), "window_start", "left").select(
        "window_start",
        (F.col("window_start") + F.make_interval(secs=F.lit(interval_seconds))).alias("window_end"),
        "avg_uv",
        F.coalesce(F.col("advice"), F.lit(UNKNOWN_ADVICE)).alias("advice"),
    )


def _latest(*value_cols: str) -> Column:
    return F.max(F.struct(*_LATEST_ORDER, *value_cols))


def city_latest(readings: DataFrame) -> DataFrame:
    """(city, latest) with each city's latest reading as a struct, for part of
    the readings; :data:`LATEST_MERGE` merges parts."""
    return readings.where(F.col("event_ts").isNotNull()).groupBy("city").agg(_latest("uv_index").alias("latest"))


LATEST_MERGE = {"latest": F.max}


def uv_from_latest(latest: DataFrame) -> DataFrame:
    """The rows of :func:`current_uv`, from merged latest readings."""
    return latest.select("city", F.col("latest.event_ts").alias("event_ts"), F.col("latest.uv_index").alias("uv_index"))


def current_uv(readings: DataFrame) -> DataFrame:
    """(city, event_ts, uv_index) of each city's latest reading: the latest
    poll time, ties broken by arrival, then partition and offset. A late
    message never replaces a newer reading."""
    return uv_from_latest(city_latest(readings))


def city_days(readings: DataFrame) -> DataFrame:
    """(city, day, latest, observed_max_uv) per UTC day of the poll time, for
    part of the readings; :data:`DAYS_MERGE` merges parts."""
    dated = readings.where(F.col("event_ts").isNotNull()).withColumn("day", utc_day(F.col("event_ts")))
    return dated.groupBy("city", "day").agg(
        _latest("uv_index_max").alias("latest"), F.max("uv_index").alias("observed_max_uv")
    )


DAYS_MERGE = {"latest": F.max, "observed_max_uv": F.max}


def max_from_days(days: DataFrame) -> DataFrame:
    """The rows of :func:`daily_max`, from merged days."""
    return days.select("city", "day", F.col("latest.uv_index_max").alias("reported_max_uv"), "observed_max_uv")


def daily_max(readings: DataFrame) -> DataFrame:
    """(city, day, reported_max_uv, observed_max_uv) per city and UTC day of
    the poll time: the provider's forecast maximum from the day's latest
    reading beside the largest UV actually observed."""
    return max_from_days(city_days(readings))


def with_own_advice(current: DataFrame) -> DataFrame:
    """The rows of :func:`current_uv` with the advice that each reading's own
    UV level gets, rather than a pooled window mean."""
    return current.withColumn("advice", advice_for(F.col("uv_index")))


def advice_changes(readings: DataFrame) -> DataFrame:
    """(kafka_partition, kafka_offset, city, event_ts, uv_index, advice,
    previous_advice) of every reading whose advice differs from that of the
    city's reading just before it in poll-time order, and of each city's first.

    Redelivered records count once; readings without a poll time or a finite
    UV are passed over. Readings are ordered within a city's day, and days are
    then linked by their first and last readings, so a city that sends most of
    the messages still spreads over many tasks.
    """
    columns = ("kafka_partition", "kafka_offset", "city", "event_ts", "uv_index", "advice")
    usable = readings.where(F.col("event_ts").isNotNull() & (F.abs("uv_index") < float("inf")))
    rated = usable.dropDuplicates(["kafka_partition", "kafka_offset"]).select(
        "*", utc_day(F.col("event_ts")).alias("day"), advice_for(F.col("uv_index")).alias("advice")
    )
    in_day = Window.partitionBy("city", "day").orderBy(*_LATEST_ORDER)
    within = rated.withColumn("previous_advice", F.lag("advice").over(in_day)).where("advice != previous_advice")

    reading = F.struct(*_LATEST_ORDER, "uv_index", "advice")
    days = rated.groupBy("city", "day").agg(F.min(reading).alias("first"), F.max(reading)["advice"].alias("last"))
    before = F.lag("last").over(Window.partitionBy("city").orderBy("day"))
    firsts = days.select("city", "first.*", before.alias("previous_advice"))
    changed = firsts.where(F.col("previous_advice").isNull() | (F.col("advice") != F.col("previous_advice")))
    return within.select(*columns, "previous_advice").unionByName(changed.select(*columns, "previous_advice"))


def beside_advice(readings: DataFrame, advice: DataFrame, interval: str = ADVICE_INTERVAL) -> DataFrame:
    """Every reading beside the mean UV and advice of its arrival window."""
    placed = readings.withColumn("window_start", F.window("arrival_ts", interval)["start"])
    return placed.join(advice.drop("window_end"), "window_start").select(
        "window_start", *(c for c in READING_COLUMNS if c != "arrival_ts"), "avg_uv", "advice"
    )


def message_identity() -> Column:
    """A hash that is equal for deliveries of one message: those with the same
    key and value, or without a key those with the same place in the topic."""
    place = F.concat_ws(":", F.lit("place"), "kafka_partition", "kafka_offset")
    content = F.concat_ws(":", F.lit("content"), F.length("msg_key"), "msg_key", "msg_value")
    return F.unhex(F.sha2(F.when(F.col("msg_key").isNull(), place).otherwise(content), 256))
