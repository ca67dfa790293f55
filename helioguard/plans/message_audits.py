"""Audits of the live topic over the ``uv_messages`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helioguard.operators import message_audits as A
from helioguard.operators.messages import decode_messages
from helioguard.plans.live import READINGS_ARCHIVE_SQL, STREAM_READINGS_SQL
from helioguard.sources.tables import load_table


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the provider's forecast of the day's maximum UV is off, by city
    and hours ahead of the peak."""
    return A.forecast_accuracy(A.distinct_readings(load_table(spark, base_dir, "uv_messages")))


def lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and 21-second results lost for each time that the live job could wait."""
    return A.lateness(decode_messages(load_table(spark, base_dir, "uv_messages")))


# Expected-result SQL (DuckDB) over uv_messages.
FORECAST_ACCURACY_SQL = f"""
WITH r AS (SELECT * FROM ({READINGS_ARCHIVE_SQL}) WHERE event_ts IS NOT NULL),
     o AS (SELECT city, day, max(uv_index) AS observed FROM r WHERE isfinite(uv_index) GROUP BY ALL)
SELECT city, CAST(floor((epoch_us(uv_max_ts) - epoch_us(event_ts)) / 3600000000) AS INTEGER) AS hours_ahead,
       count(*) AS forecasts, avg(abs(uv_index_max - observed)) AS mean_abs_error, count_if(uv_index_max < observed) AS too_low
FROM r JOIN o USING (city, day)
WHERE isfinite(uv_index_max) AND uv_max_ts > event_ts AND CAST(uv_max_ts AS DATE) = day
GROUP BY ALL
"""

LATENESS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) event_ts, arrival_ts FROM ({STREAM_READINGS_SQL}) WHERE event_ts IS NOT NULL),
     d AS (SELECT floor(epoch_us(event_ts) / 21000000) AS w,
                  coalesce(epoch_us(max(event_ts) OVER (ORDER BY arrival_ts
                      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) - epoch_us(event_ts), 0) AS late FROM r)
SELECT CAST(a AS INTEGER) AS allowance_minutes, count_if(late > a * 60000000::BIGINT) AS lost_readings,
       count_if(late > a * 60000000::BIGINT) / nullif(count(late), 0) AS lost_share,
       count(DISTINCT w) FILTER (late > a * 60000000::BIGINT) AS windows_changed
FROM (SELECT unnest({list(A.ALLOWANCES)}) AS a) LEFT JOIN d ON true GROUP BY a
"""
