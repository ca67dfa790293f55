"""Live-message jobs over the ``uv_messages`` table, replayed as a stream.

The table holds the records of the UV topic. Each job streams it with the
file source and runs the same streaming query that would consume Kafka,
with a checkpoint, until everything available is processed; the result is
the job's output table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helioguard.operators import messages as M
from helioguard.schemas import ADVICE_BANDS, SAFE_LEVEL_ADVICE, UNKNOWN_ADVICE
from helioguard.session import work_dir
from helioguard.sources.kafka import replay_topic
from helioguard.sources.tables import table_stream_path
from helioguard.streaming import advisory as A


def message_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_topic(spark, table_stream_path(base_dir, "uv_messages"))


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    wd = work_dir(spark, name)
    return f"{wd}/out", f"{wd}/checkpoint"


def stream_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded readings of every message that decodes."""
    return A.decoded_readings(message_stream(spark, base_dir), *_dirs(spark, "stream_readings"))


def stream_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that cannot be decoded, with the reason."""
    return A.rejected_messages(message_stream(spark, base_dir), *_dirs(spark, "stream_rejects"))


def stream_window_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean UV and advice per 21-second arrival window, cities pooled."""
    return A.window_advice(message_stream(spark, base_dir), *_dirs(spark, "stream_window_advice"))


def window_advice_dense(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 21-second advice series with its idle windows filled in."""
    return M.dense_window_advice(stream_window_advice(spark, base_dir))


def stream_city_window_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean UV and advice per city and 21-second arrival window."""
    return A.window_advice(
        message_stream(spark, base_dir), *_dirs(spark, "stream_city_window_advice"), by=("city",)
    ).select("city", "window_start", "window_end", "avg_uv", "advice")


def stream_event_window_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean UV and advice per 21-second poll-time window; late messages
    count in the window they describe."""
    return A.window_advice(
        message_stream(spark, base_dir), *_dirs(spark, "stream_event_window_advice"), time_col="event_ts"
    )


def stream_event_window_advice_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poll-time windows with a two-hour lateness allowance and bounded state."""
    return A.watermarked_event_advice(
        message_stream(spark, base_dir), *_dirs(spark, "stream_event_window_advice_watermarked")
    )


def stream_current_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest UV reading per city."""
    return A.current_uv(message_stream(spark, base_dir), *_dirs(spark, "stream_current_uv"))


def stream_city_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest UV reading of each city with the advice for its own level."""
    return A.current_advice(message_stream(spark, base_dir), *_dirs(spark, "stream_city_advice"))


def stream_daily_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported and observed daily maximum UV per city."""
    return A.daily_max(message_stream(spark, base_dir), *_dirs(spark, "stream_daily_max"))


def live_uv_advisory(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole live job; returns its 21-second advice table."""
    out, ck = _dirs(spark, "live_uv_advisory")
    return A.live_advisory(message_stream(spark, base_dir), out, ck)


def live_display(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live job's output: readings beside their window's advice."""
    return A.live_display(message_stream(spark, base_dir), *_dirs(spark, "live_uv_display"))


def batch_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each 21-second interval's readings, cities, UV and advice, by a query
    that runs on every batch; idle intervals included."""
    return A.batch_queries(message_stream(spark, base_dir), *_dirs(spark, "live_batch_sql"))


def readings_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every decoded message exactly once, stored by day."""
    return A.readings_archive(message_stream(spark, base_dir), *_dirs(spark, "live_readings_archive"))


def city_advice_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every moment at which a city's advice changes."""
    return M.advice_changes(A.decoded_readings(message_stream(spark, base_dir), *_dirs(spark, "city_advice_changes")))


# Expected-result SQL (DuckDB) over the raw table uv_messages.
_ISO_GUARD = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?Z$'"
_NUM_GUARD = r"'^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))$'"


def _iso_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, {_ISO_GUARD}) THEN try_strptime({x}, "
        "['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%MZ']) END"
    )


def _num_sql(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {_NUM_GUARD}) THEN TRY_CAST({x} AS DOUBLE) END"


_TOKENIZED = r"""
SELECT *, regexp_extract_all(msg_value, '\S+') AS tok FROM uv_messages
"""

STREAM_READINGS_SQL = f"""
SELECT kafka_partition, kafka_offset, {_iso_sql('msg_key')} AS event_ts,
       {_num_sql('tok[1]')} AS uv_index, {_iso_sql('tok[2]')} AS uv_max_ts,
       {_num_sql('tok[3]')} AS uv_index_max, tok[4] AS city, arrival_ts
FROM ({_TOKENIZED}) WHERE msg_value IS NOT NULL AND len(tok) >= 4
"""

STREAM_REJECTS_SQL = f"""
SELECT kafka_partition, kafka_offset, msg_key, msg_value,
       CASE WHEN msg_value IS NULL THEN 'null value' ELSE 'too few tokens' END AS reason
FROM ({_TOKENIZED}) WHERE msg_value IS NULL OR len(tok) < 4
"""

# The advice bands in SQL, from the same band list the jobs use.
ADVICE_SQL_EXPR = (
    f"CASE WHEN avg_uv = 0 THEN '{SAFE_LEVEL_ADVICE}' "
    + " ".join(f"WHEN avg_uv > {lo} AND avg_uv < {hi} THEN '{text}'" for lo, hi, text in ADVICE_BANDS)
    + f" ELSE '{UNKNOWN_ADVICE}' END"
)


def _window_sql(time_col: str, by: str = "") -> str:
    keys = f"{by}, " if by else ""
    where = f"WHERE {time_col} IS NOT NULL" if time_col == "event_ts" else ""
    start = f"make_timestamp(CAST(floor(epoch_us({time_col}) / 21000000) AS BIGINT) * 21000000)"
    return f"""
SELECT {keys}window_start, window_start + INTERVAL 21 SECOND AS window_end, avg_uv, {ADVICE_SQL_EXPR} AS advice
FROM (SELECT {keys}{start} AS window_start, avg(uv_index) AS avg_uv
      FROM ({STREAM_READINGS_SQL}) {where} GROUP BY ALL)
"""


STREAM_WINDOW_ADVICE_SQL = _window_sql("arrival_ts")
STREAM_CITY_WINDOW_ADVICE_SQL = _window_sql("arrival_ts", "city")
STREAM_EVENT_WINDOW_ADVICE_SQL = _window_sql("event_ts")

WINDOW_ADVICE_DENSE_SQL = f"""
WITH a AS ({STREAM_WINDOW_ADVICE_SQL}),
     g AS (SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 21 SECOND)) AS window_start FROM a)
SELECT g.window_start, g.window_start + INTERVAL 21 SECOND AS window_end, a.avg_uv, coalesce(a.advice, 'Unknown') AS advice
FROM g LEFT JOIN a USING (window_start)
"""

STREAM_CURRENT_UV_SQL = f"""
SELECT city, event_ts, uv_index FROM ({STREAM_READINGS_SQL}) WHERE event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city
    ORDER BY event_ts DESC, arrival_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
"""

STREAM_CITY_ADVICE_SQL = f"""
SELECT city, event_ts, uv_index, {ADVICE_SQL_EXPR.replace('avg_uv', 'uv_index')} AS advice
FROM ({STREAM_CURRENT_UV_SQL})
"""

STREAM_DAILY_MAX_SQL = f"""
WITH r AS (SELECT *, CAST(event_ts AS DATE) AS day FROM ({STREAM_READINGS_SQL}) WHERE event_ts IS NOT NULL)
SELECT city, day,
       arg_max(uv_index_max, (event_ts, arrival_ts, kafka_partition, kafka_offset)) AS reported_max_uv,
       max(uv_index) AS observed_max_uv
FROM r GROUP BY city, day
"""

LIVE_DISPLAY_SQL = f"""
SELECT w.window_start, kafka_partition, kafka_offset, event_ts, uv_index, uv_max_ts, uv_index_max, city, avg_uv, advice
FROM ({STREAM_READINGS_SQL}) r JOIN ({STREAM_WINDOW_ADVICE_SQL}) w
  ON r.arrival_ts >= w.window_start AND r.arrival_ts < w.window_end
"""

BATCH_SUMMARIES_SQL = f"""
WITH r AS (SELECT *, CAST(floor(epoch_us(arrival_ts) / 21000000) AS BIGINT) AS i FROM ({STREAM_READINGS_SQL})),
     g AS (SELECT unnest(generate_series(min(i), max(i))) AS i FROM r),
     a AS (SELECT g.i, count(r.i) AS readings, count(DISTINCT city) AS cities, avg(uv_index) AS avg_uv, max(uv_index) AS max_uv
           FROM g LEFT JOIN r USING (i) GROUP BY g.i)
SELECT make_timestamp((i + 1) * 21000000) AS batch_time, readings, cities, avg_uv, max_uv, {ADVICE_SQL_EXPR} AS advice FROM a
"""

# A message without a key is told apart by its place in the topic.
READINGS_ARCHIVE_SQL = f"""
SELECT event_ts, uv_index, uv_max_ts, uv_index_max, city, CAST(event_ts AS DATE) AS day FROM (
  SELECT DISTINCT ON (msg_key, msg_value, CASE WHEN msg_key IS NULL THEN (r.kafka_partition, r.kafka_offset) END) r.*
  FROM ({STREAM_READINGS_SQL.replace("SELECT kafka_partition", "SELECT msg_key, msg_value, kafka_partition", 1)}) r
)
"""

CITY_ADVICE_CHANGES_SQL = f"""
WITH r AS (
  SELECT DISTINCT *, {ADVICE_SQL_EXPR.replace('avg_uv', 'uv_index')} AS advice
  FROM ({STREAM_READINGS_SQL}) WHERE event_ts IS NOT NULL AND isfinite(uv_index)
), p AS (
  SELECT *, lag(advice) OVER (PARTITION BY city ORDER BY event_ts, arrival_ts, kafka_partition, kafka_offset) AS previous_advice
  FROM r
)
SELECT kafka_partition, kafka_offset, city, event_ts, uv_index, advice, previous_advice
FROM p WHERE previous_advice IS NULL OR advice <> previous_advice
"""
