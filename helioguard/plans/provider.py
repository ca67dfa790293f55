"""UV-provider jobs over the ``uv_responses`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from helioguard.operators import responses as Q
from helioguard.schemas import RESPONSE_SCHEMA, UV_TOPIC
from helioguard.session import work_dir
from helioguard.sources.sinks import write_table
from helioguard.sources.tables import load_table, table_stream_path
from helioguard.streaming.publisher import TopicSink, poll_messages, publish_polls
from helioguard.streaming.sinks import BatchLog


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "uv_responses")


def api_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current UV, time of the daily maximum and maximum UV of each response."""
    return Q.flatten_responses(responses(spark, base_dir))


def api_response_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses without a UV result, with the reason, written as a table."""
    return write_table(Q.response_rejects(responses(spark, base_dir)), work_dir(spark, "api_response_rejects"))


def message_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live message (key and value) of each response with a result."""
    return Q.encode_messages(api_flatten(spark, base_dir))


def safe_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortest safe time in the sun per location, day and skin type."""
    return Q.safe_exposure(responses(spark, base_dir))


def uv_poll_publisher(spark: SparkSession, base_dir: str, servers: str | None = None, topic: str = UV_TOPIC) -> DataFrame:
    """Stream the stored responses, publish their messages, and return the
    published records. Without Kafka servers the records go to a topic
    folder under the job's work folder and are read back from it; with
    Kafka they are the messages of the same responses, one per record."""
    wd = work_dir(spark, "uv_poll_publisher")
    stream = spark.readStream.schema(RESPONSE_SCHEMA).parquet(table_stream_path(base_dir, "uv_responses"))
    sink = TopicSink(topic, servers=servers, folder=f"{wd}/topic")
    publish_polls(stream, sink, f"{wd}/rejects", f"{wd}/checkpoint")
    if servers:
        return poll_messages(responses(spark, base_dir))
    return BatchLog(f"{wd}/topic").read(spark, _RECORD_SCHEMA).select("msg_key", "msg_value")


_RECORD_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in ("msg_key", "msg_value", "topic")]
)

# Expected-result SQL (DuckDB) over the raw table uv_responses. DuckDB's JSON
# functions check validity of the whole document and report member types.
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

API_FLATTEN_SQL = rf"""
SELECT response_id, polled_at,
       CASE WHEN json_type(body, '$.result.uv') IN {_NUMBER_TYPES} THEN CAST(body ->> '$.result.uv' AS DOUBLE) END AS uv_index,
       CASE WHEN json_type(body, '$.result.uv_max_time') = 'VARCHAR'
             AND regexp_matches(body ->> '$.result.uv_max_time', '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,9}})?)?Z$')
            THEN try_strptime(body ->> '$.result.uv_max_time',
                 ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%MZ']) END AS uv_max_ts,
       CASE WHEN json_type(body, '$.result.uv_max') IN {_NUMBER_TYPES} THEN CAST(body ->> '$.result.uv_max' AS DOUBLE) END AS uv_index_max
FROM uv_responses
WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'OBJECT'
"""

API_RESPONSE_REJECTS_SQL = """
SELECT response_id, polled_at, http_status,
       CASE WHEN body IS NULL THEN 'no body'
            WHEN NOT json_valid(body) THEN 'invalid json'
            ELSE 'no result' END AS reason
FROM uv_responses
WHERE body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
   OR coalesce(json_type(body, '$.result'), '') <> 'OBJECT'
"""

_SAFE_MINUTES = "json_extract(body, '$.result.safe_exposure_time.st' || skin_type)"
SAFE_EXPOSURE_SQL = f"""
WITH r AS (
  SELECT DISTINCT response_id, lat, lng, CAST(polled_at AS DATE) AS day, body FROM uv_responses
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'OBJECT'
), m AS (
  SELECT lat, lng, day, CAST(skin_type AS INTEGER) AS skin_type,
         CASE WHEN json_type({_SAFE_MINUTES}) IN {_NUMBER_TYPES} THEN CAST({_SAFE_MINUTES} AS DOUBLE) END AS minutes
  FROM r CROSS JOIN range(1, 7) k(skin_type)
)
SELECT lat, lng, day, skin_type, min(minutes) AS safe_minutes, count(*) AS responses
FROM m WHERE minutes IS NOT NULL GROUP BY ALL
"""
