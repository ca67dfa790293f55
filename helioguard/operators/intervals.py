"""Any SQL query over each 21-second interval of live readings."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioguard.schemas import ADVICE_BANDS, SAFE_LEVEL_ADVICE, UNKNOWN_ADVICE

INTERVAL_SECONDS = 21
# The table name under which a query sees the readings of one interval.
BATCH_TABLE = "average"
_COLUMNS = {"event_ts": "datetime", "uv_index": "uv_index", "uv_max_ts": "datetime_max", "uv_index_max": "uv_index_max", "city": "city"}

_BANDS = " ".join(f"WHEN avg(uv_index) > {lo} AND avg(uv_index) < {hi} THEN '{text}'" for lo, hi, text in ADVICE_BANDS)
SUMMARY_QUERY = f"""
SELECT count(*) AS readings, count(DISTINCT city) AS cities, avg(uv_index) AS avg_uv, max(uv_index) AS max_uv,
       CASE WHEN avg(uv_index) = 0 THEN '{SAFE_LEVEL_ADVICE}' {_BANDS} ELSE '{UNKNOWN_ADVICE}' END AS advice
FROM {BATCH_TABLE}
"""


def _number(seconds) -> F.Column:
    return F.floor(F.unix_seconds(seconds) / INTERVAL_SECONDS)


def interval_bounds(rows: DataFrame) -> tuple[int, int] | None:
    """Numbers of the first and the last interval of ``arrival_ts`` in ``rows``."""
    number = _number("arrival_ts")
    first, last = rows.agg(F.min(number), F.max(number)).first()
    return None if first is None else (first, last)


def query_intervals(readings: DataFrame, query: str = SUMMARY_QUERY, bounds: tuple[int, int] | None = None) -> DataFrame:
    """The rows that ``query`` gives for each interval, with the interval's
    end as ``batch_time``.

    The query sees the readings of one interval as the table ``average``, with
    the columns ``datetime``, ``uv_index``, ``datetime_max``, ``uv_index_max``
    and ``city``. Every interval within ``bounds`` (by default from the first
    to the last reading) is queried, also those without readings.

    All intervals are queried at once, as a subquery for each row of a table of
    intervals, so a long history is one distributed job. Spark can't do so
    with a query that has further queries inside it: that takes a job for
    each interval, and suits the few intervals of a live batch.
    """
    spark = readings.sparkSession
    bounds = bounds or interval_bounds(readings) or (0, -1)
    first, last = bounds
    name = f"_{uuid.uuid4().hex}"
    rows = readings.select(_number("arrival_ts").alias("interval"), *(F.col(c).alias(new) for c, new in _COLUMNS.items()))
    columns = ", ".join(_COLUMNS.values())
    if len(re.findall(r"\bselect\b", query, re.I)) > 1 and first <= last:
        answers = None
        for number in range(first, last + 1):
            rows.where(F.col("interval") == number).drop("interval").createOrReplaceTempView(BATCH_TABLE)
            answer = spark.sql(query).select(F.timestamp_seconds(F.lit((number + 1) * INTERVAL_SECONDS)).alias("batch_time"), "*")
            answers = answer if answers is None else answers.unionByName(answer)
        spark.catalog.dropTempView(BATCH_TABLE)
        return answers
    # About a million interval numbers for each task.
    intervals = spark.range(first, last + 1, 1, max(1, (last - first) // 1_000_000 + 1))
    rows.createOrReplaceTempView(f"{name}_readings")
    intervals.createOrReplaceTempView(f"{name}_intervals")
    found = spark.sql(f"""
        SELECT timestamp_seconds((i.id + 1) * {INTERVAL_SECONDS}) AS batch_time, answer.*
        FROM {name}_intervals i, LATERAL (
            WITH {BATCH_TABLE} AS (SELECT {columns} FROM {name}_readings r WHERE r.interval = i.id)
            {query}
        ) AS answer
    """)
    for view in ("readings", "intervals"):
        spark.catalog.dropTempView(f"{name}_{view}")
    return found
