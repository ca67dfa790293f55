"""The live job while it runs: quiet topics, printed batches and SQL on each batch."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from helioguard.operators import intervals, messages as M
from helioguard.schemas import MESSAGE_SCHEMA, UNKNOWN_ADVICE
from helioguard.sources.kafka import replay_topic, with_heartbeats
from helioguard.sources.sinks import read_current_version, write_table_version
from helioguard.streaming import advisory as A

START = dt.datetime(2024, 6, 1, 0, 0, 0)


def _message(offset: int, seconds: float, value: str | None, start: dt.datetime = START) -> tuple:
    return ("uv_index", 0, offset, None, value, start + dt.timedelta(seconds=seconds))


def _topic(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def readings(spark):
    # Made-up messages: two intervals with readings, three idle ones between them.
    rows = [_message(0, 1, "3 x 9 Avala"), _message(1, 2, "5 x 9 Rtanj"), _message(2, 90, "None x 9 Avala")]
    return M.decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))


def test_a_query_runs_on_every_interval(spark, readings):
    got = intervals.query_intervals(readings).orderBy("batch_time").collect()
    assert [r.readings for r in got] == [2, 0, 0, 0, 1] and got[0].avg_uv == 4.0 and got[0].cities == 2
    assert [r.advice for r in got] == [UNKNOWN_ADVICE] * 5
    assert {(b.batch_time - a.batch_time).total_seconds() for a, b in zip(got, got[1:])} == {21}
    biggest = intervals.query_intervals(readings, "SELECT city, uv_index FROM average ORDER BY uv_index DESC NULLS LAST LIMIT 1")
    assert sorted(r.city for r in biggest.collect()) == ["Avala", "Rtanj"]
    assert intervals.query_intervals(readings.limit(0)).count() == 0


def test_queries_with_queries_inside_see_one_interval(spark, readings):
    nested = intervals.query_intervals(readings, "SELECT city FROM average WHERE uv_index IN (SELECT max(uv_index) FROM average)")
    assert [r.city for r in nested.collect()] == ["Rtanj"]
    counted = intervals.query_intervals(readings, "WITH a AS (SELECT * FROM average) SELECT count(*) AS n FROM a")
    assert sorted(r.n for r in counted.collect()) == [0, 0, 0, 1, 2]


def test_a_failing_query_does_not_stop_the_job(spark, scratch, capsys):
    _topic(spark, f"{scratch}/topic", [_message(0, 1, "3 x 9 Avala")])
    stream = replay_topic(spark, f"{scratch}/topic")
    with pytest.raises(Exception, match="no_such_column"):
        A.batch_queries(stream, f"{scratch}/out", f"{scratch}/ck", "SELECT no_such_column FROM average").collect()
    assert "query failed at" in capsys.readouterr().out
    assert spark.read.parquet(f"{scratch}/out/readings").count() == 1


def test_a_quiet_topic_still_gives_advice(spark, scratch, capsys):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    _topic(spark, f"{scratch}/topic", [_message(0, 0, "3 x 9 Avala", now), _message(1, 0, "bad", now)])
    stream = with_heartbeats(replay_topic(spark, f"{scratch}/topic"))
    trigger = {"processingTime": "1 second"}
    A.live_advisory(stream, f"{scratch}/out", f"{scratch}/ck", "2 seconds", trigger, show=True)
    (query,) = spark.streams.active
    try:
        until = time.time() + 90
        while time.time() < until and capsys.readouterr().out.count("0 readings, 0 rejected, mean UV None: Unknown") < 1:
            time.sleep(0.5)
        time.sleep(8)
        _topic(spark, f"{scratch}/topic", [_message(2, 0, "7 x 9 Avala", dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))])
        printed = ""
        while time.time() < until and "mean UV 7.0" not in printed:
            time.sleep(0.5)
            printed += capsys.readouterr().out
    finally:
        query.stop()
        query.awaitTermination(30)
    assert "UTC, batch" in printed and "mean UV 7.0" in printed
    sums = A.MergedTable(f"{scratch}/out/advice", M.SUMS_MERGE)
    schema = M.window_sums(M.decode_messages(stream), interval="2 seconds").schema
    advice = M.advice_from_sums(sums.read(spark, schema)).orderBy("window_start").collect()
    assert {r.avg_uv for r in advice} == {3.0, None, 7.0}
    assert all(r.advice == UNKNOWN_ADVICE for r in advice if r.avg_uv is None)
    assert spark.read.parquet(f"{scratch}/out/readings").count() == 2 and spark.read.parquet(f"{scratch}/out/rejects").count() == 1


def test_heartbeats_are_no_messages(spark):
    rows = [_message(0, 1, "3 x 9 Avala"), ("_heartbeat", None, None, None, None, START)]
    records = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    assert records.where(M.is_heartbeat()).count() == 1
    idle = M.idle_readings(records).collect()
    assert len(idle) == 1 and idle[0].arrival_ts == START and idle[0].uv_index is None and idle[0].city is None


def test_quick_reruns_always_read_the_last_version(spark, scratch):
    for i in range(10):
        write_table_version(spark.range(i, i + 1), f"{scratch}/table")
        assert [r.id for r in read_current_version(spark, f"{scratch}/table").collect()] == [i]
    # A version that was never finished is not read.
    spark.range(99).select(F.col("id")).write.parquet(f"{scratch}/table/version=99990101T000000")
    assert read_current_version(spark, f"{scratch}/table").count() == 1
