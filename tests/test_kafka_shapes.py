"""Column shaping around the Kafka source and sink (no broker needed)."""

from __future__ import annotations

import datetime as dt

from helioguard.operators import messages as M
from helioguard.sources.kafka import kafka_records, topic_records


def test_source_rows_become_topic_records(spark):
    # Made-up Kafka source rows: binary key and value, as the connector gives them.
    rows = [
        (b"2024-06-01T10:00:00.000Z", b"3.5 2024-06-01T11:00:00.000Z 8.1 NoviSad", "uv_index", 0, 7, dt.datetime(2024, 6, 1, 10, 0, 1)),
        (None, b"None None None", "uv_index", 1, 3, dt.datetime(2024, 6, 1, 10, 0, 2)),
    ]
    raw = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    records = topic_records(raw)
    assert records.columns == ["topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "arrival_ts"]
    decoded = M.decode_messages(records).collect()
    assert [(r.kafka_offset, r.uv_index, r.city) for r in decoded] == [(7, 3.5, "NoviSad")]
    assert [r.reason for r in M.message_rejects(records).collect()] == ["too few tokens"]


def test_published_records_are_utf8_key_value(spark):
    df = spark.createDataFrame([("2024-06-01T10:00:00.000Z", "3.5 T 8.1 Novi Sád")], "msg_key string, msg_value string")
    row = kafka_records(df).first()
    assert bytes(row.key).decode("utf-8") == "2024-06-01T10:00:00.000Z"
    assert bytes(row.value).decode("utf-8") == "3.5 T 8.1 Novi Sád"
