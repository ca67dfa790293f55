"""Provider responses: flattening, rejects, and encode/decode round trips."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from helioguard.operators import messages as M
from helioguard.operators import responses as Q
from helioguard.schemas import RESPONSE_SCHEMA

T0 = dt.datetime(2021, 1, 5, 12, 0, 1, 123987)


def _responses(spark, bodies):
    rows = [(i, T0, 45.25, 19.77, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_flatten_reject_and_encode(spark):
    # Made-up provider bodies: valid, null members, wrong types, errors,
    # cut-off JSON, HTML and trailing text.
    bodies = [
        '{"result":{"uv":3.25,"uv_max_time":"2024-01-01T11:00:00.000Z","uv_max":4.5}}',
        '{"result":{"uv":null,"uv_max_time":"2024-01-01T11:00:00.000Z","uv_max":4.5}}',
        '{ "result" : { "uv_max": "4.5", "uv": 0.0004, "uv_max_time": 7 } , "x": [1] }',
        '{"error":"quota"}',
        "{",
        '{"result":{"uv":1.0,',
        "<html><body>502</body></html>",
        None,
        '{"result":1}',
        '{"result":{"uv":1}} trailing',
        "[1, 2]",
    ]
    df = _responses(spark, bodies)
    flat = {r.response_id: r for r in Q.flatten_responses(df).collect()}
    assert sorted(flat) == [0, 1, 2]
    assert (flat[0].uv_index, flat[0].uv_index_max) == (3.25, 4.5)
    assert flat[0].uv_max_ts == dt.datetime(2024, 1, 1, 11, 0)
    assert flat[1].uv_index is None
    assert (flat[2].uv_index, flat[2].uv_index_max, flat[2].uv_max_ts) == (0.0004, None, None)
    rejects = {r.response_id: r.reason for r in Q.response_rejects(df).collect()}
    assert rejects == {
        3: "no result",
        4: "invalid json",
        5: "invalid json",
        6: "invalid json",
        7: "no body",
        8: "no result",
        9: "invalid json",
        10: "no result",
    }
    encoded = {r.response_id: r for r in Q.encode_messages(Q.flatten_responses(df)).collect()}
    assert encoded[0].msg_key == "2021-01-05T12:00:01.123Z"
    assert encoded[0].msg_value == "3.25 2024-01-01T11:00:00.000Z 4.5 NoviSad"
    assert encoded[1].msg_value == "None 2024-01-01T11:00:00.000Z 4.5 NoviSad"
    assert encoded[2].msg_value == "0.0004 None None NoviSad"


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=30, deadline=None)
@given(
    rows=st.lists(
        st.tuples(
            st.one_of(st.none(), finite),
            st.one_of(st.none(), finite),
            st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2200, 1, 1)),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_decode_inverts_encode(spark, rows):
    flat = spark.createDataFrame(
        [(i, ts, uv, ts, mx) for i, (uv, mx, ts) in enumerate(rows)],
        "response_id long, polled_at timestamp, uv_index double, uv_max_ts timestamp, uv_index_max double",
    )
    encoded = Q.encode_messages(flat)
    topic = encoded.selectExpr(
        "'uv_index' AS topic", "0 AS kafka_partition", "response_id AS kafka_offset", "msg_key", "msg_value",
        "current_timestamp() AS arrival_ts",
    )
    decoded = {r.kafka_offset: r for r in M.decode_messages(topic).collect()}
    assert len(decoded) == len(rows)
    for i, (uv, mx, ts) in enumerate(rows):
        cut = ts.replace(microsecond=ts.microsecond // 1000 * 1000)
        d = decoded[i]
        assert (d.event_ts, d.uv_max_ts) == (cut, cut)
        assert (d.uv_index, d.uv_index_max, d.city) == (uv, mx, "NoviSad")


@settings(max_examples=30, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet=" \t abc1.", max_size=12)), min_size=1, max_size=30))
def test_accepted_plus_rejected_is_input(spark, values):
    rows = [("uv_index", 0, i, None, v, dt.datetime(2024, 6, 1)) for i, v in enumerate(values)]
    topic = spark.createDataFrame(
        rows,
        "topic string, kafka_partition int, kafka_offset long, msg_key string, msg_value string, arrival_ts timestamp",
    )
    accepted = {r.kafka_offset for r in M.decode_messages(topic).collect()}
    rejected = {r.kafka_offset for r in M.message_rejects(topic).collect()}
    assert accepted.isdisjoint(rejected) and accepted | rejected == set(range(len(values)))
    for i, v in enumerate(values):
        assert (i in accepted) == (v is not None and len(v.split()) >= 4)


def test_keys_and_days_ignore_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from helioguard.functions.parsing import iso_utc_text, parse_iso_utc, utc_day

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        df = spark.createDataFrame([("2021-01-05T23:30:01.123456Z",)], "k string").select(parse_iso_utc(F.col("k")).alias("t"))
        row = df.select(iso_utc_text(F.col("t")).alias("key"), utc_day(F.col("t")).alias("day")).first()
        assert row.key == "2021-01-05T23:30:01.123Z"
        assert row.day == dt.date(2021, 1, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_the_last_of_two_members_of_one_name_counts(spark):
    df = _responses(spark, ['{"result":{"uv":1.5,"uv":2.5,"uv_max":3},"a":1,"a":2}', '{"result":{"uv":1,"uv":2}'])
    assert [(r.response_id, r.uv_index, r.uv_index_max) for r in Q.flatten_responses(df).collect()] == [(0, 2.5, 3.0)]
    assert [(r.response_id, r.reason) for r in Q.response_rejects(df).collect()] == [(1, Q.INVALID_JSON)]
