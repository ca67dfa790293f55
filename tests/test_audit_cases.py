"""Hand-made rows for cases that shared reference SQL cannot judge."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from helioguard.functions.csv_fields import csv_field_count, csv_fields
from helioguard.functions.territory import territory_of
from helioguard.operators import messages as M
from helioguard.operators import readings as R
from helioguard.operators import reports as P
from helioguard.operators.outcomes import outcome_correlation
from helioguard.operators.responses import INVALID_JSON, classify_responses
from helioguard.streaming.sinks import BatchLog


def test_every_station_has_its_territory(spark):
    # Written out here so that a wrong entry in the library's directory shows.
    stations = [
        (-34.04, 151.1, "New South Wales"),
        (-27.45, 153.03, "Queensland"),
        (-34.92, 138.62, "South Australia"),
        (-37.73, 145.1, "Victoria"),
        (-31.92, 115.96, "Western Australia"),
        (-42.99, 147.29, "Tasmania"),
        (-35.31, 149.2, "Australian Capital Territory"),
        (0.0, 0.0, "Northern Territory"),
    ]
    df = spark.createDataFrame(stations, "lat double, lon double, expected string")
    rows = df.select("expected", territory_of(F.col("lat"), F.col("lon")).alias("got")).collect()
    assert [r.got for r in rows] == [r.expected for r in rows]


def test_stray_quotes_follow_the_csv_reader(spark):
    # Made-up broken lines.
    lines = ['2014-01-10 12:00:00,-34.04,151.1,12.5"', 'a,b"c,d', '"x, y",z', '"a ""b"" c",d', '"",1,', "plain,line"]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", csv_fields(F.col("line")).alias("f")).collect()
    for row in rows:
        assert [f or "" for f in row.f] == next(csv.reader([row.line]))


def test_a_line_of_many_quoted_fields_passes(spark):
    line = ",".join(['"a,b"'] * 100_000)
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(csv_field_count(F.col("line"))).first()[0] == 100_000


@pytest.mark.parametrize(
    "body",
    ['{"result":{"uv":1}}}', '{"result":{"uv":1}} {"a":1}', '{"result":{"uv":1}] }', '{"result":{"uv":1}}, {"a":1}', '{"result":{"uv":1'],
)
def test_text_behind_a_json_value_is_invalid(spark, body):
    # Deliberately corrupted bodies.
    df = spark.createDataFrame([(1, body)], "response_id long, body string")
    assert classify_responses(df).first()["_reason"] == INVALID_JSON


def test_ties_of_one_year_are_listed_in_many_tasks(spark):
    ties = spark.range(40_000, numPartitions=8).select(F.lit(2014).alias("year"), F.lit(1).alias("month"), F.lit(9.0).alias("uv_index"))
    sizes = P.peak_months(ties, rows_per_task=1000).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 4 and sum(r["count"] for r in sizes) == 40_000


def test_nan_is_no_station_and_no_protection_hour(spark):
    raw = spark.createDataFrame(
        [
            ("2014-01-10 12:00:00", "-34.04", "151.1", "NaN"),
            ("2014-01-10 12:30:00", "-34.04", "151.1", "2.5"),
            ("2014-01-10 13:00:00", "-34.04", "151.1", "4"),
            ("2014-01-10", "-34.04", "151.1", "7"),
            ("2014-01-10 12:00:00", "NaN", "151.1", "1"),
        ],
        "ts string, lat string, lon string, uv_index string",
    )
    assert R.station_gaps(R.enrich_readings(raw)).count() == 1
    day = R.protection_hours(raw).filter("territory = 'New South Wales'").first()
    assert (day.hours_with_readings, day.protection_hours, day.max_uv) == (2, 1, 7.0)


def test_only_a_missing_log_reads_as_empty(spark, scratch):
    schema = spark.range(1).schema
    assert BatchLog(f"{scratch}/none").read(spark, schema).count() == 0
    with open(f"{scratch}/broken.parquet", "w") as file:
        file.write("not parquet")
    with pytest.raises(Exception):
        BatchLog(f"{scratch}/broken.parquet").read(spark, schema).count()


def test_latest_reading_ties_and_daily_maxima(spark):
    # Made-up messages: (partition, offset, key, value, arrival).
    noon, late = "2024-06-01T12:00Z", "2024-06-01T09:00Z"
    rows = [
        (0, 1, noon, "5 2024-06-01T11:00Z 8 Arrival", "2024-06-01 12:00:01"),
        (0, 2, noon, "4 2024-06-01T11:00Z 7 Arrival", "2024-06-01 12:00:02"),
        (0, 3, late, "9 2024-06-01T11:00Z 6 Arrival", "2024-06-01 23:00:00"),
        (1, 0, noon, "2 2024-06-01T11:00Z 3 Partition", "2024-06-01 12:00:01"),
        (0, 9, noon, "1 2024-06-01T11:00Z 9 Partition", "2024-06-01 12:00:01"),
        (2, 5, noon, "1 2024-06-01T11:00Z 1 Offset", "2024-06-01 12:00:01"),
        (2, 6, noon, "None 2024-06-01T11:00Z 2 Offset", "2024-06-01 12:00:01"),
        (2, 7, None, "7 2024-06-01T11:00Z 7 Offset", "2024-06-01 12:00:01"),
    ]
    messages = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, msg_key string, msg_value string, arrival string")
    readings = M.decode_messages(messages.withColumn("arrival_ts", F.col("arrival").cast("timestamp")))
    assert {r.city: r.uv_index for r in M.current_uv(readings).collect()} == {"Arrival": 4, "Partition": 2, "Offset": None}
    days = {r.city: (str(r.day), r.reported_max_uv, r.observed_max_uv) for r in M.daily_max(readings).collect()}
    assert days == {"Arrival": ("2024-06-01", 7, 9), "Partition": ("2024-06-01", 3, 2), "Offset": ("2024-06-01", 2, 1)}


def test_correlation_of_known_pairs(spark):
    rising = [("Incidence", 1.0, 10), ("Incidence", 2.0, 20), ("Incidence", 3.0, 30), ("Incidence", None, 5)]
    level = [("Mortality", 4.0, 1), ("Mortality", 4.0, 2)]
    joined = spark.createDataFrame(rising + level, "data_type string, max_uv double, case_count long")
    got = {r.data_type: (r.pairs, r.corr and round(r.corr, 12)) for r in outcome_correlation(joined).collect()}
    assert got == {"Incidence": (3, 1.0), "Mortality": (2, None)}
