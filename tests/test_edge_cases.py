"""Hand-made inputs for the cleaning, report and advice rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helioguard.functions.advice import advice_for
from helioguard.functions.parsing import leading_date, parse_int, parse_number
from helioguard.operators import messages as M
from helioguard.operators import readings as R
from helioguard.operators import reports as P
from helioguard.schemas import UV_READING_SCHEMA

# Made-up readings covering equal coordinate spellings, an offset timestamp,
# junk UV, NULL coordinates, a leap day, impossible dates and junk timestamps.
READINGS = [
    ("2014-01-10 12:00:00", "-34.04", "151.1", "12.5"),
    ("2014-01-11 12:00:00", "-34.04", "151.10", "12.5"),
    ("2014-12-31T23:30:00-05:00", "-27.45", "153.03", "12.5"),
    ("2014-06-15 12:00:00", "-37.73", "145.1", "2.5"),
    ("2014-06-15 12:01:00", "-37.73", "145.1", "n/a"),
    ("2015-02-01 12:00:00", "-34.92", "138.62", "11"),
    ("2015-02-01 12:00:00", "-31.92", "115.96", "13"),
    ("2015-07-01 12:00:00", "-42.99", "147.29", "-0.5"),
    ("2015-07-01 12:00:00", "-35.31", "149.2", "1.5"),
    ("2015-10-01 12:00:00", "-12.43", "130.89", "14"),
    ("2015-10-02 12:00:00", None, None, "9"),
    ("2016-12-31 12:00:00", "-34.04", "151.1", None),
    ("31/12/2014 12:00", "-34.04", "151.1", "99"),
    (" 2014-03-01 12:00", " -34.040", "151.1 ", " 3.45 "),
    ("2014-02-30 12:00:00", "-34.04", "151.1", "1"),
    ("ERR", "-34.04", "151,1", "1"),
    ("", None, None, None),
    (None, "NaN", "", "-"),
]


def _raw(spark):
    return spark.createDataFrame(READINGS, UV_READING_SCHEMA)


def test_cleaning_keeps_dated_rows_only(spark):
    clean = R.enrich_readings(_raw(spark))
    assert clean.count() == 13
    assert R.undated_readings(_raw(spark)).count() == 5
    row = clean.where("reading_date = DATE'2014-03-01'").first()
    assert (row.lat, row.lon, row.uv_index, row.territory) == (-34.04, 151.1, 3.450000047683716, "New South Wales")
    leap = clean.where("year = 2016").first()
    assert leap.day_of_year == 366 and leap.uv_index is None


def test_offset_timestamps_keep_their_written_date(spark):
    clean = R.enrich_readings(_raw(spark))
    row = clean.where("territory = 'Queensland'").first()
    assert row.reading_date == dt.date(2014, 12, 31) and row.year == 2014


def test_yearly_stats_and_territories(spark):
    summary = P.month_summary(R.typed_readings(_raw(spark)))
    stats = {r.year: (r.max_uv, r.avg_uv) for r in P.yearly_stats(summary).collect()}
    assert stats[2016] == (None, None)
    assert stats[2015][0] == 14.0
    assert abs(stats[2015][1] - (11 + 13 - 0.5 + 1.5 + 14 + 9) / 6) < 1e-9
    nt = P.territory_year(summary).where("territory = 'Northern Territory' AND year = 2015").first()
    assert (nt.max_uv, nt.avg_uv) == (14.0, 11.5)


def test_peak_months_repeat_ties(spark):
    typed = R.typed_readings(_raw(spark))
    rows = [tuple(r) for r in P.peak_months(typed).collect()]
    assert sorted(rows) == [(2014, 1, 12.5), (2014, 1, 12.5), (2014, 12, 12.5), (2015, 10, 14.0)]
    distinct = [tuple(r) for r in P.peak_months_distinct(P.month_summary(typed)).collect()]
    assert distinct == [(2014, 1, 12.5), (2014, 12, 12.5), (2015, 10, 14.0)]


def test_lenient_number_and_date_parsing(spark):
    texts = ["12", " 3.45 ", "\t5\t", "1e3", "NaN", "-Infinity", "1d", "151,1", "", "0x10", "-", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_number(F.col("s"))).collect()]
    assert got[:4] == [12.0, 3.45, 5.0, 1000.0]
    assert got[4] != got[4] and got[5] == float("-inf")
    assert got[6:] == [None] * 6
    years = spark.createDataFrame([(t,) for t in [" 2015", "2015.0", "+7", "20 15"]], "s string")
    assert [r[0] for r in years.select(parse_int(F.col("s"))).collect()] == [2015, None, 7, None]
    dates = spark.createDataFrame(
        [(t,) for t in ["2016-02-29", "2015-02-29", "2014-01-01T", "2014-01-01x", "2014-01-01\t"]], "s string"
    )
    assert [r[0] for r in dates.select(leading_date(F.col("s"))).collect()] == [
        dt.date(2016, 2, 29),
        None,
        dt.date(2014, 1, 1),
        None,
        dt.date(2014, 1, 1),
    ]


def test_advice_bands_and_edges(spark):
    means = [0.0, -0.0, 1.0, 2.0, 2.5, 4.0, 5.0, 6.0, 7.9, 8.0, 9.0, -1.0, float("nan"), None]
    df = spark.createDataFrame([(m,) for m in means], "m double")
    got = [r[0] for r in df.select(advice_for(F.col("m"))).collect()]
    assert got == [
        "Safe",
        "Safe",
        "Wear sunglasses",
        "Unknown",
        "Wear sunglasses, cover head and body and use low SPF sunscreen",
        "Unknown",
        "Cover head and body, use high SPF sunscreen, limit sun from 11am-5am",
        "Unknown",
        "Cover head and body, use high SPF sunscreen, avoid sun from 11am-5am",
        "Unknown",
        "Unknown",
        "Unknown",
        "Unknown",
        "Unknown",
    ]


def _messages(spark):
    # Made-up topic records: arrival seconds after the epoch and values.
    rows = [
        (0, "0 T 9.5 NoviSad"),
        (21, "1.0 T 9.5 NoviSad"),
        (41, "3.0 T 9.5 Nis"),
        (42, "2.5 T 9.5 NoviSad"),
        (47, "None T 9.5 NoviSad"),
        (63, "5.0 T 9.5 Novi Sad"),
        (84, "7.0 T 9.5 NoviSad"),
        (89, "1.0 T"),
        (126, "9.0 T 9.5 NoviSad"),
        (147, "1.5\t\tT 9.5 NoviSad"),
        (150, None),
    ]
    return spark.createDataFrame(
        [("uv_index", 0, i, "2021-01-05T12:00Z", v, dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)) for i, (s, v) in enumerate(rows)],
        "topic string, kafka_partition int, kafka_offset long, msg_key string, msg_value string, arrival_ts timestamp",
    )


def test_window_advice_and_dense_series(spark):
    readings = M.decode_messages(_messages(spark))
    assert readings.count() == 9
    assert [r.reason for r in M.message_rejects(_messages(spark)).orderBy("kafka_offset").collect()] == [
        "too few tokens",
        "null value",
    ]
    cities = {r.city for r in readings.collect()}
    assert cities == {"NoviSad", "Nis", "Novi"}
    advice = M.window_advice(readings)
    got = {int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()): (r.avg_uv, r.advice) for r in advice.collect()}
    assert got == {
        0: (0.0, "Safe"),
        21: (2.0, "Unknown"),
        42: (2.5, "Wear sunglasses, cover head and body and use low SPF sunscreen"),
        63: (5.0, "Cover head and body, use high SPF sunscreen, limit sun from 11am-5am"),
        84: (7.0, "Cover head and body, use high SPF sunscreen, avoid sun from 11am-5am"),
        126: (9.0, "Unknown"),
        147: (1.5, "Wear sunglasses"),
    }
    dense = M.dense_window_advice(advice).orderBy("window_start").collect()
    assert len(dense) == 8
    idle = [r for r in dense if r.avg_uv is None]
    assert len(idle) == 1 and idle[0].advice == "Unknown"
    assert int(idle[0].window_start.replace(tzinfo=dt.timezone.utc).timestamp()) == 105
    starts = [r.window_start for r in dense]
    assert all((b - a).total_seconds() == 21 for a, b in zip(starts, starts[1:]))
    pooled = M.batch_advice(readings).first()
    assert pooled.avg_uv == 29 / 8
    assert pooled.advice == "Wear sunglasses, cover head and body and use low SPF sunscreen"


def test_station_gaps(spark):
    # Made-up readings: one station on days 1, 2, 5 (twice) and 9; another
    # on one day; one row without coordinates.
    rows = [(f"2015-03-0{d} 12:00", "-34.04", "151.1", "1") for d in (1, 2, 5, 5, 9)]
    rows += [("2015-03-04 10:00", "-12.43", "130.89", "2"), ("2015-03-04 10:00", None, None, "2")]
    gaps = {(r.lat, r.lon): r for r in R.station_gaps(R.enrich_readings(spark.createDataFrame(rows, UV_READING_SCHEMA))).collect()}
    assert set(gaps) == {(-34.04, 151.1), (-12.43, 130.89)}
    nsw = gaps[(-34.04, 151.1)]
    assert (nsw.days_reported, nsw.missing_days, nsw.gaps, nsw.longest_gap_days) == (4, 5, 2, 3)
    assert (nsw.first_day, nsw.last_day) == (dt.date(2015, 3, 1), dt.date(2015, 3, 9))
    other = gaps[(-12.43, 130.89)]
    assert (other.territory, other.days_reported, other.missing_days, other.gaps) == ("Northern Territory", 1, 0, 0)


def test_written_hour_and_protection_hours(spark):
    from helioguard.functions.parsing import written_hour

    texts = ["2014-01-10T13:05:00+10:00", " 2014-01-10 07:59", "2014-01-10 25:00", "2014-01-10", "10/01/2014 13:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(written_hour(F.col("s"))).collect()] == [13, 7, None, None, None, None]
    # Made-up readings of one station on one day.
    rows = [
        ("2015-01-05 09:10", "-34.04", "151.1", "2.5"),
        ("2015-01-05 09:50", "-34.04", "151.1", "3.0"),
        ("2015-01-05 10:20", "-34.04", "151.1", "2.9"),
        ("2015-01-05 11:00", "-34.04", "151.1", "n/a"),
        ("2015-01-05", "-34.04", "151.1", "9"),
    ]
    got = R.protection_hours(spark.createDataFrame(rows, UV_READING_SCHEMA)).collect()
    assert [(r.territory, r.hours_with_readings, r.protection_hours, r.max_uv) for r in got] == [
        # The reading without a clock time counts for the day's maximum.
        ("New South Wales", 3, 1, 9.0)
    ]


def test_nan_uv_makes_its_year_nan(spark):
    # Made-up readings: one NaN UV in 2014, none in 2015.
    rows = [
        ("2014-01-10 12:00", "-34.04", "151.1", "3"),
        ("2014-01-11 12:00", "-34.04", "151.1", "NaN"),
        ("2015-01-10 12:00", "-34.04", "151.1", "4"),
    ]
    summary = P.month_summary(R.typed_readings(spark.createDataFrame(rows, UV_READING_SCHEMA)))
    stats = {r.year: (r.max_uv, r.avg_uv) for r in P.yearly_stats(summary).collect()}
    assert all(v != v for v in stats[2014])
    assert stats[2015] == (4.0, 4.0)


def test_peak_months_when_every_reading_ties(spark):
    # Made-up readings: a year where all 3,000 readings share the maximum.
    rows = [(f"2016-0{1 + i % 3}-1{i % 9} 12:00", "-34.04", "151.1", "5") for i in range(3000)]
    typed = R.typed_readings(spark.createDataFrame(rows, UV_READING_SCHEMA))
    peaks = P.peak_months(typed)
    assert peaks.count() == 3000
    counts = {(r.month, r.n) for r in peaks.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {(1, 1000), (2, 1000), (3, 1000)}
