"""Which readings are trusted, and what is made of them, on a few rows."""

from __future__ import annotations

import pytest

from helioguard.operators import trust as T

COLUMNS = "ts string, lat string, lon string, uv_index string"


def judged(spark, *rows):
    return T.judge_readings(spark.createDataFrame(list(rows), COLUMNS))


def test_every_rejected_row_has_its_reason(spark):
    rows = judged(
        spark,
        ("2014-01-01 12:00:00", "-30", "150", "9"),
        ("2014-01-01T12:00", "-30.0", " 150", "9.0"),
        ("2014-01-01 13:00", "-30", "150", "8"),
        ("2014-01-01 13:00", "-30", "150", "7"),
        ("2014-01-01 14:00", "-30", "150", "99"),
        ("2014-01-01 15:00", "-30", None, "5"),
        ("2014-01-01 15:00", "-30", None, "5"),
        ("2014-01-01 16:00", "-30", "150", "NaN"),
        ("2014-01-01", "-30", "150", "3"),
        ("ERR", "-30", "150", "3"),
        (None, None, None, None),
    )
    assert sorted((r.ts, r.uv_index, r.copies, r.reason) for r in T.rejected_rows(rows).collect()) == [
        ("2014-01-01", "3", 1, T.NO_CLOCK_TIME),
        ("2014-01-01 13:00", "7", 1, T.CONTRADICTED),
        ("2014-01-01 13:00", "8", 1, T.CONTRADICTED),
        ("2014-01-01 14:00", "99", 1, T.OUT_OF_RANGE),
        ("2014-01-01 15:00", "5", 2, T.NOT_FINITE),
        ("2014-01-01 16:00", "NaN", 1, T.NOT_FINITE),
    ]
    assert [(r.lat, r.lon, r.uv_index) for r in T.trusted_readings(rows).collect()] == [(-30.0, 150.0, 9.0)]
    (year,) = T.trusted_territory_year(rows).collect()
    assert (year.max_uv, year.avg_uv, year.readings, year.rejected_rows) == (9.0, 9.0, 1, 7)


def test_a_drifting_year_does_not_move_its_own_expectation(spark):
    def drift(uv_2015):
        rows = [(f"{year}-06-0{day} 12:00", "-30", "150", uv) for year, uv in ((2013, "4.1"), (2014, "4.3"), (2015, uv_2015)) for day in (1, 2)]
        alone = ("2015-07-01 12:00", "-30", "150", "9")
        return {r.year: r for r in T.station_drift(T.trusted_readings(judged(spark, *rows, alone))).collect()}

    before, after = drift("4.2"), drift("8.4")
    assert before[2015].expected_uv == after[2015].expected_uv
    assert after[2015].ratio == pytest.approx(2.0, rel=1e-6)
    assert after[2015].readings == 2


def test_a_place_without_other_uv_has_no_ratio(spark):
    rows = judged(spark, ("2013-06-01 00:00", "-30", "150", "0"), ("2014-06-01 00:00", "-30", "150", "2"))
    assert {r.year: r.ratio for r in T.station_drift(T.trusted_readings(rows)).collect()} == {2013: 0.0, 2014: None}


def test_map_takes_a_stations_own_value_and_weighs_others(spark):
    rows = judged(spark, ("2013-06-01 12:00", "0", "150", "2"), ("2013-06-01 12:00", "0", "153", "8"))
    points = {r.lon: r for r in T.country_map(T.trusted_readings(rows), [0], range(150, 152)).collect()}
    assert (points[150].avg_uv, points[150].nearest_km) == (2.0, 0.0)
    # One degree from the first station and two from the other: weights 4 to 1.
    assert points[151].avg_uv == pytest.approx((4 * 2 + 8) / 5)


def test_no_readings_give_empty_reports(spark):
    rows = judged(spark)
    trusted = T.trusted_readings(rows)
    for report in (T.trusted_territory_year(rows), T.station_drift(trusted), T.country_map(trusted)):
        assert report.isEmpty()


def test_readings_are_judged_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(T, "TASK_ROWS", 10)
    rows = [(f"2014-01-01 {n // 60:02}:{n % 60:02}", "-30", "150", "3") for n in range(200)]
    found = judged(spark, *rows, *rows)
    assert found.rdd.getNumPartitions() == 40
    assert {r.copies for r in found.collect()} == {2} and T.trusted_readings(found).count() == 200


def test_many_readings_are_dealt_out_without_gathering_them_in_memory(spark, monkeypatch):
    monkeypatch.setattr(T, "TASK_ROWS", 1)
    rows = [(f"2014-01-01 {n // 60:02}:{n % 60:02}", "-30", "150", "3") for n in range(300)]
    found = judged(spark, *rows)
    assert found.rdd.getNumPartitions() == 200
    assert T.trusted_readings(found).count() == 300


def test_spellings_of_one_reading_keep_their_own_copies(spark):
    plain, spaced = ("2014-01-01 12:00", "-30", "150", "3"), ("2014-01-01 12:00", "-30.0", " 150", "3")
    found = judged(spark, plain, spaced, plain, spaced, plain).collect()
    assert sorted((r.written.lat, r.copies, r.reason) for r in found) == [("-30", 3, None), ("-30.0", 2, None)]
    assert sorted(r.repeated for r in found) == [False, True]


def test_a_row_delivered_over_and_over_is_counted_where_it_is_read(spark):
    once = ("2014-01-01 12:00", None, "150", "3")
    rows = spark.createDataFrame([once], COLUMNS).crossJoin(spark.range(0, 50_000, 1, 2)).drop("id")
    counted = [r.copies for r in T.count_copies(rows).collect()]
    assert sum(counted) == 50_000 and len(counted) < 20
    assert [r.copies for r in T.judge_readings(rows).collect()] == [50_000]
