"""CSV scans over file lines, quarantine tables and the clean store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helioguard.functions.csv_fields import csv_field_count, csv_fields
from helioguard.plans import uv_reports as U
from helioguard.sources import csv_lines as L
from tests.compare import assert_same


def test_csv_field_splitting(spark):
    lines = ['a,,b', ',a', 'x,"a,b",c', '"q""x",2', '', 'a,', '"C33, C34"', ' sp , "" ,"x"']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = df.select(csv_fields(F.col("line")).alias("f"), csv_field_count(F.col("line")).alias("n")).collect()
    assert [r.f for r in got] == [
        ["a", None, "b"],
        [None, "a"],
        ["x", "a,b", "c"],
        ['q"x', "2"],
        [None],
        ["a", None],
        ["C33, C34"],
        [" sp ", ' "" ', "x"],
    ]
    assert [r.n for r in got] == [3, 2, 3, 2, 1, 2, 1, 3]


def test_scan_then_clean_with_short_lines(spark):
    # Made-up lines: a short record must be dropped, never read past its end,
    # even when cleaning filters on later columns.
    rows = [
        ("uv/a.csv", 1, "timestamp,Lat,Lon,UV_Index"),
        ("uv/a.csv", 2, "2014-01-10 12:00:00,-34.04"),
        ("uv/a.csv", 3, "2014-01-10 12:00:00,-34.04,151.1,2"),
        ("uv/a.csv", 4, "x"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    from helioguard.operators.readings import enrich_readings

    clean = enrich_readings(L.scan_uv_lines(lines)).where("lon > 100 AND uv_index > 1").collect()
    assert [(r.territory, r.uv_index) for r in clean] == [("New South Wales", 2.0)]


def test_cleaning_and_quarantine_account_for_every_reading(spark, odd_dir):
    raw = U.raw_readings(spark, odd_dir)
    assert U.enriched_readings(spark, odd_dir).count() + U.undated_rows(spark, odd_dir).count() == raw.count()
    quality = U.reading_quality(spark, odd_dir)
    assert quality.agg(F.sum("total_rows")).first()[0] == raw.count()


def test_rebalanced_store_has_the_same_rows(spark, sf0001, scratch):
    from helioguard.sources.sinks import write_table

    clean = U.enriched_readings(spark, sf0001)
    stored = write_table(clean, f"{scratch}/store", partition_by=("year",), rebalance=True)
    assert_same(stored.select(*clean.columns).collect(), clean.collect())
