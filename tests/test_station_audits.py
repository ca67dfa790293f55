"""Station, exposure and regression jobs against expected-result SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from helioguard.plans import health as H
from helioguard.plans import station_audits as S


def test_forecast_beats_the_median(spark, sf001):
    forecast = S.year_forecast(spark, sf001).persist()
    readings = S.raw_readings(spark, sf001)
    assert forecast.where("predicted_uv is null or isnan(predicted_uv)").isEmpty()
    assert forecast.count() == readings.where(F.trim("ts").rlike("^2017-\\d\\d-\\d\\d([ T]|$)")).count()
    past = readings.where(F.trim("ts").rlike("^201[0-6]-")).select(F.expr("try_cast(uv_index as double)").alias("uv"))
    median = past.where("abs(uv) < 1e9").agg(F.median("uv")).first()[0]
    finite = forecast.where("abs(uv_index) < 1e9")
    ours, plain = finite.agg(F.avg(F.abs(F.col("uv_index") - F.col("predicted_uv"))), F.avg(F.abs(F.col("uv_index") - median))).first()
    assert ours <= 0.35 * plain, (ours, plain)


def test_previews_show_the_largest_counts(spark, sf0001, capsys):
    rows = H.batch_previews(spark, sf0001).collect()
    assert capsys.readouterr().out.count("territory") == 3
    for name, job in (("incidence", H.incidence), ("mortality", H.mortality)):
        shown = [r.case_count for r in sorted((r for r in rows if r.preview == name), key=lambda r: r.place)]
        assert shown == [r.case_count for r in job(spark, sf0001).take(20)]
    assert sorted(r.place for r in rows if r.preview == "readings") == list(range(1, 21))
