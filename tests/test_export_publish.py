"""Report export, message encoding laws and the poll publisher."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helioguard.operators import messages as M
from helioguard.operators import responses as Q
from helioguard.plans import export, provider, uv_reports
from helioguard.schemas import RESPONSE_SCHEMA
from helioguard.sources.sinks import write_report_csv
from helioguard.sources.tables import load_table
from helioguard.streaming.publisher import TopicSink, publish_polls
from helioguard.streaming.sinks import BatchLog
from tests.compare import assert_same


def test_report_export_round_trips(spark, sf0001, scratch):
    reports = export.savable_reports(spark, sf0001)
    result = {r.report: r for r in export.export_and_verify(reports, f"{scratch}/export").collect()}
    assert sorted(result) == sorted(reports)
    for name, r in result.items():
        assert r.data_files == 1 and r.matches, name
        assert r.rows == reports[name].count()
        (data,) = glob.glob(f"{scratch}/export/{name}/part-*")
        with open(data, encoding="utf-8") as fh:
            first = fh.readline()
        assert "|" in first and not first.startswith(reports[name].columns[0])
    with pytest.raises(AnalysisException):
        write_report_csv(reports["uv_peak_month"], f"{scratch}/export/uv_peak_month")
    assert len(glob.glob(f"{scratch}/export/uv_peak_month/part-*")) == 1


def test_encoded_messages_decode_back(spark, sf001):
    flat = provider.api_flatten(spark, sf001)
    encoded = Q.encode_messages(flat)
    topic = encoded.select(
        F.lit("uv_index").alias("topic"),
        F.lit(0).alias("kafka_partition"),
        F.col("response_id").alias("kafka_offset"),
        "msg_key",
        "msg_value",
        F.current_timestamp().alias("arrival_ts"),
    )
    decoded = M.decode_messages(topic).select(
        F.col("kafka_offset").alias("response_id"), "event_ts", "uv_index", "uv_max_ts", "uv_index_max", "city"
    )
    expected = flat.select(
        "response_id",
        F.timestamp_micros(F.floor(F.unix_micros("polled_at") / 1000) * 1000).alias("event_ts"),
        "uv_index",
        "uv_max_ts",
        "uv_index_max",
        F.lit("NoviSad").alias("city"),
    )
    assert_same(decoded.collect(), expected.collect())
    assert encoded.where(~F.col("msg_key").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")).count() == 0


def test_flatten_and_rejects_account_for_every_response(spark, odd_dir):
    responses = load_table(spark, odd_dir, "uv_responses")
    assert Q.flatten_responses(responses).count() + Q.response_rejects(responses).count() == responses.count()


def test_publisher_publishes_each_response_once_across_restart(spark, sf0001, scratch):
    stage = f"{scratch}/stage"
    load_table(spark, sf0001, "uv_responses").repartitionByRange(4, "polled_at").write.parquet(stage)
    files = sorted(glob.glob(f"{stage}/part-*.parquet"))
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    sink = TopicSink(folder=f"{scratch}/topic")
    for part in (files[:2], files[2:]):
        for f in part:
            shutil.copy(f, landing)
        stream = spark.readStream.schema(RESPONSE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(landing)
        publish_polls(stream, sink, f"{scratch}/rejects", f"{scratch}/ck")
    published = BatchLog(f"{scratch}/topic").read(
        spark, spark.createDataFrame([], "msg_key string, msg_value string, topic string").schema
    )
    expected = provider.message_encode(spark, sf0001).select("msg_key", "msg_value")
    assert_same(published.select("msg_key", "msg_value").collect(), expected.collect())
    assert published.where("topic <> 'uv_index'").count() == 0


def test_month_summary_rebuilds_yearly_stats(spark, sf0001):
    summary = uv_reports.month_summary(spark, sf0001)
    rebuilt = summary.groupBy("year").agg(
        F.max("max_uv").alias("max_uv"), (F.sum("sum_uv") / F.sum("uv_count")).alias("avg_uv")
    )
    assert_same(rebuilt.collect(), uv_reports.yearly_stats(spark, sf0001).collect())


def test_cross_tab_laws(spark, sf001):
    yearly = {r.year: r.max_uv for r in uv_reports.yearly_stats(spark, sf001).collect()}
    by_territory = uv_reports.max_territory_year(spark, sf001)
    column_max = by_territory.agg(*[F.max(f"y{y}").alias(f"y{y}") for y in yearly]).first()
    assert {y: column_max[f"y{y}"] for y in yearly} == yearly
    months = uv_reports.max_year_month(spark, sf001)
    for row in months.collect():
        cells = [row[f"m{m:02d}"] for m in range(1, 13) if row[f"m{m:02d}"] is not None]
        assert max(cells) == yearly[row.year]
    cells = {(r.territory, r.year): r.max_uv for r in uv_reports.territory_year(spark, sf001).collect()}
    for row in by_territory.collect():
        for y in yearly:
            assert row[f"y{y}"] == cells.get((row.territory, y))
