"""Physical-plan checks: everything stays in the JVM, small sides are
broadcast, aggregation is partial before the shuffle, and filters and
column selections reach the Parquet scan."""

from __future__ import annotations

import pytest

from helioguard.plans import health, provider, uv_reports
from tests.compare import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    uv_reports.enriched_readings,
    uv_reports.yearly_stats,
    uv_reports.peak_month,
    uv_reports.reading_quality,
    uv_reports.station_territory_map,
    health.uv_vs_mortality,
    health.top5_mortality,
    health.top_mortality_each_year,
    health.uv_melanoma_correlation,
    provider.api_flatten,
    provider.message_encode,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation_and_no_cartesian_product(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_outcome_join_broadcasts_the_bounded_uv_side(spark, sf0001):
    plan = plan_text(health.uv_vs_mortality(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # The broadcast side is the territory-year aggregate, not the cancer rows.
    broadcast = plan.split("BroadcastExchange", 1)[1]
    assert "HashAggregate" in broadcast


def test_peak_month_reads_the_readings_once(spark, sf0001):
    plan = plan_text(uv_reports.peak_month(spark, sf0001), "simple")
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert plan.count("partial_count") == 1


def test_summary_aggregates_partially_before_the_shuffle(spark, sf0001):
    plan = plan_text(uv_reports.month_summary(spark, sf0001), "simple")
    assert "partial_max" in plan and "partial_sum" in plan
    assert plan.index("Exchange") < plan.rindex("partial_max")


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(uv_reports.yearly_stats(spark, sf0001))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("uv_index" in r and "ts" in r for r in read_schema)
    cancer = plan_text(health.cohort(spark, sf0001))
    assert "PushedFilters" in cancer and "icd10_codes" not in cancer.split("ReadSchema", 1)[1].splitlines()[0]


def test_top5_is_a_top_k_not_a_full_sort(spark, sf0001):
    plan = plan_text(health.top5_mortality(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_message_decoding_stays_native(spark, sf0001):
    from helioguard.operators import messages as M
    from helioguard.sources.tables import load_table

    plan = plan_text(M.window_advice(M.decode_messages(load_table(spark, sf0001, "uv_messages"))))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "partial_avg" in plan_text(
        M.window_advice(M.decode_messages(load_table(spark, sf0001, "uv_messages"))), "simple"
    )


def test_small_side_checks_its_size(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(3).withColumnRenamed("id", "k")
    from helioguard.operators.joins import small_side

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_text(big.join(small_side(small, max_rows=3), "k"))
        fallback = plan_text(big.join(small_side(small, max_rows=2), "k"))
        assert "BroadcastHashJoin" not in fallback and "SortMergeJoin" in fallback
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_top_k_per_year_limits_before_the_shuffle(spark, sf0001):
    plan = plan_text(health.top_mortality_each_year(spark, sf0001), "simple")
    assert "WindowGroupLimit" in plan
