"""The whole batch job: delivered CSV files in, the eight UV and melanoma
reports out.

One pass parses the UV text and stores the cleaned readings, partitioned by
year, with the malformed lines in a part of their own. One pass over the stored readings (four columns) builds the month
summary, which serves the five aggregate reports and the UV side of the
outcome joins. The peak-month report reads the stored readings once more
(three columns), filtered through a broadcast of the yearly maxima. The
cancer file is read once, into the cohort table. Every report is written as
its own table. Each run writes all its tables into a new version folder
under the output location, so a rerun replaces the reports as a whole and
never mixes or deletes earlier outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioguard.functions.parsing import has_leading_date
from helioguard.operators import outcomes as O
from helioguard.operators import readings as R
from helioguard.operators import reports as P
from helioguard.schemas import CANCER_SCHEMA, UV_READING_SCHEMA
from helioguard.session import reliable_checkpoint
from helioguard.sources.csv_files import read_csv_records
from helioguard.sources.sinks import VERSION_COLUMN, new_version_name, show_report, write_table

REPORTS = (
    "uv_yearly_stats",
    "uv_max_territory_year",
    "uv_avg_territory_year",
    "uv_max_year_month",
    "uv_peak_month",
    "uv_vs_incidence",
    "uv_vs_mortality",
    "top5_mortality",
)


# How each stored report is ordered when printed: column names, a leading
# "-" meaning largest first with NULLs last.
_DISPLAY_ORDER = {
    "uv_yearly_stats": ("year",),
    "uv_max_territory_year": ("territory",),
    "uv_avg_territory_year": ("territory",),
    "uv_max_year_month": ("year",),
    "uv_peak_month": ("year", "month"),
    "uv_vs_incidence": ("-case_count",),
    "uv_vs_mortality": ("-case_count",),
    "top5_mortality": ("-case_count", "territory"),
}


def _display_order(name: str) -> list:
    return [F.desc_nulls_last(c[1:]) if c.startswith("-") else F.asc(c) for c in _DISPLAY_ORDER[name]]


def build_reports(clean: DataFrame, summary: DataFrame, cohort: DataFrame, year: int = 2014, k: int = 5) -> dict[str, DataFrame]:
    """The eight reports from the stored clean readings, the month summary and
    the melanoma cohort."""
    ty = P.territory_year(summary)
    incidence = O.uv_vs_outcome(ty, O.outcome_rows(cohort, "Incidence"))
    mortality = O.uv_vs_outcome(ty, O.outcome_rows(cohort, "Mortality"))
    return {
        "uv_yearly_stats": P.yearly_stats(summary),
        "uv_max_territory_year": P.territory_year_pivot(summary, "max"),
        "uv_avg_territory_year": P.territory_year_pivot(summary, "avg"),
        "uv_max_year_month": P.year_month_pivot(summary),
        "uv_peak_month": P.peak_months(clean),
        "uv_vs_incidence": O.by_count(incidence),
        "uv_vs_mortality": O.by_count(mortality),
        "top5_mortality": O.top_k(mortality, year, k),
    }


def store_uv_rows(records: DataFrame, path: str, rebalance: bool = False) -> DataFrame:
    """Write the cleaned readings and the malformed lines among the CSV
    ``records`` in one pass, as the parts ``clean`` and ``malformed`` of the table."""
    bad = F.col("malformed_line").isNotNull()
    rows = R.typed_readings(records.where(bad | has_leading_date(F.col("ts"))), keep=("file_path", "malformed_line"))
    part = F.when(bad, "malformed").otherwise("clean")
    return write_table(rows.withColumn("part", part), path, partition_by=("part", "year"), rebalance=rebalance)


def run_health_reports(
    spark: SparkSession,
    uv_dir: str,
    cancer_dir: str,
    out_dir: str,
    year: int = 2014,
    k: int = 5,
    rebalance_store: bool = False,
    show: bool = False,
) -> DataFrame:
    """Scan the UV CSV files under ``uv_dir`` and the cancer CSV files under
    ``cancer_dir``, write the cleaned readings, the month summary, the
    cohort and the eight reports into ``out_dir/version=<label>/<table>``,
    and return the top-``k`` mortality report of ``year``. Lines of both
    with the wrong number of fields take no part; the table
    ``malformed_lines`` (file_path, line) holds them.

    Delivered UV files hold one station and year each, so an input split
    usually writes one file of the year-partitioned store; set
    ``rebalance_store`` when files mix many years, to trade one shuffle for
    fewer, larger files. With ``show`` each stored report is printed (its
    first 20 rows, the top-``k`` report in full)."""
    out_dir = f"{out_dir}/{VERSION_COLUMN}={new_version_name()}"
    uv_rows = store_uv_rows(read_csv_records(spark, uv_dir, UV_READING_SCHEMA), f"{out_dir}/uv_rows", rebalance_store)
    clean = uv_rows.where("part = 'clean'").select(*R.ENRICHED_COLUMNS)
    summary = write_table(P.month_summary(clean), f"{out_dir}/uv_month_summary")
    statistics = reliable_checkpoint(read_csv_records(spark, cancer_dir, CANCER_SCHEMA))
    well_formed = statistics.where("malformed_line is null")
    cohort = write_table(O.select_cohort(O.type_cancer_stats(well_formed)), f"{out_dir}/cancer_cohort")
    malformed = uv_rows.where("part = 'malformed'").unionByName(statistics.where("malformed_line is not null"), allowMissingColumns=True)
    write_table(malformed.selectExpr("file_path", "malformed_line as line"), f"{out_dir}/malformed_lines")
    for name, report in build_reports(clean, summary, cohort, year, k).items():
        stored = write_table(report, f"{out_dir}/{name}")
        if show:
            print(f"-- {name}")
            show_report(stored.orderBy(*_display_order(name)), k if name == "top5_mortality" else 20)
    top = spark.read.parquet(f"{out_dir}/top5_mortality")
    return top.orderBy(F.desc_nulls_last("case_count"), F.asc("territory"))
