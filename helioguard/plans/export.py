"""Export of the savable reports as single pipe-delimited files, with a
read-back check of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from helioguard.operators import outcomes as O
from helioguard.operators import reports as P
from helioguard.plans.health import cohort
from helioguard.plans.uv_reports import typed_readings
from helioguard.session import reliable_checkpoint, work_dir
from helioguard.sources.sinks import write_report_csv

EXPORT_SCHEMA = StructType(
    [
        StructField("report", StringType(), False),
        StructField("data_files", IntegerType(), False),
        StructField("rows", LongType(), False),
        StructField("matches", BooleanType(), False),
    ]
)


def savable_reports(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The six reports the batch job can save, sharing one checkpointed
    month summary."""
    clean = typed_readings(spark, base_dir)
    summary = reliable_checkpoint(P.month_summary(clean))
    ty = P.territory_year(summary)
    c = cohort(spark, base_dir)
    return {
        "uv_max_territory_year": P.territory_year_pivot(summary, "max"),
        "uv_avg_territory_year": P.territory_year_pivot(summary, "avg"),
        "uv_max_year_month": P.year_month_pivot(summary),
        "uv_peak_month": P.peak_months(clean),
        "uv_vs_incidence": O.by_count(O.uv_vs_outcome(ty, O.outcome_rows(c, "Incidence"))),
        "uv_vs_mortality": O.by_count(O.uv_vs_outcome(ty, O.outcome_rows(c, "Mortality"))),
    }


def export_and_verify(reports: dict[str, DataFrame], out_dir: str, sep: str = "|") -> DataFrame:
    """Write each report into its own new folder under ``out_dir`` as one
    headerless ``sep``-delimited file, read it back with the report's
    column types and compare it with the report as a multiset of rows.
    Returns (report, data_files, rows, matches)."""
    if not reports:
        raise ValueError("no reports to export")
    spark = next(iter(reports.values())).sparkSession
    results = []
    for name, report in reports.items():
        folder = f"{out_dir}/{name}"
        stored = reliable_checkpoint(report)
        write_report_csv(stored, folder, sep)
        files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).count()
        back = spark.read.schema(stored.schema).option("sep", sep).option("header", "false").csv(folder)
        rows = back.count()
        matches = back.exceptAll(stored).isEmpty() and stored.exceptAll(back).isEmpty()
        results.append((name, int(files), int(rows), bool(matches)))
    return spark.createDataFrame(results, EXPORT_SCHEMA)


def report_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the six savable reports into a new folder and check each file."""
    return export_and_verify(savable_reports(spark, base_dir), work_dir(spark, "report_csv_export"))
