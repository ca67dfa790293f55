"""Writing and printing tables that are larger than one process can hold."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

from helioguard.sources.sinks import print_rows, write_table

PRINT_MANY = """
from helioguard.session import local_session
from helioguard.sources import sinks
sinks.CONSOLE_ROWS = 10
spark = local_session(2)
sinks.print_rows(spark.range(0, 500, 1, 3).selectExpr("id", "'row' AS kind"), title="== many ==")
spark.stop()
"""


def test_many_rows_are_printed_by_the_tasks_that_hold_them():
    run = subprocess.run([sys.executable, "-c", PRINT_MANY], cwd=Path(__file__).parents[1], capture_output=True, text=True, timeout=200)
    assert run.returncode == 0, run.stderr
    printed = run.stderr.splitlines()
    assert sorted(line for line in printed if line.endswith(" | row")) == sorted(f"{n} | row" for n in range(500))
    assert printed.count("== many ==") == 3 and "row" not in run.stdout


def test_few_rows_are_printed_here(spark, capsys):
    print_rows(spark.range(2).selectExpr("id", "CAST(NULL AS STRING) AS city"), title="== few ==")
    assert capsys.readouterr().out.splitlines() == ["== few ==", "id | city", "0 | NULL", "1 | NULL"]


def test_partitioned_tables_are_written_without_sorting(spark, scratch, monkeypatch):
    key, during = "spark.sql.maxConcurrentOutputFileWriters", []
    rows = spark.range(0, 60, 1, 1).selectExpr("id", "id % 20 AS year")
    before, write = spark.conf.get(key), type(rows.write).parquet
    monkeypatch.setattr(type(rows.write), "parquet", lambda *a: during.append(spark.conf.get(key)) or write(*a))
    stored = write_table(rows, f"{scratch}/table", ("year",))
    assert int(during[0]) > 0 and spark.conf.get(key) == before
    assert sorted(r.id for r in stored.where("year = 19").collect()) == [19, 39, 59] and stored.count() == 60
