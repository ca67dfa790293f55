"""The batch job over small CSV files that the test writes."""

from __future__ import annotations

import glob

from helioguard.plans.batch_job import run_health_reports
from helioguard.schemas import CANCER_COLUMNS, UV_READING_COLUMNS


def _write(folder, name, columns, lines):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join([",".join(columns), *lines]) + "\n")


def test_malformed_lines_are_kept_apart_from_the_readings(spark, tmp_path):
    _write(tmp_path / "uv", "a/2014.csv", UV_READING_COLUMNS, ["2014-01-01 12:00,-34.04,151.1,9", "2014-01-01 13:00,-34.04,151.1", "", ",,,"])
    _write(tmp_path / "uv", "b/2015.csv", UV_READING_COLUMNS, ["2015-01-01 12:00,-34.04,151.1,8,x", "2015-01-01 13:00,-34.04,151.1,7"])
    _write(tmp_path / "cancer", "all.csv", CANCER_COLUMNS, ["too,short"])
    assert run_health_reports(spark, str(tmp_path / "uv"), str(tmp_path / "cancer"), str(tmp_path / "out")).isEmpty()
    (version,) = glob.glob(f"{tmp_path}/out/version=*")
    malformed = spark.read.parquet(f"{version}/malformed_lines").collect()
    assert sorted((r.file_path.rsplit("/", 1)[1], r.line) for r in malformed) == [
        ("2014.csv", "2014-01-01 13:00,-34.04,151.1"),
        ("2015.csv", "2015-01-01 12:00,-34.04,151.1,8,x"),
        ("all.csv", "too,short"),
    ]
    yearly = spark.read.parquet(f"{version}/uv_yearly_stats").collect()
    assert sorted((r.year, r.max_uv) for r in yearly) == [(2014, 9.0), (2015, 7.0)]
