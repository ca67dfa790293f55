"""CSV scans over a table of raw file lines.

A lines table has one row per delivered line: (file_name, line_no, line).
Scanning it applies the CSV rules row by row with no shuffle: the header is
line 1 of each file, so it is found by its number, not by position in a
partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioguard.functions.csv_fields import csv_field_count, csv_fields
from helioguard.schemas import CANCER_COLUMNS, UV_READING_COLUMNS

UV_PREFIX = "uv/"
CANCER_PREFIX = "cancer/"

# Expected number of fields per file-name prefix; other files expect four.
EXPECTED_FIELDS = {UV_PREFIX: len(UV_READING_COLUMNS), CANCER_PREFIX: len(CANCER_COLUMNS)}
DEFAULT_EXPECTED_FIELDS = 4


def _data_lines(lines: DataFrame) -> DataFrame:
    """Every line except each file's header (line 1) and empty lines."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != ""))


def scan_csv_lines(lines: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    """Rows of the CSV files whose name starts with ``prefix``.

    The schema is declared by ``columns`` (all strings) and never inferred.
    A line with exactly ``len(columns)`` fields gives one row; other lines
    give none. The field count is computed before any projection, so the
    same rows survive whichever columns a later step reads.
    """
    fields = csv_fields(F.col("line"))
    scanned = (
        _data_lines(lines.where(F.col("file_name").startswith(prefix)))
        .select(fields.alias("_f"))
        .where(F.size("_f") == len(columns))
    )
    # get() is NULL-safe: a later filter may be evaluated before the count check.
    return scanned.select(*[F.get(F.col("_f"), i).alias(c) for i, c in enumerate(columns)])


def scan_uv_lines(lines: DataFrame) -> DataFrame:
    """UV readings (ts, lat, lon, uv_index) of the files under ``uv/``."""
    return scan_csv_lines(lines, UV_PREFIX, UV_READING_COLUMNS)


def scan_cancer_lines(lines: DataFrame) -> DataFrame:
    """Cancer statistics (eight text columns) of the files under ``cancer/``."""
    return scan_csv_lines(lines, CANCER_PREFIX, CANCER_COLUMNS)


def malformed_lines(
    lines: DataFrame,
    expected: Mapping[str, int] = EXPECTED_FIELDS,
    default_expected: int = DEFAULT_EXPECTED_FIELDS,
) -> DataFrame:
    """Lines the scans drop for having the wrong number of fields.

    Columns: file_name, line_no, line, field_count, expected. Together with
    the scanned rows they account for every non-empty, non-header line.
    """
    exp = F.lit(default_expected)
    for prefix, n in reversed(list(expected.items())):
        exp = F.when(F.col("file_name").startswith(prefix), F.lit(n)).otherwise(exp)
    return (
        _data_lines(lines)
        .select(
            "file_name",
            "line_no",
            "line",
            csv_field_count(F.col("line")).alias("field_count"),
            exp.alias("expected"),
        )
        .where(F.col("field_count") != F.col("expected"))
    )
