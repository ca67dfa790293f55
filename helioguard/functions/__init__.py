"""Column expressions shared by the operators. All are native Spark
expressions, so they stay inside whole-stage code generation."""

from helioguard.functions.advice import advice_for
from helioguard.functions.csv_fields import csv_fields, csv_field_count
from helioguard.functions.parsing import (
    has_leading_date,
    iso_utc_text,
    leading_date,
    parse_int,
    parse_iso_utc,
    parse_number,
    plain_number_text,
    strip_ws,
    utc_day,
    written_hour,
)
from helioguard.functions.territory import territory_of

__all__ = [
    "advice_for",
    "csv_field_count",
    "csv_fields",
    "has_leading_date",
    "iso_utc_text",
    "leading_date",
    "parse_int",
    "parse_iso_utc",
    "parse_number",
    "plain_number_text",
    "strip_ws",
    "territory_of",
    "utc_day",
    "written_hour",
]
