"""CSV field splitting as column expressions.

Rules: comma separator; a field may be enclosed in double quotes, and then
commas inside it are data; a doubled quote inside quotes is one quote; the
enclosing quotes are removed; an empty field is NULL. Lines without any
quote, which are nearly all of them, take a plain split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field behind its comma, read from the left without going back: a quoted
# field up to the quote that ends it, or everything up to the next comma. A
# quote inside a plain field is an ordinary character.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"(?=,|$)|$)|[^,]*+)'


def _raw_fields(line: Column) -> Column:
    return F.when(
        F.instr(line, '"') > 0, F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    ).otherwise(F.split(line, ",", -1))


def csv_field_count(line: Column) -> Column:
    """Number of CSV fields in ``line`` (an empty line has one empty field)."""
    return F.size(_raw_fields(line))


def _unquote(f: Column) -> Column:
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(f)
    return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)


def csv_fields(line: Column) -> Column:
    """The fields of a CSV ``line`` as an array of strings, quotes removed."""
    return F.transform(_raw_fields(line), _unquote)
