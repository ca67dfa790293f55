"""Lenient text parsing.

Delivered data is text with junk in it. Spark 4 runs in ANSI mode, where a
plain cast of junk raises, so every conversion here is guarded: text that
does not have the expected shape becomes NULL and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a field: space, tab, line feed,
# carriage return, form feed and vertical tab.
_WS_CHARS = " \t\n\r\f\u000b"

# The patterns allow white space at both ends, so the text is checked as it
# is and never trimmed first. Spark's casts from text ignore the same edge
# white space, so a checked text goes straight into the cast: one pattern
# match and one cast per value, with no repeated sub-expressions.
# Decimal text: optional sign, digits with an optional fraction, optional
# exponent; or NaN / Inf / Infinity in any case.
_NUMBER_RE = r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"
_INT_RE = r"^\s*[+-]?\d+\s*$"
# A calendar date at the start of the text, followed by the end, a space or T.
_LEADING_DATE_RE = r"^\s*\d{4}-\d{2}-\d{2}(?:\s*$|[ T])"
# ISO-8601 UTC instant: yyyy-MM-ddTHH:mm[:ss[.fraction]]Z
_ISO_UTC_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?Z$"
_ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]X"
_ISO_MILLIS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(c, F.lit(_WS_CHARS))


def parse_number(c: Column, dtype: str = "double") -> Column:
    """Trimmed decimal text as ``dtype`` ('double' or 'float'), else NULL.

    Casting straight from text to float rounds once, to the nearest 32-bit
    value. Text such as '151,1', 'n/a' or '1d' is NULL.
    """
    return F.when(c.rlike(_NUMBER_RE), c.try_cast(dtype))


def parse_int(c: Column) -> Column:
    """Trimmed text of an optional sign and digits as an int, else NULL.

    ' 2015' is 2015; '2015.0' is NULL.
    """
    return F.when(c.rlike(_INT_RE), c.try_cast("int"))


def leading_date(c: Column) -> Column:
    """The calendar date a timestamp text starts with, as written.

    The trimmed text must begin with a valid ``yyyy-MM-dd`` followed by the
    end, a space or ``T``; any time or offset after it is ignored, so the
    date is never shifted to another time zone. Anything else (including
    impossible dates such as 2014-02-30) is NULL.
    """
    return F.when(
        c.rlike(_LEADING_DATE_RE), F.substring(F.ltrim(c, F.lit(_WS_CHARS)), 1, 10).try_cast("date")
    )


_HOUR_RE = r"^\s*\d{4}-\d{2}-\d{2}[ T](\d{2}):\d{2}"


def written_hour(c: Column) -> Column:
    """The clock hour (0-23) written after the date, as in '2014-01-10 13:05'
    or '2014-01-10T13:05:00+10:00'; NULL when there is none."""
    h = F.regexp_extract(c, _HOUR_RE, 1)
    return F.when((h != "") & (h.cast("int") <= 23), h.cast("int"))


def has_leading_date(c: Column) -> Column:
    """True when :func:`leading_date` gives a date."""
    return leading_date(c).isNotNull()


def parse_iso_utc(c: Column) -> Column:
    """ISO text ``yyyy-MM-ddTHH:mm[:ss[.fraction]]Z`` as a UTC timestamp, else NULL.

    Both the full and the short (minutes only) forms parse; a fraction
    beyond microseconds is cut.
    """
    return F.when(c.rlike(_ISO_UTC_RE), F.try_to_timestamp(c, F.lit(_ISO_UTC_PATTERN)))


def _utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def iso_utc_text(ts: Column) -> Column:
    """An instant as fixed-width ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC.

    The fraction is cut, not rounded, to milliseconds.
    """
    return F.date_format(_utc_wall_clock(ts), _ISO_MILLIS_PATTERN)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def plain_number_text(x: Column) -> Column:
    """A double as plain decimal text that reads back as the same double.

    0.0004 is written '0.0004' rather than '4.0E-4'. When no plain form of
    at most 18 fractional digits reads back exactly (very large or tiny
    values, NaN, infinities), Spark's own text form is used.
    """
    dec = x.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(dec, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    exact = trimmed.try_cast("double") == x
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        exact, trimmed
    ).otherwise(x.cast("string"))
