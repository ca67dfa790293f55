"""Property tests of CSV field splitting against Python's csv module."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helioguard.functions.csv_fields import csv_field_count, csv_fields

field = st.text(alphabet='ab ,"\t1.-', max_size=8)


def _encode(fields: list[str]) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=40, deadline=None)
@given(rows=st.lists(st.lists(field, min_size=1, max_size=6), min_size=1, max_size=15))
def test_split_inverts_csv_writing(spark, rows):
    lines = [_encode(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = df.orderBy("i").select(csv_fields(F.col("line")).alias("f"), csv_field_count(F.col("line")).alias("n"))
    for r, line, g in zip(rows, lines, got.collect()):
        parsed = next(csv.reader([line])) if line else [""]
        assert parsed == r or (r == [""] and parsed == [""])
        assert g.n == len(parsed)
        assert g.f == [v if v != "" else None for v in parsed]
