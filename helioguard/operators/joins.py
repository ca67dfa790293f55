"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side that is copied to every executor.
MAX_BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The count checks at run time the bound the caller's domain promises;
    past it the side is left unmarked and Spark plans a shuffle join, with
    adaptive execution splitting skewed keys. Pass a side that is cheap to
    count: a stored table or a checkpointed aggregate, not a plan over the
    raw data, since counting runs it.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
