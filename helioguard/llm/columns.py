"""Names for columns that operators add to other people's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, or where ``df`` has such a column, ``wish`` behind as many
    underscores as make it new. Upper and lower case count as the same."""
    taken = {column.lower() for column in df.columns}
    while wish.lower() in taken:
        wish = f"_{wish}"
    return wish
