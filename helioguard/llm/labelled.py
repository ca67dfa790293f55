"""A bounded sample of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    rows: int,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """At most ``rows`` labelled documents as (``id_col``, ``text``, ``label``).

    The sample takes the ids with the smallest hashes, so it is the same on
    every run. An id with several labels counts with the largest one, an id
    with several documents with the first text in order; NULL ids and labels
    are left out. ``rows`` bounds the labels that are broadcast to the scan.
    """
    chosen = (
        labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy(id_col)
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(rows)
    )
    texts = documents.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), id_col).groupBy(id_col).agg(F.min("text").alias("text"), F.first("label").alias("label"))
