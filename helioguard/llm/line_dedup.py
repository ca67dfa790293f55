"""Lines that documents share, kept in one document only.

Navigation, notices and boilerplate repeat from document to document. Every
document's lines are normalised and hashed, the documents of each hash are
counted, and a line found in too many stays only in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from helioguard.session import reliable_checkpoint

MIN_CHARS = 10
MIN_DOCUMENTS = 2
# Hashes in more than this share of all lines are the frequent ones: by
# arithmetic there are never more of them than its inverse.
_FREQUENT_SHARE = 1e-4

_EDGE = b" \t\n\v\f\r"


def _line_hash(line: bytes, min_chars: int) -> bytes | None:
    """Hash of the trimmed line in lower case (A-Z only); None for a short one."""
    key = line.strip(_EDGE).lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode(errors="replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def _hashed_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row for every document and different long line of it: ``id``, ``line``."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines = [], []
            for at, text in enumerate(batch["text"].to_pylist()):
                found = {_line_hash(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                rows += [at] * len(found)
                lines += found
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows, pa.int64())), pa.array(lines, pa.binary())], names=["id", "line"])

    return documents.mapInArrow(hashes, StructType([documents.schema["id"], StructField("line", BinaryType())]))


def _lines_to_drop(documents: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """For every document that loses lines: ``id`` and their hashes ``drop``."""
    lines = reliable_checkpoint(_hashed_lines(documents.where("id is not null"), min_chars))
    shared = reliable_checkpoint(
        lines.groupBy("line").agg(F.count("*").alias("documents"), F.min("id").alias("first_id")).where(F.col("documents") >= min_documents)
    )
    # A frequent line would bring all its documents into one task of a
    # shuffle join, so these few are sent to the lines instead.
    frequent = F.col("documents") > lines.count() * _FREQUENT_SHARE
    by_broadcast = lines.join(F.broadcast(shared.where(frequent)), "line")
    by_shuffle = lines.join(shared.where(~frequent), "line")
    repeats = by_broadcast.unionByName(by_shuffle).where("id != first_id")
    return repeats.groupBy("id").agg(F.collect_set("line").alias("drop"))


_KEPT = StructType([StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())])


def _keep_lines(min_chars: int):
    @F.arrow_udf(_KEPT)
    def keep(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept, before, after = [], [], []
        for text, drop in zip(texts.to_pylist(), drops.to_pylist()):
            lines = (text or b"").split(b"\n")
            gone = frozenset(drop or ())
            rest = [line for line in lines if _line_hash(line, min_chars) not in gone] if gone else lines
            kept.append(b"\n".join(rest))
            before.append(len(lines))
            after.append(len(lines) - len(rest))
        columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(after, pa.int64())]
        return pa.StructArray.from_arrays(columns, names=_KEPT.names)

    return keep


def drop_shared_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Documents without the lines that they share with earlier ones.

    Two lines are equal if they are so without white space at their ends and
    with A-Z in lower case. Lines of at least ``min_chars`` characters that
    stand in ``min_documents`` documents or more stay in the one with the
    smallest id, as often as they stand there, and go from all others.

    Returns ``id_col``, the remaining ``text``, ``n_lines`` (before) and
    ``n_dropped``. A NULL or empty text is one empty line. A row with a NULL id
    keeps all its lines and doesn't count; rows with equal ids count one by
    one, and keep or lose their lines together. Other columns are not looked
    at, so their names don't matter.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    drops = _lines_to_drop(texts, min_chars, min_documents)
    kept = _keep_lines(min_chars)(F.col("text"), F.col("drop"))
    return texts.join(drops, "id", "left").select(F.col("id").alias(id_col), kept.alias("kept")).select(id_col, "kept.*")
