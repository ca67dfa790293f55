"""Restart-safe sinks for streaming queries.

* :class:`AppendTable` is Spark's file sink: rows are appended exactly once,
  tracked by the sink's own log inside the table folder.
* :class:`MergedTable` keeps an aggregate as partial rows per micro-batch,
  which are merged on reading and, in growing groups, while the stream runs.
* :class:`BatchLog` stores each micro-batch's output under its batch id, for
  results that belong to a batch rather than to a key.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException

BATCH_COLUMN = "batch_id"


def start_query(writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query with its checkpoint. ``trigger`` defaults to
    ``availableNow`` (process what is there, then stop); pass
    ``{"processingTime": "21 seconds"}`` for a live run."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def wait_for(queries: Sequence[StreamingQuery], trigger: dict | None = None) -> None:
    """Wait for queries that stop by themselves (``availableNow`` or
    ``once``); live queries keep running."""
    trigger = trigger or {"availableNow": True}
    if "availableNow" in trigger or "once" in trigger:
        for query in queries:
            query.awaitTermination()


def run_to_completion(writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query and, unless it is live, wait until it has processed
    everything available."""
    query = start_query(writer, checkpoint, trigger)
    wait_for([query], trigger)
    return query


def _read_if_there(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # Without the path, no batch has written anything yet.
    found = _read_if_there(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


class AppendTable:
    """Exactly-once append of a stateless stream to a Parquet table."""

    def __init__(self, path: str):
        self.path = path

    def writer(self, stream: DataFrame):
        return stream.writeStream.format("parquet").option("path", self.path).outputMode("append")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return _read_or_empty(spark, self.path, schema)


class BatchLog:
    """Per-batch results, each stored under its batch id.

    A micro-batch that is replayed after a failure rewrites its own
    ``batch_id=N`` folder, which only that batch of this query ever writes,
    so the log holds each batch exactly once (Spark's documented pattern
    for idempotent ``foreachBatch`` output).
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType(), True)])
        return _read_or_empty(spark, self.path, full)


class MergedTable:
    """An aggregate stored as the partial rows of each micro-batch.

    ``merges`` gives for each value column the function that merges its
    partial values (``{"uv_count": F.sum}``); all other columns are keys. Rows
    count however late they come, and the query needs no state store.

    Whenever ``group`` batches are complete, the next batch first stores them
    merged, likewise ``group`` of these merged parts, and so on. A read opens
    at most ``group`` folders for each power of ``group`` that the number of
    batches reaches, and a row is rewritten once for each. A replayed batch
    replaces its own folder. Nothing else is deleted.
    """

    def __init__(self, path: str, merges: dict[str, Callable[[str], Column]], group: int = 32):
        self.path = path
        self.merges = merges
        self.group = group

    def _part(self, first: int, span: int = 1) -> str:
        return f"{self.path}/{span}_batches/from_{first}"

    def _merged(self, parts: DataFrame) -> DataFrame:
        keys = [c for c in parts.columns if c not in self.merges]
        return parts.groupBy(*keys).agg(*(merge(c).alias(c) for c, merge in self.merges.items()))

    def write(self, df: DataFrame, batch_id: int) -> None:
        span = self.group
        while batch_id and batch_id % span == 0:
            smaller = span // self.group
            parts = [self._part(first, smaller) for first in range(batch_id - span, batch_id, smaller)]
            merged = self._merged(df.sparkSession.read.schema(df.schema).parquet(*parts))
            merged.write.mode("overwrite").parquet(self._part(batch_id - span, span))
            span *= self.group
        df.write.mode("overwrite").parquet(self._part(batch_id))

    def parts(self, batches: int) -> list[str]:
        """The folders that together hold the first ``batches`` batches."""
        found, first = [], 0
        # The last batch is read by itself: groups that end with it are not merged yet.
        while first < batches - 1:
            span = 1
            while first % (span * self.group) == 0 and first + span * self.group < batches:
                span *= self.group
            found.append(self._part(first, span))
            first += span
        return [*found, self._part(first)] if batches else []

    def _batches(self, spark: SparkSession, schema: StructType) -> int:
        """Number of batches written. They are numbered without gaps, so a
        few look-ups find the last one and no folder list is read."""

        def missing(batch_id: int) -> bool:
            return _read_if_there(spark, self._part(batch_id), schema) is None

        bound = 1
        while not missing(bound - 1):
            bound *= 2
        return bisect_left(range(bound), True, lo=bound // 2, hi=bound - 1, key=missing)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        parts = self.parts(self._batches(spark, schema))
        return self._merged(spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema))


def foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None]):
    """A writer that hands each micro-batch to ``fn(batch_df, batch_id)``."""
    return stream.writeStream.outputMode("append").foreachBatch(fn)
