"""Table and report writers."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

VERSION_COLUMN = "version"
# Folder with the labels of complete versions; Spark skips it when it reads the table.
_CURRENT = "_current"
# Rows, some tens of megabytes, that may come to the driver to be printed.
CONSOLE_ROWS = 200_000
# Files that a task may fill side by side, one for each partition value.
_OPEN_FILES = 8


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write partitioned tables without sorting their rows first.

    By default a task holds all its rows to sort them by partition value. Here
    it keeps a file open for each value and sorts only what comes after it has
    met more than :data:`_OPEN_FILES` of them.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    rebalance: bool = False,
) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return the table
    read back.

    Reading the written table back cuts the lineage: later steps start from
    the stored rows instead of recomputing them. An existing ``path`` is an
    error by default, so nothing is ever deleted.

    Without ``rebalance`` each task writes one file per partition value it
    holds, with no shuffle. With it, rows are first rebalanced on the
    partition columns (adaptive execution splits large values and merges
    small ones), which costs a shuffle but yields a few well-sized files per
    partition value when input splits mix many values.
    """
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _unsorted_writes(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_version_name() -> str:
    """A version label that sorts by creation time."""
    seconds, rest = divmod(time.time_ns(), 1_000_000_000)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}.{rest:09d}-{uuid.uuid4().hex[:8]}"


def write_table_version(
    df: DataFrame, root: str, partition_by: Sequence[str] = (), rebalance: bool = False
) -> DataFrame:
    """Publish ``df`` as a complete new version of the table at ``root`` and
    return that version.

    Each run writes ``root/version=<label>`` and then, once it is complete,
    its label under ``root/_current``. The newest label there names the
    table's content, so a rerun replaces it without appending to it, and no
    reader meets a half-written version. Earlier versions stay untouched for
    readers still using them. :func:`read_current_version` reads the current
    one; reading ``root`` itself shows every version with a ``version`` column.
    """
    label = new_version_name()
    written = write_table(df, f"{root}/{VERSION_COLUMN}={label}", partition_by, rebalance=rebalance)
    df.sparkSession.range(1).select(F.lit(label)).write.mode("append").text(f"{root}/{_CURRENT}")
    return written


def read_current_version(spark, root: str) -> DataFrame:
    """The table at ``root`` as the last run that published it left it."""
    newest = spark.read.text(f"{root}/{_CURRENT}").agg(F.max("value")).first()[0]
    return spark.read.parquet(f"{root}/{VERSION_COLUMN}={newest}")


def compact_table(
    spark,
    table_path: str,
    root: str,
    target_file_bytes: int = 128 * 1024 * 1024,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the rows of the Parquet table at ``table_path`` (for example a
    streaming output made of many small files) as a new version under
    ``root``, in files of about ``target_file_bytes``.

    The table's data size is read from the file listing, so the number of
    output files is known before the rows are shuffled once into it. The
    source table is left as it is.
    """
    sizes = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(table_path)
        .agg(F.sum("length"))
        .first()[0]
    )
    files = max(1, -(-int(sizes or 0) // target_file_bytes))
    rows = spark.read.parquet(table_path)
    return write_table_version(rows.repartition(files), root, partition_by)


def write_report_csv(df: DataFrame, path: str, sep: str = "|") -> None:
    """Write a small report as exactly one headerless delimited file in a new
    folder ``path``; an existing folder is an error and is left untouched.

    A report has a bounded number of rows (a cross-tab or a cohort join),
    so gathering it into one partition is cheap. ``repartition(1)`` adds a
    shuffle after the computation instead of narrowing it, so the work that
    produces the report keeps its parallelism.
    """
    (
        df.repartition(1)
        .write.mode("errorifexists")
        .option("header", "false")
        .option("sep", sep)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def print_rows(df: DataFrame, count: int | None = None, title: str = "") -> None:
    """Print every row, one to a line, below ``title`` and the column names.

    Up to :data:`CONSOLE_ROWS` rows are printed here. More are printed by the
    tasks that hold them, each below the same heading, and stand in the logs of
    their executors (in local mode on the console's error stream). So the
    driver takes no more rows however large ``df`` is. ``count`` is the number
    of rows, where it is known.
    """
    if count is None:
        df = df.persist()
        try:
            return print_rows(df, df.count(), title)
        finally:
            df.unpersist()
    heading = "\n".join(filter(None, (title, " | ".join(df.columns))))

    def lines(rows: Iterable[Row]) -> Iterator[str]:
        return (" | ".join("NULL" if value is None else str(value) for value in row) for row in rows)

    def print_part(rows: Iterable[Row]) -> None:
        page = heading
        for line in lines(rows):
            # Tasks share one stream: what is written at once, up to 4 KB, stays whole.
            if len(page) + len(line) > 2000:
                print(page + "\n", end="", flush=True)
                page = line
            else:
                page += "\n" + line
        if page != heading:
            print(page + "\n", end="", flush=True)

    if count > CONSOLE_ROWS:
        df.foreachPartition(print_part)
        return
    print(heading)
    for line in lines(df.toLocalIterator()):
        print(line)


def show_report(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows of a report without truncating cells."""
    df.show(n, truncate=False)
