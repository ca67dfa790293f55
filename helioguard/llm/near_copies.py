"""Near copies among documents, by weighted minwise signatures.

A text is the set of its runs of five words. For its signature, hashed darts
are thrown at the region that the set covers (one unit of width for each unit
of an element's weight, open-ended in time); each dart belongs to one
coordinate, and the earliest of a coordinate is its value. Two sets agree in a
coordinate with a probability equal to their weighted Jaccard similarity, and
the whole signature takes about one dart per element.

Texts that agree in a band of coordinates share a bucket. Each bucket's
members are first compared with one of them, which settles groups of copies
with one comparison for each copy; only texts that are then still in different
groups are compared with each other. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType, IntegerType, LongType, StructField, StructType

from helioguard.llm.decontaminate import split_words
from helioguard.llm.columns import free_name
from helioguard.operators.joins import small_side
from helioguard.session import reliable_checkpoint

SHINGLE = 5
SIMILAR = 0.8
# With four coordinates a band, texts of similarity 0.8 share none of 24 bands
# once in 300,000 pairs. With what the comparison of signatures refuses, one
# such pair in 270,000 is missed.
BANDS, ROWS = 24, 4
COORDINATES = BANDS * ROWS
# Coordinates of the finer signatures that texts of one bucket are compared by.
FINE = 512

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# Chance of at most 0, 1, 2... darts in a cell of unit area.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(18)])


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; a shorter text is one
    run, and a text without words has none."""
    words = split_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    size = min(SHINGLE, len(codes))
    runs = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        runs = _mix(runs + codes[i : len(codes) - size + 1 + i] + _GOLDEN)
    return np.unique(runs)


def dart_signature(elements: np.ndarray, weights: np.ndarray | None = None, size: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates for a non-empty set
    of hashed elements with positive weights (1 without ``weights``)."""
    if weights is None:
        unit, of_element, width = np.zeros(len(elements)), np.arange(len(elements)), None
        total = float(len(elements))
    else:
        units = np.ceil(weights).astype(np.int64)
        of_element = np.repeat(np.arange(len(elements)), units)
        unit = np.arange(len(of_element)) - np.repeat(np.cumsum(units) - units, units)
        width, total = weights[of_element] - unit, float(weights.sum())
    column = _mix(elements[of_element] + _mix(unit.astype(np.uint64)))
    signature = np.zeros(size, np.uint64)
    missing = np.ones(size, bool)
    begin, length = 0, math.ceil(size * (math.log(size) + 2) / total)
    while missing.any():
        times = np.arange(begin, begin + length)
        cells = _mix(column[:, None] ^ _mix(times.astype(np.uint64) + _GOLDEN)[None]).ravel()
        count = np.searchsorted(_AT_MOST, _unit(_mix(cells + _GOLDEN)))
        cell = np.repeat(np.arange(len(cells)), count)
        number = np.arange(len(cell)) - np.repeat(np.cumsum(count) - count, count)
        darts = _mix(cells[cell] + (number + 1).astype(np.uint64) * _GOLDEN)
        time = times[cell % length] + _unit(darts)
        if width is not None:
            inside = _unit(_mix(darts ^ _GOLDEN)) < width[cell // length]
            darts, time = darts[inside], time[inside]
        order = np.argsort(time, kind="stable")
        coordinate, first = np.unique((_mix(darts) % np.uint64(size)).astype(np.int64)[order], return_index=True)
        new = missing[coordinate]
        signature[coordinate[new]] = darts[order[first[new]]]
        missing[coordinate] = False
        begin, length = begin + length, 2 * length
    return signature


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature.reshape(BANDS, ROWS).T:
        keys = _mix(keys * _GOLDEN + row)
    return keys.view(np.int64)

# Fewest rows worth a partition in tables of links and bucket members.
_ROWS_PER_PART = 2000


@F.arrow_udf(StructType([StructField("bands", ArrayType(LongType())), StructField("sketch", ArrayType(ByteType()))]))
def _signature(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct([("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int8()))])
    for batch in texts:
        rows = []
        for text in batch.to_pylist():
            elements = shingles(text)
            signature = dart_signature(elements) if len(elements) else None
            rows.append(None if signature is None else {"bands": _band_keys(signature), "sketch": signature.astype(np.uint8).view(np.int8)})
        yield pa.array(rows, kind)


@F.arrow_udf(ArrayType(IntegerType()))
def _shingle_set(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([np.unique(shingles(t).astype(np.uint32)).view(np.int32) for t in batch.to_pylist()], pa.list_(pa.int32()))


@F.arrow_udf(ArrayType(ByteType()))
def _fine_sketch(sets: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in sets:
        elements = [s.values.to_numpy().view(np.uint32).astype(np.uint64) for s in batch]
        yield pa.array([dart_signature(x, size=FINE).astype(np.uint8).view(np.int8) for x in elements], pa.list_(pa.int8()))


def _content(text_col: str) -> Column:
    return F.unhex(F.md5(F.col(text_col)))


def least_agreement(size: int) -> float:
    """Fewest equal values of two signatures that get a full comparison: 5.5
    standard deviations less than texts of similarity 0.8 have on average, so
    that this refuses fewer of them than the bands miss."""
    return size * SIMILAR - 5.5 * math.sqrt(size * SIMILAR * (1 - SIMILAR))


def _likely(a: Column, b: Column, size: int) -> Column:
    """Whether two signatures agree well enough for a full comparison."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return same >= least_agreement(size)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar."""
    left, right = sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), sets.select(F.col("node").alias("a"), F.col("set").alias("set_a"))
    joined = pairs.join(left, "b").join(right, "a")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return joined.filter(common >= SIMILAR * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _in_few_parts(stored: DataFrame, rows: int) -> DataFrame:
    """``stored`` in no more partitions than its ``rows`` fill. Each one
    writes files of its own in every shuffle, however little it holds."""
    return stored.coalesce(rows // _ROWS_PER_PART + 1)


def connected(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the links (``a``, ``b``), where
    ``root`` is the smallest node that it is connected to.

    Links are replaced in turn by links to the smallest neighbour of their
    larger and smaller ends until all point to a root, which takes a number of
    turns that grows with the logarithm of a group's size.
    """
    links = reliable_checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = state
        links = _in_few_parts(links, state[0])
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        onward = links.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = reliable_checkpoint(onward.union(lowest).distinct())


def near_copy_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``content`` (hash of the text) and ``class_id`` of every
    document: equal texts and texts linked by a similarity of 0.8 or more have
    one class, named by its smallest id; ``first`` marks the document, or the
    repeated rows of it, that stands for the class.

    A text without words (NULL, empty) is a class of its own for each id. NULL
    ids name a class only if it has no other.
    """
    rows = documents.select(
        F.col(id_col).alias("id"), _content(text_col).alias("content"), _signature.asNondeterministic()(F.col(text_col)).alias("s")
    )
    order = F.struct(F.col("id").isNull().alias("unnamed"), F.col("id").alias("id"))
    texts = rows.filter("s is not null").groupBy("content").agg(F.min(order).alias("name"), F.first("s").alias("s"))
    texts = reliable_checkpoint(texts.select(F.monotonically_increasing_id().alias("node"), "content", "name", "s.bands", "s.sketch"))

    # Members of buckets that hold more than one text.
    members = texts.select("node", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = reliable_checkpoint(members.join(sizes, "bucket"))
    members = _in_few_parts(members, members.count())
    # The text that others were copied from shares most values with them, so
    # its buckets are the fullest; it is the one that links most copies.
    central = members.groupBy("node").agg(F.struct(F.sum("n").alias("shared"), (-F.col("node")).alias("low")).alias("rank"))
    hubs = members.join(central, "node").groupBy("bucket").agg((-F.max("rank")["low"]).alias("hub"))
    members = reliable_checkpoint(members.join(hubs, "bucket"))
    members = _in_few_parts(members, members.count())
    sketches = texts.select("node", "sketch")

    first = members.filter("node != hub").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
    first = (
        first.join(sketches.withColumnsRenamed({"node": "b", "sketch": "sketch_b"}), "b")
        .join(sketches.withColumnsRenamed({"node": "a", "sketch": "sketch_a"}), "a")
        .filter(_likely(F.col("sketch_a"), F.col("sketch_b"), COORDINATES))
        .select("a", "b")
    )
    # Shingle sets of the texts in shared buckets, each from one document.
    wanted = reliable_checkpoint(texts.join(members.select("node").distinct(), "node").select("node", "content", "name"))
    source = documents.select(F.col(id_col).alias("id"), _content(text_col).alias("content"), F.col(text_col).alias("text"))
    same = (source["content"] == wanted["content"]) & source["id"].eqNullSafe(wanted["name"]["id"])
    sets = source.join(small_side(wanted), same).select("node", _shingle_set.asNondeterministic()(F.col("text")).alias("set"))
    sets = reliable_checkpoint(sets.groupBy("node").agg(F.first("set").alias("set")))
    links = reliable_checkpoint(_confirmed(first, sets))
    groups = connected(links)

    # Texts of a bucket that are still in different groups.
    open_ = members.filter("n > 2").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = open_.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    open_ = reliable_checkpoint(open_.join(mixed.select("bucket"), "bucket").select("bucket", "node", "root", "hub"))
    fine = sets.join(open_.select("node").distinct(), "node").select("node", _fine_sketch.asNondeterministic()("set").alias("sketch"))
    open_ = open_.join(fine, "node").join(texts.select("node", "bands"), "node")
    a, b = open_.alias("a"), open_.alias("b")
    apart = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root"))
    untried = apart & (F.col("a.node") != F.col("a.hub")) & (F.col("b.node") != F.col("b.hub"))
    # Texts that share several buckets are compared in one of them.
    once = F.array_min(F.array_intersect("a.bands", "b.bands")) == F.col("a.bucket")
    likely = _likely(F.col("a.sketch"), F.col("b.sketch"), FINE)
    second = a.join(b, untried & once & likely).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    links = reliable_checkpoint(links.union(_confirmed(second, sets)))

    classes = texts.select("node", "content", "name").join(connected(links), "node", "left")
    classes = classes.withColumn("root", F.coalesce("root", "node"))
    named = classes.groupBy("root").agg(F.min(F.struct("name", "content")).alias("first"))
    classes = classes.join(named, "root").select("content", "first")
    ids = documents.select(F.col(id_col).alias("id"), _content(text_col).alias("content"))
    chosen = F.col("first.content") == F.col("content")
    return ids.join(classes, "content", "left").select(
        F.col("id").alias(id_col),
        "content",
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.name.id")).alias("class_id"),
        F.when(F.col("first").isNull(), F.lit(True)).otherwise(chosen & F.col("id").eqNullSafe(F.col("first.name.id"))).alias("first"),
    )


def drop_near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with one row for each class of near copies: the one with
    the smallest id. Texts without words all stay, repeated rows once."""
    classes = near_copy_classes(documents, id_col, text_col).filter("first and content is not null")
    name = free_name(documents, "kept")
    one = F.struct(F.col(id_col).alias("id"), "content").alias(name)
    kept = reliable_checkpoint(classes.groupBy(one).agg(F.count("*").alias("rows")))
    own = F.col(id_col).eqNullSafe(F.col(name)["id"]) & (_content(text_col) == F.col(name)["content"])
    once = documents.join(small_side(kept.filter("rows = 1").select(name)), own, "left_semi")
    again = documents.join(small_side(kept.filter("rows > 1").select(name)), own, "left_semi").dropDuplicates([id_col, text_col])
    return once.unionByName(again).unionByName(documents.filter(F.col(text_col).isNull()))
