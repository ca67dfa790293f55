"""Benchmark passages in training documents, found with suffix arrays.

Documents are taken in shards. The word suffixes of a shard are sorted, every
test suffix is looked up in that order by binary search, and each match gives
the places of a verbatim copy. A document counts as contaminated when at
least a twentieth of its words lie in such copies.

Suffixes are ranked by doubling: ranks of 2, 4, 8... words, each from two
ranks of half the length, so any length is compared by two numbers. Only runs
of words that all occur in the benchmark can hold a match, so the rest of a
shard is left out before sorting; this loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from helioguard.session import reliable_checkpoint

# Words of a window; a shorter item is one window of all its words.
WINDOW = 13
# Words sorted together in a task, and bytes of benchmark text per index.
SHARD_WORDS = 2_000_000
BLOCK_BYTES = 32_000_000

# Words are runs of digits, letters (A-Z in lower case) and non-ASCII characters.
_SPLIT = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_SPLIT).split()


def _ranks(codes: np.ndarray, length: int) -> list[np.ndarray]:
    """``ranks[k][i]`` orders the suffixes by their first 2**k words, as far
    as 2**k is at most ``length``."""
    ranks, step = [codes.astype(np.int64)], 1
    while 2 * step <= length:
        last = ranks[-1]
        after = np.concatenate([last[step:], np.zeros(min(step, len(last)), np.int64)])
        ranks.append(np.unique(last * (last.max(initial=0) + 1) + after, return_inverse=True)[1].astype(np.int64))
        step *= 2
    return ranks


class TestIndex:
    """Word codes of benchmark items, one after the other with a 1 behind each."""

    __test__ = False

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.names = [name for name, _ in items]
        self.codes_of: dict[bytes, int] = {}
        codes: list[int] = []
        starts: dict[int, list[int]] = {}
        owner: list[int] = []
        self.longest = 0
        for i, (_, text) in enumerate(items):
            words = split_words(text)
            length = min(len(words), WINDOW)
            if words:
                starts.setdefault(length, []).extend(range(len(codes), len(codes) + len(words) - length + 1))
            codes += [self.codes_of.setdefault(w, len(self.codes_of) + 2) for w in words] + [1]
            owner += [i] * (len(words) + 1)
            self.longest = max(self.longest, len(words))
        self.codes, self.owner = np.array(codes, np.int64), np.array(owner, np.int64)
        self.starts = {length: np.array(at) for length, at in starts.items()}
        self.shortest = min(starts, default=0)

    def match(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Copies of test windows in a shard of word codes (0: not a test
        word): their starts, lengths, and window numbers, and for each start
        the length of the longest match with any item from there."""
        none = np.zeros(0, np.int64)
        known = np.concatenate([[False], shard > 0, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
        runs = edges[edges[:, 1] - edges[:, 0] >= self.shortest] if self.shortest else edges[:0]
        if not len(runs):
            return none, none, none, none
        sizes = runs[:, 1] - runs[:, 0] + 1  # each run keeps one unknown word behind it
        place = np.repeat(runs[:, 0] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        train = np.where(place < len(shard), shard[np.minimum(place, len(shard) - 1)], 0)
        ranks = _ranks(np.concatenate([train, self.codes]), max(self.starts))
        found = []
        for length, starts in self.starts.items():
            k = length.bit_length() - 1
            last = np.concatenate([ranks[k][length - (1 << k) :], np.zeros(length - (1 << k), np.int64)])
            key = ranks[k] * (last.max() + 1) + last
            order = np.argsort(key[: len(train)])
            in_order = key[: len(train)][order]
            wanted, first = np.unique(key[len(train) + starts], return_index=True)
            low, high = np.searchsorted(in_order, wanted, "left"), np.searchsorted(in_order, wanted, "right")
            count = high - low
            at = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
            found.append((at, np.full(len(at), length), np.repeat(starts[first], count)))
        at, length, window = map(np.concatenate, zip(*found))
        return place[at], length, window, self._longest(train, at)

    def _longest(self, train: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Longest match of the suffixes at ``at`` with any test suffix: one
        of the two neighbours in the order of the test suffixes has it."""
        if not len(at):
            return at
        ranks = _ranks(np.concatenate([train, self.codes]), 2 * self.longest)
        tests = len(train) + np.argsort(ranks[-1][len(train) :])
        near = np.searchsorted(ranks[-1][tests], ranks[-1][at])
        best = np.zeros(len(at), np.int64)
        for neighbour in (tests[np.maximum(near - 1, 0)], tests[np.minimum(near, len(tests) - 1)]):
            common = np.zeros(len(at), np.int64)
            for k in range(len(ranks) - 1, -1, -1):
                a, b = (np.minimum(x + common, len(ranks[k]) - 1) for x in (at, neighbour))
                common += (ranks[k][a] == ranks[k][b]).astype(np.int64) << k
            best = np.maximum(best, common)
        return best

    def windows_of_items(self) -> dict[int, set[str]]:
        """Names of the items that hold each distinct window, by the window's
        first start."""
        held: dict[int, set[str]] = {}
        for length, starts in self.starts.items():
            windows = np.lib.stride_tricks.sliding_window_view(self.codes, length)[starts]
            _, first, which = np.unique(windows, axis=0, return_index=True, return_inverse=True)
            for start, owner in zip(starts[first][which.ravel()].tolist(), self.owner[starts].tolist()):
                if self.names[owner] is not None:
                    held.setdefault(start, set()).add(self.names[owner])
        return held


_FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("hits", ArrayType(IntegerType())),
        StructField("items", ArrayType(StringType())),
        StructField("longest_match", LongType()),
    ]
)
_ARROW = [("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string())), ("longest_match", pa.int64())]


def _merge(spans: np.ndarray) -> list[int]:
    """Sorted, joined spans as start, end, start, end..."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return np.stack([spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]], 1).ravel().tolist()


def _scan(index):
    @F.arrow_udf(_FOUND)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        test: TestIndex = index.value
        names = test.windows_of_items()
        code = test.codes_of.get

        def finish(codes: list[np.ndarray], rows: list[dict]) -> None:
            """Matches of the collected documents, added to their rows."""
            first = np.cumsum([0, *(len(c) for c in codes)])
            start, length, window, longest = test.match(np.concatenate(codes))
            of_row = np.searchsorted(first, start, "right") - 1
            order = np.argsort(of_row, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(of_row[order])) + 1) if len(order) else ():
                i = of_row[part[0]]
                row, begin = rows[i], start[part] - first[i]
                old = np.array(row["hits"], np.int64).reshape(-1, 2)
                row["hits"] = _merge(np.concatenate([old, np.stack([begin, begin + length[part]], 1)]))
                row["items"] = sorted(set(row["items"]).union(*(names.get(w, ()) for w in set(window[part].tolist()))))
                row["longest_match"] = max(row["longest_match"], int(longest[part].max()))

        for texts, earlier in batches:
            out: list[dict] = []
            codes: list[np.ndarray] = []
            rows: list[dict] = []
            held = 0
            before = earlier.to_pylist() if earlier.null_count < len(earlier) else repeat(None)
            for text, row in zip(texts, before):
                words = split_words(text.as_py())
                row = row or {"n_words": len(words), "hits": [], "items": [], "longest_match": 0}
                out.append(row)
                rows.append(row)
                # The extra 0 keeps documents apart.
                codes.append(np.fromiter(map(code, words, repeat(0)), np.int32, len(words)))
                codes[-1] = np.append(codes[-1], np.int32(0))
                held += len(words)
                if held >= SHARD_WORDS:
                    finish(codes, rows)
                    codes, rows, held = [], [], 0
            if codes:
                finish(codes, rows)
            yield pa.array(out, pa.struct(_ARROW))

    return scan.asNondeterministic()


def with_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    out_col: str = "benchmark_matches",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``documents`` with a struct ``out_col``: the number of words, the spans
    of words (start, end, start, end...) inside copies of test windows, the
    sorted ids of the items copied, and the longest verbatim match in words.

    The benchmark is indexed in blocks of about ``block_bytes`` of text, each
    of which is broadcast and passes over all documents. Results are stored
    between blocks, so no task holds more than one block's index. NULL and empty texts and items have no words; items
    with a NULL id mark words but are not listed. Repeated documents are each
    judged. An existing column named ``out_col`` is replaced.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("name"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    found = documents.withColumn(out_col, F.lit(None).cast(_FOUND))
    for block in range(blocks):
        found = reliable_checkpoint(found) if block else found
        own = items.filter(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        index = spark.sparkContext.broadcast(TestIndex([tuple(row) for row in own.collect()]))
        found = found.withColumn(out_col, _scan(index)(F.col(text_col), F.col(out_col)))
    return found


def hit_words(matches: Column) -> Column:
    """Number of words inside the spans."""
    spans = matches["hits"]
    return F.aggregate(
        F.transform(spans, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, x: a + x
    )


def is_contaminated(matches: Column) -> Column:
    return (hit_words(matches) > 0) & (20 * hit_words(matches) >= matches["n_words"])
