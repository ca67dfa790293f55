"""Secrets in texts: three fixed patterns and a battery of randomness tests.

The patterns find assigned credentials, access-key identifiers and long
hexadecimal strings. Every other long string is tested for randomness: how
evenly it uses the alphabet of its encoding (chi-squared), how often it
changes between lower case, upper case and digits (runs), and whether
vowels and consonants alternate as in words (serial correlation). Each test
gives the probability that an ordinary name or path looks that random; the
strings of a document are then accepted under false-discovery control that
gives long strings, which the tests judge better, a larger share.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SHORTEST_VALUE = 12

# Share of false finds accepted among the random strings of a document.
FALSE_DISCOVERY = 1e-4
# Alphabets by encoding: a pattern of the whole string and the number of its symbols.
_ENCODINGS = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16),
    (re.compile(r"[A-Z2-7]+"), 32),
    (re.compile(r"[A-Za-z0-9]+"), 62),
    (re.compile(r".+"), 64),
)
# What ordinary names and paths look like: probability that two symbols are
# equal, share of neighbours of different kinds, correlation of vowels.
_EQUAL_SYMBOLS, _CHANGES, _VOWEL_CORRELATION = 0.055, 0.15, -0.3


def _below(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def _at_least(k: int, n: int, p: float) -> float:
    """Probability of ``k`` or more successes in ``n`` trials."""
    ways = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) for i in range(k, n + 1)]
    return min(1.0, sum(math.exp(w + i * math.log(p) + (n - i) * math.log1p(-p)) for i, w in enumerate(ways, k)))


def ordinary_probability(text: str) -> float:
    """Probability that an ordinary string looks as random as ``text``."""
    n = len(text)
    symbols = next(size for pattern, size in _ENCODINGS if pattern.fullmatch(text))
    chi2 = sum(c * c for c in Counter(text).values()) * symbols / n - n
    excess = n * max(symbols * _EQUAL_SYMBOLS - 1, 0.5)
    uniform = _below((chi2 - (symbols - 1) - excess) / math.sqrt(2 * (symbols - 1) + 4 * excess))
    kinds = [0 if c.islower() else 1 if c.isupper() else 2 for c in text if c.isalnum()]
    runs = _at_least(sum(a != b for a, b in zip(kinds, kinds[1:])), max(len(kinds) - 1, 0), _CHANGES)
    vowels = [c in "aeiouAEIOU" for c in text]
    mean = sum(vowels) / n
    spread = mean * (1 - mean) * n
    serial = sum((a - mean) * (b - mean) for a, b in zip(vowels, vowels[1:])) / spread if spread else 0.0
    correlated = _below(-(serial - _VOWEL_CORRELATION) * math.sqrt(n))
    # Fisher's combination of the three tests.
    x = -sum(math.log(max(p, 1e-300)) for p in (uniform, runs, correlated))
    return math.exp(-x) * (1 + x + x * x / 2)


def _accepted(found: list[tuple[int, int, float]]) -> list[tuple[int, int]]:
    """The finds (start, end, probability) that pass step-up false-discovery
    control with weights in proportion to their length."""
    total = sum(end - start for start, end, _ in found)
    weighted = sorted((p * total / (len(found) * (end - start)), start, end) for start, end, p in found)
    passed = max((i for i, x in enumerate(weighted, 1) if x[0] <= FALSE_DISCOVERY * i / len(found)), default=0)
    return [(start, end) for _, start, end in weighted[:passed]]


def _apart(found: Iterable[tuple[int, int]], spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """The places in ``found``, which are in order, that touch none of ``spans``."""
    spans = sorted(spans)
    passed = reach = 0
    for start, end in found:
        # Among the spans that begin before this place ends, the furthest end.
        while passed < len(spans) and spans[passed][0] < end:
            reach = max(reach, spans[passed][2])
            passed += 1
        if reach <= start:
            yield start, end


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, index in ``KINDS``, end) of every secret, in order; positions
    count code points and ``end`` is exclusive."""
    if not text:
        return []
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    others = [
        (start, end, ordinary_probability(text[start:end]))
        for start, end in _apart((m.span() for m in _LONG.finditer(text)), spans)
        if not text[start:end].isdigit()
    ]
    if others:
        spans += [(start, 3, end) for start, end in _accepted(others)]
    return sorted(spans)


_SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
)


@F.arrow_udf(_SPANS)
def _secrets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in texts:
        rows = ([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t)] for t in batch.to_pylist())
        yield pa.array(rows, pa.list_(kind))


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``secrets``, an array of (kind, start, end), for every
    document. NULL and empty texts have an empty array; repeated documents
    are each scanned."""
    return documents.select(F.col(id_col), _secrets.asNondeterministic()(F.col(text_col)).alias("secrets"))


def span_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts by pattern, a digest of the pattern spans and all spans as text."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        id_col,
        *(count(kind).alias(f"n_{kind}") for kind in (ASSIGN, ACCESS, HEX)),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
