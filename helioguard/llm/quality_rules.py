"""Quality rules: fixed limits on simple counts, then a calibrated classifier
on hashed word and character n-grams held against a fixed threshold.

The classifier is a logistic regression on the shares of hashed n-grams,
fitted on a bounded sample of labelled documents and calibrated on a part of
the sample that the fit does not see.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType, StructField, StructType

from helioguard.llm.labelled import labelled_sample
from helioguard.llm.words import in_repeated_windows

# A document with fewer words, or with more of its words in repeated
# three-word windows, is rejected whatever the classifier says.
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Lowest calibrated probability of good quality that is kept.
KEEP_FROM = 0.2
# Most labelled documents that the classifier is fitted on.
SAMPLE_ROWS = 5000

_BITS = 16
_TABLE = 1 << _BITS
_MIX = np.uint32(2654435761)
_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"


def _slots(text: bytes, words: list[bytes]) -> list[np.ndarray]:
    """Table slots of the text's word 1- and 2-grams and byte 4-grams."""
    found = []
    codes = np.fromiter(map(crc32, words), np.uint32, len(words))
    for keys in (codes, codes[:-1] * np.uint32(31) + codes[1:]):
        found.append((keys * _MIX) >> np.uint32(32 - _BITS))
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) >= 4:
        keys = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
        found.append((keys * _MIX) >> np.uint32(32 - _BITS))
    else:
        found.append(np.zeros(0, np.uint32))
    return found


@dataclass(frozen=True)
class NgramModel:
    """Weights of the three n-gram families (rows) and the calibrated bias."""

    weights: np.ndarray
    bias: float

    def probability(self, text: bytes, words: list[bytes]) -> float:
        means = [w[s].mean() if len(s) else 0.0 for w, s in zip(self.weights, _slots(text, words))]
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(means), -50, 50))))


def _fit_weights(
    slot: np.ndarray, share: np.ndarray, row: np.ndarray, label: np.ndarray, used: np.ndarray, steps: int = 40
) -> tuple[np.ndarray, float]:
    """Logistic regression on the rows that are ``used``, by full-batch Adam
    steps over sparse rows."""
    n = used.sum()
    weights, bias = np.zeros(3 * _TABLE, np.float32), 0.0
    mean, square = np.zeros(3 * _TABLE + 1), np.zeros(3 * _TABLE + 1)
    for step in range(1, steps + 1):
        margin = _margins(weights, slot, share, row, len(label)) + bias
        error = (used * (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - label) / n).astype(np.float32)
        slopes = 1e-7 * weights.astype(float)
        for part in _parts(len(slot)):
            slopes += np.bincount(slot[part], error[row[part]] * share[part], 3 * _TABLE)
        gradient = np.append(slopes, error.sum())
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        change = 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = (weights - change[:-1]).astype(np.float32), bias - 0.1 * change[-1]
    return weights, float(bias)


def _parts(n: int, size: int = 1_000_000) -> list[slice]:
    """Slices that keep the arrays of each step small."""
    return [slice(i, i + size) for i in range(0, n, size)]


def _margins(weights: np.ndarray, slot: np.ndarray, share: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    total = np.zeros(rows)
    for part in _parts(len(slot)):
        total += np.bincount(row[part], weights[slot[part]] * share[part], rows)
    return total


def _calibrate(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Newton steps)."""
    # Targets are drawn in from 0 and 1 by the class sizes, against overconfidence.
    good = label.sum()
    target = np.where(label > 0, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    x = np.stack([margin, np.ones(len(margin))])
    slope = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(slope @ x, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2)
        slope = slope - np.clip(np.linalg.solve(curve, x @ (p - target) + 1e-3 * (slope - [1.0, 0.0])), -2, 2)
    return max(float(slope[0]), 0.0), float(slope[1])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The classifier of the labelled texts in ``batches`` as one row."""
    label: list[int] = []
    slots, shares = [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
    sizes: list[int] = []
    for batch in batches:
        label += batch["label"].to_pylist()
        for text in batch["text"]:
            data = text.as_py().encode()
            counts = [np.unique(s, return_counts=True) for s in _slots(data, data.split())]
            slots += [s.astype(np.int32) + i * _TABLE for i, (s, _) in enumerate(counts)]
            shares += [(n / max(n.sum(), 1)).astype(np.float32) for _, n in counts]
            sizes.append(sum(len(s) for s, _ in counts))
    model = _fitted(np.concatenate(slots), np.concatenate(shares), np.array(sizes, np.int64), np.array(label, float))
    yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "bias": model.bias}])


def _fitted(slot: np.ndarray, share: np.ndarray, sizes: np.ndarray, label: np.ndarray) -> NgramModel:
    if len(set(label)) < 2:
        return NgramModel(np.zeros((3, _TABLE), np.float32), -50.0 if len(label) and not label[0] else 50.0)
    row = np.repeat(np.arange(len(label), dtype=np.int32), sizes)
    held = np.arange(len(label)) % 5 == 0
    if len(set(label[held])) < 2 or len(set(label[~held])) < 2:
        held[:] = False
    weights, bias = _fit_weights(slot, share, row, label, ~held)
    margin = _margins(weights, slot, share, row, len(label)) + bias
    judged = held if held.any() else ~held
    slope, offset = _calibrate(margin[judged], label[judged])
    return NgramModel((weights * slope).reshape(3, _TABLE).astype(np.float32), slope * bias + offset)


def fit_ngram_model(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = SAMPLE_ROWS
) -> NgramModel:
    """The classifier fitted on at most ``rows`` labelled documents, in one
    task that gets this bounded sample. Without documents of both labels every
    text gets the only label's probability (1 for no labels at all)."""
    sample = labelled_sample(documents, labels, rows, id_col=id_col, text_col=text_col)
    fitted = sample.repartition(1).sortWithinPartitions(id_col).select("text", "label").mapInArrow(_fit, "weights binary, bias double")
    found = fitted.first()
    if found is None:
        return _fitted(*(np.zeros(0) for _ in range(4)))
    return NgramModel(np.frombuffer(found["weights"], np.float32).reshape(3, _TABLE), found["bias"])


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = StructType([*(StructField(name, LongType()) for name in _COUNTS), StructField("quality", FloatType())])


def text_counts(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """The counts named by the columns ``n_words`` to ``n_repeat_words``."""
    lines = text.split("\n")
    repeated = 0
    if len(set(lines)) < len(lines):
        repeated = sum(n - 1 for line, n in Counter(lines).items() if line.strip(_SPACES))
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, _SYMBOLS)),
        repeated,
        int(in_repeated_windows(words).sum()),
    )


def _measures(model):
    @F.arrow_udf(_MEASURES)
    def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = model.value.probability
        for batch in texts:
            rows = []
            for text in batch.to_pylist():
                text = text or ""
                data = text.encode()
                words = data.split()
                rows.append((*text_counts(text, words), score(data, words)))
            columns = zip(*rows) if rows else [()] * 6
            types = [pa.int64()] * 5 + [pa.float32()]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=_MEASURES.names)

    return measure.asNondeterministic()


def with_quality(documents: DataFrame, model: NgramModel, text_col: str = "text", out_col: str = "quality_rules") -> DataFrame:
    """``documents`` with a struct ``out_col``: the five counts, the
    calibrated ``quality``, ``base_failed`` and the verdict ``kept``.

    A NULL or empty text has no words and is rejected. Repeated rows are
    judged alike. An existing column named ``out_col`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    x = F.col(out_col)
    failed = (x["n_words"] < FEWEST_WORDS) | (100 * x["n_repeat_words"] > MOST_REPEATED_PERCENT * x["n_words"])
    return documents.withColumn(out_col, _measures(shared)(F.col(text_col))).withColumn(
        out_col, x.withField("base_failed", failed).withField("kept", ~failed & (x["quality"] >= KEEP_FROM))
    )
