"""Document quality by attention over passages.

A document is a bag of passages of which only the whole has a label. Every
passage is encoded from its writing pattern (which kinds of characters follow
each other, how much of it repeats), gated attention learns which passages
decide the label, and the attention-weighted passage representation is
scored. The model is fitted on a bounded sample and applied to whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from helioguard.llm.labelled import labelled_sample
from helioguard.llm.words import in_repeated_windows

# Length of a passage in bytes.
PASSAGE = 512
# Most labelled documents that the model is fitted on.
SAMPLE_ROWS = 4000
# Lowest score that predicts good quality.
GOOD_FROM = 0.3

_KINDS = np.full(256, 7, np.uint16)  # letters outside ASCII
for _kind, _bytes in enumerate(
    (b" \t\v\f\r", b"\n", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:!?'\"()-", b"")
):
    _KINDS[list(_bytes)] = _kind
_KINDS[[b for b in range(33, 127) if _KINDS[b] == 7]] = 6  # other signs
_PAIRS = 64
FEATURES = _PAIRS + 2
_ENCODED, _GATE = 24, 12


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features for each passage of the text; one for no text."""
    raw = (text or "").encode()
    data = np.frombuffer(raw, np.uint8)
    count = max(1, -(-len(data) // PASSAGE))
    features = np.zeros((count, FEATURES), np.float32)
    if not len(data):
        return features
    kinds = _KINDS[data]
    passage = np.arange(len(data)) // PASSAGE
    pairs = np.bincount(passage[1:] * _PAIRS + kinds[:-1] * 8 + kinds[1:], minlength=count * _PAIRS)
    features[:, :_PAIRS] = np.sqrt(pairs.reshape(count, _PAIRS) / PASSAGE)
    words = raw.split()
    if words:
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
        of_word = passage[starts]
        total = np.maximum(np.bincount(of_word, minlength=count), 1)
        features[:, _PAIRS] = np.bincount(of_word, in_repeated_windows(words), count) / total
        features[:, _PAIRS + 1] = total / PASSAGE * 5
    return features


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Passage encoder, gated attention and scorer, with their gradients."""

    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.p = {
            "encode": r.normal(0, FEATURES**-0.5, (FEATURES, _ENCODED)),
            "encode0": np.zeros(_ENCODED),
            "attend": r.normal(0, _ENCODED**-0.5, (_ENCODED, _GATE)),
            "gate": r.normal(0, _ENCODED**-0.5, (_ENCODED, _GATE)),
            "attention": r.normal(0, _GATE**-0.5, _GATE),
            "score": r.normal(0, _ENCODED**-0.5, _ENCODED),
            "score0": np.zeros(1),
        }

    def forward(self, passages: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, dict]:
        """Scores of the documents whose passages start at ``first``."""
        p, bag = self.p, np.repeat(np.arange(len(first)), np.diff(np.append(first, len(passages))))
        x = (passages - self.mean) / self.scale
        h = np.tanh(x @ p["encode"] + p["encode0"])
        a, g = np.tanh(h @ p["attend"]), _sigmoid(h @ p["gate"])
        e = (a * g) @ p["attention"]
        e = np.exp(e - np.maximum.reduceat(e, first)[bag])
        share = e / np.add.reduceat(e, first)[bag]
        pooled = np.add.reduceat(h * share[:, None], first)
        return _sigmoid(pooled @ p["score"] + p["score0"]), {"bag": bag, "x": x, "h": h, "a": a, "g": g, "share": share, "pooled": pooled}

    def gradients(self, passages: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict:
        """Gradients of the mean log loss."""
        p = self.p
        score, s = self.forward(passages, first)
        error = (score - label) / len(label)
        to_pooled = (error[:, None] * p["score"])[s["bag"]]
        to_share = (s["h"] * to_pooled).sum(1)
        to_e = s["share"] * (to_share - np.add.reduceat(s["share"] * to_share, first)[s["bag"]])
        to_a = to_e[:, None] * p["attention"] * s["g"] * (1 - s["a"] ** 2)
        to_g = to_e[:, None] * p["attention"] * s["a"] * s["g"] * (1 - s["g"])
        to_h = (s["share"][:, None] * to_pooled + to_a @ p["attend"].T + to_g @ p["gate"].T) * (1 - s["h"] ** 2)
        return {
            "encode": s["x"].T @ to_h,
            "encode0": to_h.sum(0),
            "attend": s["h"].T @ to_a,
            "gate": s["h"].T @ to_g,
            "attention": (s["a"] * s["g"]).T @ to_e,
            "score": s["pooled"].T @ error,
            "score0": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], label: np.ndarray, epochs: int = 12, batch: int = 64, seed: int = 0) -> AttentionModel:
        """Adam steps over shuffled batches of documents."""
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(0), every.std(0) + 0.02
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        r, step = np.random.default_rng(seed), 0
        for _ in range(epochs):
            order = r.permutation(len(bags))
            for chosen in (order[i : i + batch] for i in range(0, len(order), batch)):
                step += 1
                own = [bags[i] for i in chosen]
                first = np.cumsum([0, *map(len, own[:-1])])
                for k, d in self.gradients(np.concatenate(own), first, label[chosen]).items():
                    mean, square = moments[k]
                    mean += 0.1 * (d - mean)
                    square += 0.001 * (d * d - square)
                    corrected = np.sqrt(square / (1 - 0.999**step)) + 1e-8
                    self.p[k] = self.p[k] - 0.005 * (mean / (1 - 0.9**step) / corrected + 0.01 * self.p[k])
        return self


@F.arrow_udf(ArrayType(FloatType()))
def _passage_features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([encode_passages(t).ravel() for t in batch.to_pylist()], pa.list_(pa.float32()))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that the model never learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit_attention_model(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = SAMPLE_ROWS
) -> AttentionModel:
    """The model fitted on at most ``rows`` labelled documents outside the
    held-out fifth. With no labelled document it is left as initialised."""
    sample = labelled_sample(documents, labels.filter(~held_out(id_col)), rows, id_col=id_col, text_col=text_col)
    table = sample.select(id_col, "label", _passage_features.asNondeterministic()("text").alias("x")).toArrow().sort_by(id_col)
    bags = [x.values.to_numpy().reshape(-1, FEATURES) for x in table["x"]]
    model = AttentionModel()
    return model.fit(bags, table["label"].to_numpy().astype(float)) if bags else model


def _scores(model):
    @F.arrow_udf(DoubleType())
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            scores = []
            rows = batch.to_pylist()
            for i in range(0, len(rows), 100):
                bags = [encode_passages(text) for text in rows[i : i + 100]]
                scores.append(model.value.forward(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))[0])
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score.asNondeterministic()


def score_quality(documents: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, whether the document was held out, its ``score`` from 0 to
    1 (higher: good quality likelier) and the ``predicted`` label.

    The score reads the text alone. NULL and empty texts are scored as one
    empty passage; repeated rows get equal scores.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select(
        F.col(id_col), held_out(id_col).alias("held_out"), _scores(shared)(F.col(text_col)).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
