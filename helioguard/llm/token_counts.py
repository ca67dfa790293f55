"""Token counts of texts under a unigram model.

Each word is split into the vocabulary pieces with the highest total log
probability. The best score of a prefix does not depend on what follows, so
the distinct words of a batch are laid out as a trie: in sorted order they
walk it depth first, the scores of the shared prefix stay, and only the new
letters are computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# Log probability of a byte that no piece covers.
BYTE_SCORE = -20.0
# Words whose counts a task keeps.
_KEPT_WORDS = 500_000
_WORD_START = "▁"


def load_pieces(model_file: str) -> dict[str, float]:
    """Log probabilities of the pieces of a SentencePiece vocabulary. The
    pieces stand in order of frequency, so they follow Zipf's law by rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    norm = sum(1 / (rank + 2) for rank in range(len(usual)))
    return {model.id_to_piece(i): -math.log((rank + 2) * norm) for rank, i in enumerate(usual)}


def count_pieces(words: Iterable[str], pieces: dict[str, float]) -> dict[str, int]:
    """The number of pieces in the best split of each distinct word. Letters
    outside the vocabulary take one token per UTF-8 byte; of equally good
    splits the one with fewer tokens counts."""
    longest = max(map(len, pieces), default=1)
    score = pieces.get
    counts: dict[str, int] = {}
    # Best score of every prefix of the current word, and its pieces.
    best, number = [0.0], [0]
    before = ""
    for word in sorted(set(words)):
        shared = len(commonprefix((before, word))) + 1
        del best[shared:], number[shared:]
        for end in range(shared, len(word) + 1):
            size = len(word[end - 1].encode())
            top, fewest = best[-1] + BYTE_SCORE * size, number[-1] + size
            for start in range(end - longest if end > longest else 0, end):
                piece = score(word[start:end])
                if piece is not None:
                    total = best[start] + piece
                    if total > top or (total == top and number[start] < fewest - 1):
                        top, fewest = total, number[start] + 1
            best.append(top)
            number.append(fewest)
        counts[word] = number[-1]
        before = word
    return counts


def count_tokens(documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the token count ``n_tokens`` of every document. NULL,
    empty and blank texts have none; repeated documents are each counted."""

    @F.arrow_udf(LongType())
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = load_pieces(model_file)
        known: dict[str, int] = {}
        for batch in texts:
            totals = []
            rows = batch.to_pylist()
            for i in range(0, len(rows), 1000):
                split = [(text or "").split() for text in rows[i : i + 1000]]
                if len(known) > _KEPT_WORDS:
                    known.clear()
                new = {word for words in split for word in words}.difference(known)
                known.update((w[1:], n) for w, n in count_pieces((_WORD_START + w for w in new), pieces).items())
                totals += [sum(map(known.__getitem__, words)) for words in split]
            yield pa.array(totals, pa.int64())

    return documents.select(F.col(id_col), count.asNondeterministic()(F.col(text_col)).alias("n_tokens"))
