"""Licence notices in texts, by conditional compression.

A passage that repeats a notice compresses better when the notice is given to
the compressor as a dictionary. Every passage around a licence word is
compressed with the known notices; those that save enough are aligned with it
word by word. Where several notices fit one place, the one that saves most of
that place wins. Short names of licences must stand there exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from helioguard.llm.license_texts import NOTICES

_MENTION = re.compile(
    r"licen[cs]e|permission|redistribution|rights\s+reserved|creative\s+commons|\bcc\s+by|\bcc0\s|\bgnu\s|public\s+domain"
    r"|waived\s+all\s+copyright",
    re.I,
)
# One of these is in every mention; most texts have none and are done at once.
_HINTS = ("license", "licence", "permission", "redistribution", "reserved", "commons", "cc", "gnu", "public", "waived")
_WORD = re.compile(r"[^\W_]+")
# Least share of its own compressed size that a long notice must save.
LEAST_SAVING = 0.25
# Share of a notice's words that may differ; a short name has none to spare.
DIFFERENT_WORDS = 0.1
# Words that tell licences of one family apart, as numbers tell versions.
_TELLING = frozenset("affero lesser noncommercial noderivatives noderivs sharealike".split())


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _has_digit(word: str) -> bool:
    return any(map(str.isdigit, word))


@dataclass(frozen=True)
class _Notice:
    license: str
    words: list[str]
    # Words without which a text does not name this licence and version.
    needed: frozenset[str]
    packed: zstandard.ZstdCompressor
    size: int


class NoticeMatcher:
    """Compressors and words of the known notices."""

    def __init__(self, notices: dict[str, tuple[str, ...]] = NOTICES):
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.long: list[_Notice] = []
        self.short: dict[str, list[_Notice]] = {}
        for name, wordings in notices.items():
            for text in wordings:
                data, words = text.lower().encode(), _words(text)
                own = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                packed = zstandard.ZstdCompressor(level=3, dict_data=own, write_content_size=False)
                needed = frozenset(word for word in words if word in _TELLING or _has_digit(word))
                notice = _Notice(name, words, needed, packed, len(self.plain.compress(data)))
                if len(words) * DIFFERENT_WORDS < 1:
                    self.short.setdefault(words[0], []).append(notice)
                else:
                    self.long.append(notice)
        # Characters on both sides of a mention that can belong to its notice.
        self.reach = 2 * max((len(t) for wordings in notices.values() for t in wordings), default=0)

    def passages(self, text: str) -> Iterator[tuple[int, str]]:
        """Stretches around licence words, joined where they overlap."""
        start = end = -1
        lower = text.lower()
        if not any(hint in lower for hint in _HINTS):
            return
        for mention in _MENTION.finditer(text):
            if start >= 0 and mention.start() - self.reach > end:
                yield start, text[start:end]
                start = -1
            start = max(0, mention.start() - self.reach) if start < 0 else start
            end = mention.end() + self.reach
        if start >= 0:
            yield start, text[start:end]

    def _likely(self, passage: str, words: list[str]) -> Iterator[_Notice]:
        """Long notices that save enough of their own size in the passage."""
        data, known = passage.lower().encode(), set(words)
        size = len(self.plain.compress(data))
        for notice in self.long:
            if notice.needed <= known and size - len(notice.packed.compress(data)) >= LEAST_SAVING * notice.size:
                yield notice

    def _fitting(self, passage: str, words: list[str]) -> Iterator[tuple[_Notice, int, int, int]]:
        """Every notice that fits a place: it, the place and the number of different words."""
        for notice in self._likely(passage, words):
            for place in _places(words, notice):
                yield notice, *place
        for i, word in enumerate(words):
            for notice in self.short.get(word, ()):
                if words[i : i + len(notice.words)] == notice.words:
                    yield notice, i, i + len(notice.words), 0

    def find(self, text: str | None) -> list[dict]:
        """Notices in the text: licence, start and end (code points), and the
        number of words that differ from the known wording."""
        found: list[dict] = []
        for offset, passage in self.passages(text or ""):
            at = [(m.start(), m.end()) for m in _WORD.finditer(passage)]
            words = [passage[a:b].lower() for a, b in at]
            fitting = []
            for notice, first, last, different in self._fitting(passage, words):
                data = passage[at[first][0] : at[last - 1][1]].lower().encode()
                saved = len(self.plain.compress(data)) - len(notice.packed.compress(data))
                # A notice that holds more than the place saves as much as the right one.
                present = len(notice.words) - different
                fitting.append((saved * present / len(notice.words), present, notice.license, first, last, different))
            taken = [False] * len(words)
            for _, _, name, first, last, different in sorted(fitting, reverse=True):
                if not any(taken[first:last]):
                    taken[first:last] = [True] * (last - first)
                    found.append({"license": name, "start": offset + at[first][0], "end": offset + at[last - 1][1], "different": different})
        return sorted(found, key=lambda x: x["start"])


def _places(words: list[str], notice: _Notice) -> Iterator[tuple[int, int, int]]:
    """Where the long notice stands in the words, and how many words differ."""
    n, allowed = len(notice.words), int(len(notice.words) * DIFFERENT_WORDS)
    matcher = SequenceMatcher(None, words, notice.words, autojunk=False)
    # The longest match can be that of a later copy or of a mere quote, so the
    # words on both of its sides are searched too.
    stretches = [(0, len(words))]
    while stretches:
        begin, end = stretches.pop()
        if end - begin < n - allowed:
            continue
        same = matcher.find_longest_match(begin, end)
        if same.size < n // (allowed + 1):
            continue
        place = _aligned(words, notice, max(begin, same.a - same.b), min(end, same.a - same.b + n))
        first, last = same.a, same.a + same.size
        if place and place[2] <= allowed:
            yield place
            first, last = place[:2]
        stretches += [(begin, first), (last, end)]


def _aligned(words: list[str], notice: _Notice, first: int, last: int) -> tuple[int, int, int] | None:
    """The part of a stretch that the notice covers, and how many of its words
    differ there; None if the stretch names another licence or version."""
    blocks = SequenceMatcher(None, words[first:last], notice.words, autojunk=False).get_matching_blocks()[:-1]
    present = {word for block in blocks for word in notice.words[block.b : block.b + block.size]}
    start, end = first + blocks[0].a, first + blocks[-1].a + blocks[-1].size
    if not notice.needed <= present or not _TELLING.intersection(words[start:end]) <= notice.needed:
        return None
    return start, end, len(notice.words) - sum(block.size for block in blocks)


_FOUND = ArrayType(
    StructType(
        [
            StructField("license", StringType()),
            StructField("start", IntegerType()),
            StructField("end", IntegerType()),
            StructField("different", IntegerType()),
        ]
    )
)


@F.arrow_udf(_FOUND)
def _notices(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    matcher = NoticeMatcher()
    fields = [("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("different", pa.int32())]
    for batch in texts:
        yield pa.array([matcher.find(text) for text in batch.to_pylist()], pa.list_(pa.struct(fields)))


def find_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the distinct ``licenses`` that a document names (sorted),
    and its ``notices``. NULL and empty texts have none; repeated documents
    are each scanned."""
    found = documents.select(F.col(id_col), _notices.asNondeterministic()(F.col(text_col)).alias("notices"))
    return found.select(id_col, F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
