"""Token ids of a corpus in flat binary files.

A token set is a folder of numbered parts. ``<part>.uint16`` holds the ids of
its documents one after the other as little-endian unsigned 16-bit integers
(``<part>.uint32`` and 32 bits for a vocabulary that needs them);
``<part>.offsets`` holds, as little-endian 64-bit integers, where each
document starts in the part, and the part's length at the end; ``<part>.ids``
holds the document ids as an Arrow file. Parts follow
the order of document ids, so a prefix sum over the part lengths gives every
document's place in the whole corpus, and any stretch can be memory-mapped
without reading the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

END_OF_TEXT = 2
# Encodings of distinct pieces that a Python worker keeps over all its tasks.
_KEPT_PIECES = 1_000_000
# Latin and Cyrillic letters alone, of which a tokenizer makes one word.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481\u048a-\u052f"
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
# Such a word, or any other text without white space, each with the space
# before it; white space up to the last one before a word; and that last one
# where it is no space.
_PIECE = re.compile(rf" ?[{_LETTERS}]+(?=[\s.,]|\Z)| ?\S+|\s+(?!\S)|\s")
# Control characters that Python and tokenizers don't both take for white space.
_UNCLEAR_SPACE = re.compile("[\x1c-\x1f\x85\u180e]")


def _byte_letters() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte:
    itself where it has one in Latin-1, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder(dict[str, bytes]):
    """Encodes texts with a byte-level tokenizer, each distinct piece once.

    Such a tokenizer cuts a text into words with the space before them and
    into stretches of other white space, and encodes each piece on its own.
    This keeps the ids of the pieces met so far, as little-endian integers of
    ``type``. Plain words go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer_file: str, end_id: int = END_OF_TEXT):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        size = max(self.tokenizer.get_vocab_size(), end_id + 1)
        self.type = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.ids = [i.to_bytes(self.type.itemsize, "little") for i in range(size)]
        self.letters = _byte_letters()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if _PLAIN_WORD.fullmatch(piece):
            tokens = self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
            encoded = b"".join([self.ids[token.id] for token in tokens])
        else:
            encoded = self._whole(piece)
        self[piece] = encoded
        return encoded

    def encode(self, text: str | None) -> bytes:
        """The ids of the text as little-endian integers of ``type``."""
        if not text:
            return b""
        if _UNCLEAR_SPACE.search(text):
            return self._whole(text)
        if len(self) > _KEPT_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    return WordEncoder(tokenizer_file, end_id)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{os.path.abspath(uri)}")


_PART = StructType(
    [
        StructField("part", LongType()),
        StructField("file", StringType()),
        StructField("type", StringType()),
        StructField("n_docs", LongType()),
        StructField("n_tokens", LongType()),
    ]
)


def write_tokens(
    documents: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_OF_TEXT
) -> DataFrame:
    """Encode every document, add ``end_id`` behind it, and write the token
    set into the new ``folder`` in ascending order of ``id_col``.

    Returns the manifest, one row per part in order: ``part``, ``file``
    (without suffix), integer ``type``, ``n_docs``, ``n_tokens`` and ``start``, the tokens in
    all parts before. NULL ids come first; rows with equal ids stand
    together. NULL and empty texts hold ``end_id`` alone. Every attempt of a
    task writes files of its own, and the manifest names those of the attempt
    that succeeded. ``folder`` must be reachable by every executor.
    """
    spark = documents.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encoder = None
        store, base = _store(folder)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        offsets = [0]
        ids: list[pa.RecordBatch] = []
        for batch in batches:
            if encoder is None:
                encoder = _encoder(tokenizer_file, end_id)
                end = np.array([end_id], encoder.type).tobytes()
                store.create_dir(base, recursive=True)
                tokens = store.open_output_stream(f"{base}/{name}.{encoder.type.name}")
            ids.append(batch.select(["id"]))
            for encoded in map(encoder.encode, batch["text"].to_pylist()):
                tokens.write(encoded + end)
                offsets.append(offsets[-1] + len(encoded) // encoder.type.itemsize + 1)
        if encoder is not None:
            tokens.close()
            with store.open_output_stream(f"{base}/{name}.ids") as out, pa.ipc.new_file(out, ids[0].schema) as table:
                for batch in ids:
                    table.write_batch(batch)
            with store.open_output_stream(f"{base}/{name}.offsets") as out:
                out.write(np.array(offsets, "<i8").tobytes())
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": task.partitionId(),
                        "file": name,
                        "type": encoder.type.name,
                        "n_docs": len(offsets) - 1,
                        "n_tokens": offsets[-1],
                    }
                ]
            )

    ordered = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    parts = sorted(ordered.mapInArrow(write, _PART).collect())
    starts = np.cumsum([0, *(p["n_tokens"] for p in parts)]).tolist()
    rows = [(*p, start) for p, start in zip(parts, starts)]
    manifest = spark.createDataFrame(rows, StructType([*_PART.fields, StructField("start", LongType())]))
    return manifest.repartitionByRange(max(len(rows), 1), "part")


def map_tokens(store: fs.FileSystem, path: str) -> np.ndarray:
    """The ids of a token file, whose suffix names their type: memory-mapped
    from a file system that is mounted, read into memory from any other store."""
    kind = np.dtype(path.rpartition(".")[2]).newbyteorder("<")
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def document_digests(manifest: DataFrame, folder: str, id_type: DataType) -> DataFrame:
    """One row per document, read from the files of a token set: ``doc_id``,
    its ``start`` in the whole corpus, its ``n_tokens`` and the CRC-32 of its
    ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            path = f"{base}/{part['file']}"
            tokens = map_tokens(store, f"{path}.{part['type']}")
            with store.open_input_file(f"{path}.offsets") as file:
                offsets = np.frombuffer(file.read(), "<i8")
            at = 0
            with store.open_input_file(f"{path}.ids") as file:
                for ids in map(pa.ipc.open_file(file).get_batch, range(pa.ipc.open_file(file).num_record_batches)):
                    own = offsets[at : at + len(ids) + 1]
                    at += len(ids)
                    crcs = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(own[:-1], own[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [ids["id"], pa.array(own[:-1] + part["start"]), pa.array(np.diff(own)), pa.array(crcs, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    counts = [StructField(name, LongType()) for name in ("start", "n_tokens", "ids_crc32")]
    return manifest.mapInArrow(read, StructType([StructField("doc_id", id_type), *counts]))
