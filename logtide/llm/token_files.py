"""Tokenized documents as packed binary files, in the order of their ids.

Documents are dealt out by ranges of doc_id.  Every task encodes its range and
writes one file of packed ids; a small table names the files in order.  Reading
them back gives each document's ids and its place in the whole sequence.

Byte-level BPE never merges text with the white space after it, nor a letter or digit
with the mark after it.  Texts are cut there, and each piece is encoded once and remembered.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm import id_files, shared_files
from logtide.llm.tables import text_blocks, text_bytes
from logtide.session import checkpointed, shared_dir, ship_package

#: Id that ends each document.
END_ID = 2
#: Bytes of text that are encoded at once.
BLOCK_BYTES = 2_000_000
#: Characters in the pieces of text that a Python worker remembers before it starts afresh.
REMEMBERED_CHARACTERS = 4_000_000
#: New words that the tokenizer gets as one text; it is slower with each alone and with very many.
JOINED_WORDS = 30
_SPACED_WORD = re.compile(r"[ \n]\S+")
_OTHER, _SPACE, _WORD, _MARK = range(4)


def character_kinds() -> np.ndarray:
    """The kind of each character by code point; the last entry is for all beyond."""
    kinds = {"Z": _SPACE, "L": _WORD, "N": _WORD, "P": _MARK, "S": _MARK}
    table = np.array([kinds.get(unicodedata.category(chr(point))[0], _OTHER) for point in range(0x10001)], np.uint8)
    table[[ord(space) for space in "\t\n\v\f\r\x85"]] = _SPACE
    table[-1] = _OTHER
    return table


class PieceEncoder:
    """Texts to 32-bit ids, the same as encoding each text as a whole.

    Text that spells a special token of the tokenizer gets its id, as it does in the tokenizers
    library; it may end where a word does not, so such a text is encoded in one.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.plain = Tokenizer(self.tokenizer.model)  # without special tokens
        self.plain.pre_tokenizer = self.tokenizer.pre_tokenizer
        vocabulary = self.tokenizer.get_vocab()
        self.begins_spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        """Whether a token begins with a space or line break, which byte-level BPE spells so."""
        self.begins_spaced[[number for token, number in vocabulary.items() if token[:1] in ("Ġ", "Ċ")]] = True
        self.kinds = character_kinds()
        self.known: dict[str, bytes] = {}
        self.known_characters = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        whole = {k: np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
                 for k, text in enumerate(texts) if self.special.search(text)}
        pieces, ends = self._cut(["" if k in whole else text for k, text in enumerate(texts)])
        ids = self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()).take(pieces.indices)
        _, offsets, data = ids.buffers()
        ends = (np.frombuffer(offsets, np.int64)[ends] // 4).tolist() if len(ids) else [0] * len(ends)
        numbers = np.frombuffer(data or b"", "<u4")
        return [whole[k] if k in whole else numbers[start:end] for k, (start, end) in enumerate(zip(ends, ends[1:]))]

    def _cut(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pieces of all texts, and how many there are before each text and in all."""
        text = "".join(texts)
        kinds = self.kinds.take(np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip")
        before, here = kinds[:-1], kinds[1:]
        starts = np.zeros(len(text) + 1, bool)
        starts[1:-1] = (here == _SPACE) & (before != _SPACE) | (here == _MARK) & (before == _WORD)
        bounds = np.cumsum([0, *map(len, texts)])
        starts[bounds] = True
        data = text.encode()
        in_bytes = np.zeros(len(data) + 1, bool)
        in_bytes[:-1][np.frombuffer(data, np.int8) >= -64] = starts[:-1]  # other bytes continue a character
        in_bytes[-1] = True
        offsets = np.flatnonzero(in_bytes).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        return pieces.dictionary_encode(), np.searchsorted(np.flatnonzero(starts), bounds)

    def _ids(self, pieces: list[str]) -> pa.Array:
        """The ids of each of these distinct pieces as bytes."""
        if self.known_characters > REMEMBERED_CHARACTERS:
            self.known.clear()
            self.known_characters = 0
        found = list(map(self.known.get, pieces))
        new = [k for k, ids in enumerate(found) if ids is None]
        self._learn([pieces[k] for k in new])
        for k in new:
            found[k] = self.known[pieces[k]]
        return pa.array(found, pa.large_binary())

    def _learn(self, new: list[str]) -> None:
        """Encode new pieces, words after a space or line break many at once."""
        words, others = [], []
        for piece in new:
            (words if _SPACED_WORD.fullmatch(piece) else others).append(piece)
        joined = ["".join(words[k:k + JOINED_WORDS]) for k in range(0, len(words), JOINED_WORDS)]
        encoded = [np.array(found.ids, "<u4")
                   for found in self.plain.encode_batch_fast(joined + others, add_special_tokens=False)]
        self.known.update(zip(others, [ids.tobytes() for ids in encoded[len(joined):]], strict=True))
        if words:
            ids = np.concatenate(encoded[:len(joined)])
            data, starts = ids.tobytes(), (4 * np.flatnonzero(self.begins_spaced[ids])).tolist()
            self.known.update(zip(words, [data[start:end] for start, end in zip(starts, [*starts[1:], len(data)])],
                                  strict=True))
        self.known_characters += sum(map(len, new))


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder that all tasks of a Python worker share, with the pieces it remembers."""
    return PieceEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode every document and write its ids, then ``end_id``; returns the files in order.

    ``file, file_no, start``: ``start`` counts the ids of all files before it.
    A null text has no ids but the last.  Documents follow each other by doc_id,
    null first; rows that repeat one follow by text.  ``tokenizer_file`` has to
    be on every executor.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        first: list[int | None] = []

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in text_blocks(batches, BLOCK_BYTES):
                encoded = encoder.encode([text.as_py().decode("utf-8", "replace") for text in batch.column(1)])
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                    if not first:
                        first.append(doc_id)
                    yield doc_id, np.concatenate((ids, end))

        uri, out = shared_files.create(folder, ".ids")
        with out:
            written = id_files.write_ids(out, documents())
        if first:
            yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array(first, pa.int64()), pa.array([written])],
                                             ["file", "first_id", "ids"])

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # encoding is long for its bytes
    ranges = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
              .repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id", "text"))
    files = checkpointed(ranges.mapInArrow(run, "file string, first_id long, ids long"))
    in_order = Window.orderBy(F.col("first_id").asc_nulls_first())
    return files.select("file", F.row_number().over(in_order).alias("file_no"),
                        (F.sum("ids").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("ids"))
                        .alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers.
    """
    ship_package(files.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = []
                with shared_files.open_for_reading(uri) as source:
                    for doc_id, ids in id_files.read_documents(source):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = checkpointed(files.select("file", "start"))
    return (files.repartition(max(1, files.count()))  # a file in each task
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_digest(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents to a new folder under the shared one and describe what the files hold."""
    folder = shared_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer_file, folder))
