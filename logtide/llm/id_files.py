"""A binary file format for token ids: patched frame-of-reference blocks.

A file holds the ids of whole documents, one after the other, in blocks of
``BLOCK_IDS`` ids.  Of each block the minimum is subtracted, and what is left
is packed at the width that fits all but a few values; those few are zero in
the packed part and stand in an exception list with their places.  The index at
the end has the start of every block, so that a reader can go to any id, and
the name and number of ids of every document.

All numbers are little-endian::

    b"IDS1"
    blocks        minimum u32, width u8, exceptions u16, ids u16, packed bits,
                  places u16 each, values u32 each
    index         block starts u64 each, doc_ids i64 each,
                  ids per document u64 each (doubled, plus 1 without doc_id)
    trailer       blocks u64, documents u64, start of the index u64, b"IDS1"
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np

MAGIC = b"IDS1"
BLOCK_IDS = 4096
#: Share of a block's ids, in percent, that the packed width has to fit.
FITTING_PERCENT = 97
_HEAD, _TRAILER = struct.Struct("<IBHH"), struct.Struct("<QQQ4s")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of 1 to ``BLOCK_IDS`` ids."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype(np.uint32)
    width = int(np.percentile(rest, FITTING_PERCENT, method="higher")).bit_length()
    places = np.flatnonzero(rest >> width) if width < 32 else np.empty(0, np.int64)
    values = rest[places]
    rest[places] = 0
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join((_HEAD.pack(low, width, len(places), len(ids)), np.packbits(bits, bitorder="little").tobytes(),
                     places.astype("<u2").tobytes(), values.astype("<u4").tobytes()))


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of the block that ``data`` begins with."""
    low, width, n_places, n = _HEAD.unpack_from(data)
    at = _HEAD.size
    size = (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width, bitorder="little")
    padded = np.zeros((n, 32), np.uint8)
    padded[:, :width] = bits.reshape(n, width)
    ids = np.packbits(padded, axis=1, bitorder="little").reshape(-1).view("<u4").copy()
    at += size
    places = np.frombuffer(data, "<u2", n_places, at)
    ids[places] = np.frombuffer(data, "<u4", n_places, at + 2 * n_places)
    return ids + np.uint32(low)


def write_ids(out: BinaryIO, documents: Iterable[tuple[int | None, np.ndarray]]) -> int:
    """Write documents, each a doc_id and its token ids, to one file; returns the number of token ids."""
    starts, names, lengths, waiting, n_waiting = [], [], [], [], 0
    at = out.write(MAGIC)
    for name, ids in documents:
        names.append(name or 0)
        lengths.append(2 * len(ids) + (name is None))
        waiting.append(ids)
        n_waiting += len(ids)
        if n_waiting >= BLOCK_IDS:
            full = np.concatenate(waiting)
            end = len(full) - len(full) % BLOCK_IDS
            for k in range(0, end, BLOCK_IDS):
                starts.append(at)
                at += out.write(pack_block(full[k:k + BLOCK_IDS]))
            waiting, n_waiting = [full[end:]], len(full) - end
    if n_waiting:
        starts.append(at)
        at += out.write(pack_block(np.concatenate(waiting)))
    out.write(np.array(starts, "<u8").tobytes())
    out.write(np.array(names, "<i8").tobytes())
    out.write(np.array(lengths, "<u8").tobytes())
    out.write(_TRAILER.pack(len(starts), len(lengths), at, MAGIC))
    return sum(length >> 1 for length in lengths)


def read_documents(source: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """The doc_id and token ids of every document of a file in order."""
    source.seek(0, 2)
    size = source.tell()
    source.seek(size - _TRAILER.size)
    n_blocks, n_documents, index, magic = _TRAILER.unpack(source.read(_TRAILER.size))
    if magic != MAGIC:
        raise ValueError("not a file of packed token ids")
    source.seek(index)
    starts = np.frombuffer(source.read(8 * n_blocks), "<u8").tolist() + [index]
    names = np.frombuffer(source.read(8 * n_documents), "<i8").tolist()
    lengths = np.frombuffer(source.read(8 * n_documents), "<u8").tolist()
    block, left = 0, np.empty(0, np.uint32)
    for name, length in zip(names, lengths, strict=True):
        parts, missing = [], length >> 1
        while missing > len(left):
            parts.append(left)
            missing -= len(left)
            source.seek(starts[block])
            left = unpack_block(source.read(starts[block + 1] - starts[block]))
            block += 1
        parts.append(left[:missing])
        left = left[missing:]
        yield None if length & 1 else name, np.concatenate(parts)
