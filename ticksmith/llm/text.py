"""Words of a text column as arrays of 64-bit hashes, computed a whole Arrow batch at a time.

A word is a longest run of bytes other than the space and the control characters
tab to carriage return.  A-Z are folded to lower case.  The hash of a word does
not depend on where it stands, and texts of any length are read in pieces of a
few megabytes, so memory stays bounded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every bit of the result depends on every bit of the input."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _byte_codes()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base):
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_BASE), powers(_BASE_INVERSE)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a batch, one after another, and where each begins.

    Nulls count as empty texts.  The second array has one entry more than there are texts.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _cut(data: np.ndarray, begin: int, docs: np.ndarray) -> int:
    """Where the piece from ``begin`` ends: at a text's end or after a space, never inside a word."""
    end = begin + PIECE_BYTES
    if end >= len(data):
        return len(data)
    border = int(docs[np.searchsorted(docs, end, side="right") - 1])
    if border > begin:
        return border
    spaces = np.flatnonzero(_SPACE[data[begin:end]])
    if len(spaces):
        return begin + int(spaces[-1]) + 1
    following = int(docs[np.searchsorted(docs, end, side="left")])
    while end < following:
        spaces = np.flatnonzero(_SPACE[data[end:min(end + PIECE_BYTES, following)]])
        if len(spaces):
            return end + int(spaces[0]) + 1
        end += PIECE_BYTES
    return following


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch of texts, and the index of each text's first word."""
    data, docs = flat_bytes(column)
    hashes, starts, begin = [], [], 0
    while begin < len(data):
        end = _cut(data, begin, docs)
        piece = data[begin:end]
        word = np.empty(len(piece) + 1, bool)
        word[:-1] = ~_SPACE[piece]
        word[-1] = False
        borders = docs[np.searchsorted(docs, begin):np.searchsorted(docs, end)] - begin
        first = word[:-1].copy()
        first[1:] &= ~word[:-2]
        first[borders] = word[borders]
        last = word[:-1] & ~word[1:]
        inner = borders[borders > 0]
        last[inner - 1] = word[inner - 1]
        at, to = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _powers(1 << max(len(piece), PIECE_BYTES).bit_length())
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[piece] * power[:len(piece)], out=total[1:])
        hashes.append(mix((total[to] - total[at]) * inverse[at] + (to - at).astype(np.uint64)))
        starts.append(at + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(docs), np.int64)
    starts = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(starts, docs)


def windows(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and each text's first run."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    if not starts[-1]:
        return np.zeros(0, np.uint64), starts
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], counts)
    total = words[at]
    for k in range(1, width):
        total = total * _BASE + words[at + k]
    return mix(total + np.uint64(width)), starts


def folding(separators: str) -> bytes:
    """A table for ``bytes.translate``: A-Z become lower case, bytes of the class ``separators`` spaces."""
    apart = re.compile(f"[{separators}]".encode())
    return bytes(0x20 if apart.match(bytes([b])) else b for b in bytes(range(256)).lower())


def word_lists(text: bytes, table: bytes, size: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text after ``folding``, as lists from pieces of about ``size`` bytes, in order."""
    text, begin = text.translate(table), 0
    while begin < len(text):
        end = text.find(b" ", begin + size)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end
