"""Words of a text and their hashes, shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text column; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null becomes empty."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    v = values ^ (values >> np.uint64(33))
    v = v * np.uint64(0xFF51AFD7ED558CCD)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xC4CEB9FE1A85EC53)
    return v ^ (v >> np.uint64(33))


BYTES_KEPT = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word of a text; case of A-Z does not count."""
    data = np.frombuffer(text.lower() + b" " * 8, np.uint8)
    space = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    # Words are read eight bytes at a time, all words at once.
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = mix(hashes + (eight[starts] & BYTES_KEPT[np.minimum(sizes, 8)]))
    longer, read = np.flatnonzero(sizes > 8), 8
    while len(longer):
        part = eight[starts[longer] + read] & BYTES_KEPT[np.minimum(sizes[longer] - read, 8)]
        hashes[longer] = mix(hashes[longer] + part)
        read += 8
        longer = longer[sizes[longer] > read]
    return starts, hashes


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, given the words' hashes."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for i in range(1, length):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[i : count + i]
    return mix(out)
