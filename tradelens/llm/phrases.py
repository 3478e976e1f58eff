"""Fingerprints of the phrases that a Lempel-Ziv parse finds in a text.

The parse cuts a text into phrases, each the shortest run of words not met as a
phrase before, as a compressor builds its dictionary. Texts that would compress
well together share many phrases. A fingerprint keeps the least hash in each of
128 ranges of phrase hashes; the share of equal ranges estimates how alike two
phrase sets are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.llm.text import mix, utf8_texts, word_hashes

RANGES = 128
# Longer runs without white space, as in scripts without spaces, are read by character.
LONGEST_WORD = 24


def phrases(text: bytes) -> set[bytes]:
    """The phrases of a text, each word preceded by a space."""
    words = text.split()
    if words and max(map(len, words)) > LONGEST_WORD:
        words = [part for w in words for part in ([w] if len(w) <= LONGEST_WORD else [c.encode("utf-8", "surrogatepass") for c in w.decode("utf-8", "replace")])]
    found: set[bytes] = set()
    phrase = b""
    for word in words:
        phrase += b" " + word
        if phrase not in found:
            found.add(phrase)
            phrase = b""
    return found


def signature(text: bytes) -> bytes:
    """Two bytes for each range of hashes: 0 if it is empty, else from its least hash."""
    hashes = np.sort(mix(word_hashes(list(phrases(text)))))
    ranges, first = np.unique(hashes >> np.uint64(57), return_index=True)
    out = np.zeros(RANGES, "<u2")
    out[ranges.astype(np.int64)] = hashes[first] % np.uint64(65535) + np.uint64(1)
    return out.tobytes()


def phrase_fingerprint(text: Column) -> Column:
    """Fingerprint of a text as hex digits; null counts as empty. Equal texts
    have equal fingerprints."""

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([signature(t).hex() for t in utf8_texts(texts)], pa.string())

    return fingerprint(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1. Texts without words are
    alike among themselves and unlike any other."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(bytes.fromhex("".join(v.to_pylist())), "<u2").reshape(-1, RANGES) for v in (left, right))
        used = ((x > 0) | (y > 0)).sum(axis=1)
        equal = ((x == y) & (x > 0)).sum(axis=1)
        return pa.array(np.where(used > 0, equal / np.maximum(used, 1), 1.0))

    return compare(a, b)
