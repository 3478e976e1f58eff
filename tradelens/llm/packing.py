"""Pack tokenised documents into training sequences of a fixed length.

Documents are dealt into random groups. Within a group, full-length pieces make
sequences of their own and the rests are packed first-fit decreasing: longest
first, each into the first sequence with room. A tournament tree over the room
left in every sequence finds that one in logarithmic time.
"""

from __future__ import annotations

import base64
import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

# How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP_SIZE = 1024
ROWS_AT_ONCE = 256  # token lists take several times the memory of their text
PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("token_ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


@functools.lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of base64 tokens and their ids.

    Tokens that a text holds as such, like an end mark, are the ``added_tokens``
    of the JSON file of the same name, if there is one.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    described, added = os.path.splitext(path)[0] + ".json", {}
    if os.path.exists(described):
        with open(described, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


@functools.lru_cache(maxsize=2)
def _slower_encoder(path: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def encode(text: str, path: str) -> list[int]:
    """The token ids of a text. The faster encoder gives up on some texts, such as
    one with a million blanks in a row; the JSON file then gives the same ids."""
    try:
        return load_encoding(path).encode(text, allowed_special="all")
    except ValueError:
        return _slower_encoder(path).encode(text, add_special_tokens=False).ids


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every length, none above ``capacity``.

    The tree's leaves hold the room left in each bin and every inner node the
    larger of its two children; descending to the left wherever there is room
    enough leads to the first bin that fits.
    """
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            larger = max(room[2 * node], room[2 * node + 1])
            if room[node] == larger:
                break
            room[node] = larger
    return bins, offsets


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    group_size: int = GROUP_SIZE,
    seed: int = 11,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of documents and their places in sequences of ``capacity`` tokens.

    A document's tokens are those of its text, then ``end_id``; a null text is
    empty. Each row is a piece: the document, the ``start`` of the piece in it,
    its ``length``, its ``token_ids`` (unsigned 32-bit little-endian), the
    document's ``doc_tokens``, the ``sequence_id`` and the piece's ``offset``
    there. The pieces of a sequence leave no gap; what lacks at its end is
    padding. ``tokenizer_path`` names a file of base64 tokens and ids that all
    workers can read. Rows with equal or null ids are packed one by one.
    """
    groups = max(1, -(-documents.count() // group_size))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_path)
        # Ids travel in two bytes where the vocabulary allows it.
        width = np.uint16 if max(encoding.max_token_value, end_id) < 1 << 16 else np.uint32
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, len(b), ROWS_AT_ONCE)):
            ids = [np.array([*encode(t or "", tokenizer_path), end_id], width).tobytes() for t in batch.column(2).to_pylist()]
            widths = pa.array([np.dtype(width).itemsize] * len(ids), pa.int32())
            columns = [batch.column(0), batch.column(1), widths, pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["group_id", "id", "width", "ids"])

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("id", "ascending"), ("ids", "ascending")]))
        widths = table.column("width").to_pylist()
        texts = [np.frombuffer(ids, f"<u{w}") for ids, w in zip(table.column("ids").to_pylist(), widths, strict=True)]
        counts = np.array([len(t) for t in texts], np.int64)
        rests = np.flatnonzero(counts % capacity)
        bins, offsets = first_fit_decreasing(counts[rests] % capacity, capacity)
        place = dict(zip(rests.tolist(), zip(bins.tolist(), offsets.tolist(), strict=True), strict=True))
        full = int(bins.max()) + 1 if len(bins) else 0
        first_id = key[0].as_py() << 32
        rows = []
        for i, (doc, ids) in enumerate(zip(table.column("id").to_pylist(), texts, strict=True)):
            for start in range(0, len(ids), capacity):
                piece = ids[start : start + capacity]
                if len(piece) == capacity:
                    sequence, offset = full, 0
                    full += 1
                else:
                    sequence, offset = place[i]
                rows.append((doc, start, len(piece), piece.astype("<u4").tobytes(), len(ids), first_id + sequence, offset))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECES.types, strict=True)], schema=PIECES)

    group_id = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(groups))
    dealt = documents.select(group_id.alias("group_id"), F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    tokens = dealt.mapInArrow(tokenise, "group_id long, id long, width int, ids binary")
    return tokens.groupBy("group_id").applyInArrow(pack, from_arrow_schema(PIECES))
