"""SimHash near-duplicates: fingerprints of word shingles, linked when they
differ in few bits, by a self-join of binary tries.

Two fingerprints that differ in at most ``d`` bits agree on at least one of
``d + 1`` blocks of bits. For each block, a trie is built that branches on that
block's bits first. There the join need only pair a node with itself, so each
value of the block is a subtrie that a task joins alone. Below, the traversal
takes two nodes at a time, adds up the levels at which they branch apart, and
drops the pair when that exceeds ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components, spanning_links
from tradelens.llm.text import utf8_texts
from tradelens.session import checkpoint_root, job_folder

BITS = 64
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20
# A block value with more fingerprints than this is joined in several tasks.
MAX_SUBTRIE = 4096


def text_fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """SimHash of the shingles of ``shingle`` words, A-Z in lower case.

    Bit i is 1 if it is set in over half of the shingles' hashes, repeats
    included. A shorter text is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = min(shingle, len(words))
    spans = list(zip(starts[: len(words) - length + 1].tolist(), ends[length - 1 :].tolist(), strict=True))
    set_bits = np.zeros(BITS, np.int64)
    for i in range(0, len(spans), SHINGLES_AT_ONCE):
        part = spans[i : i + SHINGLES_AT_ONCE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in part), "<u8", len(part))
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * set_bits > len(spans)).tolist())


def fingerprints(
    documents: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a signed long) of every document.

    A null text counts as empty; empty texts have fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_fingerprint(t, shingle) for t in utf8_texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    narrow = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return narrow.mapInArrow(run, "id long, fingerprint long")


def _split(bits: list[int], parts: int) -> list[int]:
    """Masks of ``parts`` blocks of neighbouring bits that cover ``bits``."""
    return [sum(1 << int(b) for b in block) for block in np.array_split(bits, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _branch_order(values: np.ndarray, mask: int) -> np.ndarray:
    """The values with the bits of ``mask`` moved to the top."""
    top = [b for b in range(BITS) if mask >> b & 1]
    order = [b for b in range(BITS) if not mask >> b & 1] + top
    out = np.zeros_like(values)
    for to, b in enumerate(order):
        out |= (values >> np.uint64(b) & np.uint64(1)) << np.uint64(to)
    return out


def trie_links(keys: np.ndarray, shared: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of the sorted, distinct ``keys`` that agree in the
    top ``shared`` bits and differ in at most ``distance`` of the others.

    A trie node is a range of the sorted keys. Pairs of nodes wait on a stack
    with their level and the bits that differ so far, and large sets of pairs
    are taken in parts, so memory stays bounded however dense the trie is.
    """
    top = keys >> np.uint64(BITS - shared) if shared else np.zeros_like(keys)
    edges = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1], [True]]))
    low, high = edges[:-1], edges[1:]
    several = high - low > 1
    low, high = low[several], high[several]
    stack = [(BITS - shared - 1, low, high, low, high, np.zeros(len(low), np.int8))]
    while stack:
        level, a, b, c, d, differ = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [(level, *(x[:half] for x in (a, b, c, d, differ))), (level, *(x[half:] for x in (a, b, c, d, differ)))]
            continue
        leaves = (b - a == 1) & (d - c == 1)
        if leaves.any():
            x, y, so_far = a[leaves], c[leaves], differ[leaves]
            rest = np.uint64((1 << (level + 1)) - 1)
            near = (x != y) & (np.bitwise_count((keys[x] ^ keys[y]) & rest) + so_far <= distance)
            yield x[near], y[near]
            a, b, c, d, differ = (v[~leaves] for v in (a, b, c, d, differ))
        if not len(a):
            continue
        # The first key of each node's right child.
        bit, above = np.uint64(1 << level), ~np.uint64((1 << (level + 1)) - 1)
        m = np.searchsorted(keys, keys[a] & above | bit)
        n = np.searchsorted(keys, keys[c] & above | bit)
        m, n = np.minimum(np.maximum(m, a), b), np.minimum(np.maximum(n, c), d)
        same = a == c
        children = [(a, m, c, n, differ), (m, b, n, d, differ), (a, m, n, d, differ + 1)]
        pairs = [tuple(np.concatenate(x) for x in zip(*children, strict=True))]
        pairs.append(tuple(x[~same] for x in (m, b, c, n, differ + 1)))
        a, b, c, d, differ = (np.concatenate(x) for x in zip(*pairs, strict=True))
        kept = (a < b) & (c < d) & (differ <= distance) & ~((a == c) & (b - a == 1))
        stack.append((level - 1, *(x[kept] for x in (a, b, c, d, differ))))


def fingerprint_links(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints of column
    ``fingerprint`` that differ in at most ``distance`` bits.

    Each task returns links that span what it found connected, not every pair.
    A subtrie with more than ``MAX_SUBTRIE`` fingerprints is split in the same
    way by the bits below it, until all are small or all bits are used.
    """
    spark = distinct.sparkSession
    everything = (1 << BITS) - 1
    blocks = {0: _split(list(range(BITS)), distance + 1)}
    rows = distinct.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    small = None
    while True:
        masks = spark.createDataFrame(
            [(_signed(old), _signed(old | new)) for old, parts in blocks.items() for new in parts], "mask long, next long"
        )
        rows = rows.join(F.broadcast(masks), "mask").select(
            "fingerprint", F.col("next").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("next")).alias("value")
        )
        counts = rows.groupBy("mask", "value").count()
        ready = [old | new for old, parts in blocks.items() for new in parts]
        blocks = {m: _split([b for b in range(BITS) if not m >> b & 1], distance + 1) for m in ready if m != everything}
        large = counts.where(F.col("count") > MAX_SUBTRIE).select("mask", "value").checkpoint()
        if not blocks or large.isEmpty():
            small = rows if small is None else small.union(rows)
            break
        part = rows.join(large, ["mask", "value"], "left_anti")
        small = part if small is None else small.union(part)
        rows = rows.join(large, ["mask", "value"], "left_semi").select("fingerprint", "mask").checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("fingerprint", pa.int64()), ("mask", pa.int64())]))
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        masks = table.column("mask").to_numpy().view(np.uint64)
        for mask in np.unique(masks).tolist():
            own = np.unique(values[masks == np.uint64(mask)])
            keys = _branch_order(own, mask)
            order = np.argsort(keys)
            own, keys = own[order], keys[order]
            for x, y in trie_links(keys, mask.bit_count(), distance):
                a, b = spanning_links(own[x], own[y])
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    together = small.repartition("mask", "value").select("fingerprint", "mask")
    return together.mapInArrow(run, "a long, b long")


def simhash_components(
    documents: DataFrame,
    shingle: int = 3,
    distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id that links reach, itself included.
    Only distinct fingerprints are joined, so copies cost nothing. Empty and
    null texts share fingerprint 0 and are linked like others. A row with a null
    id takes part; its component is null only if no member has an id.
    """
    checkpoint_root(documents.sparkSession)
    found = fingerprints(documents, shingle, id_column, text_column).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.join(first, "root").select("fingerprint", "component_id")
    return found.join(components, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_copies(
    documents: DataFrame,
    shingle: int = 3,
    distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The documents with exactly one row of each component kept.

    That is the row with the smallest id, null last; of rows that share it, one stays.
    """
    # Written with their numbers, rows can be told apart whatever their ids.
    path = job_folder(documents.sparkSession, "near-copies", fresh=True)
    numbered = documents.withColumn("__row", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    rows = documents.sparkSession.read.schema(numbered.schema).parquet(path)
    components = simhash_components(rows, shingle, distance, "__row", text_column).select(F.col("id").alias("__row"), "component_id")
    own_id = F.col(id_column).cast("long")
    members = rows.select("__row", own_id.isNull().alias("unnamed"), own_id.alias("own_id")).join(components, "__row")
    kept = members.groupBy("component_id").agg(F.min(F.struct("unnamed", "own_id", "__row")).alias("kept"), F.count("*").alias("size"))
    several = kept.where("size > 1").select("component_id", F.col("kept.__row").alias("kept"))
    copies = components.join(several, "component_id").where("__row != kept").select("__row")
    # Written first, the size of the copies is known: the documents are shuffled only
    # where Spark finds it too large to broadcast.
    path = job_folder(documents.sparkSession, "near-copies", fresh=True)
    copies.write.parquet(path)
    copies = documents.sparkSession.read.schema("__row long").parquet(path)
    return rows.join(copies, "__row", "left_anti").select(documents.columns)
