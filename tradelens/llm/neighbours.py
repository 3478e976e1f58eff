"""Approximate nearest neighbours by cosine, on a graph built with NN-descent.

Equal vectors form one node. A first graph links nodes that lie close in random
projections. Each round then introduces every node's neighbours, in both
directions, to one another and keeps the best for each: a neighbour of a
neighbour is likely a neighbour. All comparisons use the original vectors in double
precision, so that near copies keep their order. Queries walk the graph greedily: from the best nodes found
so far to their neighbours, until no better ones turn up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import checkpoint_root

NEIGHBOURS = 32
PROJECTIONS = 6
WINDOW = 512
ROUNDS = 4
BEAM = 128
INTRODUCED = 16
LINKS = "a long, b long, near double"


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can take part: an id, finite
    components, not all zero, and the most frequent length of all vectors."""
    vector = F.col("vector")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (length["length"] if length else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors, as lists or bytes, as rows of a matrix."""
    if pa.types.is_binary(column.type):
        flat = np.frombuffer(b"".join(column.to_pylist()), np.float32).astype(np.float64)
    else:
        flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _unit(codes: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(codes), np.float32).reshape(len(codes), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _link_batch(a: np.ndarray, b: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(near, pa.float64())], ["a", "b", "near"])


def _best_within(
    ids: np.ndarray, unit: np.ndarray, count: int, last: np.ndarray | None = None, fresh: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of a few vectors its ``count`` nearest among the others; with
    ``last`` and ``fresh``, only those nearer than the last that it has, in
    pairs of which one is new here."""
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    if last is not None:
        near[(near <= last[:, None]) | ~(fresh[:, None] | fresh)] = -2
    count = min(count, len(ids) - 1)
    best = np.argpartition(-near, count - 1, axis=1)[:, :count].ravel()
    rows = np.repeat(np.arange(len(ids)), count)
    near = near[rows, best]
    found = near > -2
    return ids[rows[found]], ids[best[found]], near[found]


def _best_links(links: DataFrame, count: int, end: str = "a") -> DataFrame:
    """The ``count`` nearest links of every node."""
    other = "b" if end == "a" else "a"
    order = Window.partitionBy(end).orderBy(F.desc("near"), other)
    return links.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).drop("rank")


def _merged(links: DataFrame) -> DataFrame:
    """Each link once, fresh only if it was not there before."""
    return links.groupBy("a", "b").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh"))


def _first_links(nodes: DataFrame, seed: int) -> DataFrame:
    """Links between nodes that are close in a random projection.

    Nodes are sorted along a projection within cells of the signs of others;
    each stretch of ``WINDOW`` nodes is compared in full.
    """
    size = max(nodes.count(), 1)
    signs = int(np.clip(np.log2(size / WINDOW), 0, 30))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(batch.column(1).to_pylist())
            if not len(unit):
                continue
            for turn in range(PROJECTIONS):
                planes = np.random.default_rng(seed + turn).standard_normal((unit.shape[1], signs + 1))
                values = unit @ planes
                cell = (values[:, :signs] > 0) @ (1 << np.arange(signs)) + (turn << signs)
                columns = [pa.array(cell, pa.int64()), pa.array(values[:, -1], pa.float64()), batch.column(0), batch.column(1)]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "along", "id", "code"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for start in range(0, len(ids), WINDOW):
                part = slice(start, start + WINDOW)
                if len(ids[part]) > 1:
                    yield _link_batch(*_best_within(ids[part], _unit(codes[part]), NEIGHBOURS))

    cells = nodes.mapInArrow(project, "cell long, along double, id long, code binary")
    return cells.repartition("cell").sortWithinPartitions("cell", "along", "id").select("id", "code").mapInArrow(compare, LINKS)


def _introduce(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """New links between the neighbours, in both directions, of every node."""
    back = _best_links(links, NEIGHBOURS, "b").select(F.col("b").alias("host"), F.col("a").alias("id"), "fresh")
    guests = links.select(F.col("a").alias("host"), F.col("b").alias("id"), "fresh").union(back)
    guests = guests.groupBy("host", "id").agg(F.max("fresh").alias("fresh"))
    # A node with all its links gains only from nearer ones than its last.
    last = links.groupBy(F.col("a").alias("id")).agg(F.min("near").alias("last"), F.count("*").alias("held"))
    last = last.where(F.col("held") >= NEIGHBOURS).select("id", "last")
    known = nodes.join(last, "id", "left").withColumn("last", F.coalesce("last", F.lit(-2.0)))
    met = guests.join(known, "id").repartition("host").sortWithinPartitions("host", "id")
    met = met.select("host", "id", "code", "last", "fresh")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts, ids, last, fresh, codes = *(np.empty(0, t) for t in (np.int64, np.int64, np.float64, bool)), []
        for batch in batches:
            columns = ((hosts, 0), (ids, 1), (last, 3), (fresh, 4))
            hosts, ids, last, fresh = (np.append(x, batch.column(i).to_numpy(zero_copy_only=False)) for x, i in columns)
            codes += batch.column(2).to_pylist()
            starts = np.flatnonzero(np.concatenate([[True], hosts[1:] != hosts[:-1]])).tolist() if len(hosts) else []
            # The last host may go on in the next batch; its part here still counts.
            unit = _unit(codes)
            found = [
                _best_within(ids[a:b], unit[a:b], INTRODUCED, last[a:b], fresh[a:b])
                for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)
                if b - a > 1
            ]
            if found:
                yield _link_batch(*(np.concatenate(x) for x in zip(*found, strict=True)))
            rest = starts[-1] if starts else 0
            hosts, ids, last, fresh, codes = hosts[rest:], ids[rest:], last[rest:], fresh[rest:], codes[rest:]

    return met.mapInArrow(compare, LINKS)


def neighbour_graph(nodes: DataFrame, rounds: int = ROUNDS, seed: int = 3) -> DataFrame:
    """Links (``a``, ``b``, ``near``) from every node to its nearest found.

    ``nodes`` has ``id`` and ``code``. Links read the other way are followed,
    too, by the search."""
    links = _best_links(_merged(_first_links(nodes, seed).withColumn("fresh", F.lit(True))), NEIGHBOURS).checkpoint()
    for _ in range(rounds):
        new = _introduce(links, nodes).withColumn("fresh", F.lit(True))
        known = links.withColumn("fresh", F.lit(False))
        links = _best_links(_merged(known.union(new)), NEIGHBOURS).checkpoint()
    return links


def _cosine(pairs: DataFrame, schema: str) -> DataFrame:
    """Replaces the last two columns, vectors, by their cosine in double precision."""
    kept = len(pairs.columns) - 2

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (_matrix(batch.column(i)) for i in (kept, kept + 1))
            near = np.einsum("ij,ij->i", x, y) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)) if len(x) else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], pa.array(near, pa.float64())], [*batch.schema.names[:kept], "score"])

    return pairs.mapInArrow(measure, schema)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    count: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    max_steps: int = 20,
) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``count`` nearest rows
    found for each row where ``is_query`` holds (a condition on its ``id``).

    The score is the cosine of the original vectors in double precision; ties go
    to the smaller id, and a query is not its own neighbour. Rows without a
    usable vector take no part. With fewer other rows, all are returned.
    """
    checkpoint_root(vectors.sparkSession)
    rows = usable_vectors(vectors, id_column, vector_column)
    # Of equal vectors only the first few can be in a result.
    same = Window.partitionBy("vector").orderBy("id")
    copies = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= count + 1)
    copies = copies.withColumn("node", F.min("id").over(Window.partitionBy("vector"))).select("id", "node", "copy", "vector").checkpoint()
    places = copies.where("copy = 1").select(F.col("node").alias("id"), "vector")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [v.tobytes() for v in _matrix(batch.column(1)).astype(np.float32)] if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], ["id", "code"])

    nodes = places.mapInArrow(encode, "id long, code binary").checkpoint()
    links = neighbour_graph(nodes)
    ways = links.select("a", "b").union(_best_links(links, NEIGHBOURS, "b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    ways = ways.distinct().checkpoint()

    nodes_of = rows.where(is_query).join(places.withColumnRenamed("id", "node"), "vector").select("id", "node", "vector")
    queries = nodes_of.select(F.col("id").alias("query"), "node", F.col("vector").alias("from")).checkpoint()
    codes = queries.join(nodes, F.col("node") == nodes["id"]).select("query", F.col("code").alias("from"))
    start = queries.select("query", "node", F.lit(1.0).alias("score"), F.lit(False).alias("left"))
    found, best = start, Window.partitionBy("query").orderBy(F.desc("score"), "node")
    for _ in range(max_steps):
        open_ = found.where(~F.col("left"))
        if open_.isEmpty():
            break
        seen = found.select("query", "node")
        next_ = open_.join(ways, F.col("node") == F.col("a")).select("query", F.col("b").alias("node")).distinct().join(seen, ["query", "node"], "left_anti")
        pairs = next_.join(codes, "query").join(nodes.withColumnRenamed("id", "node"), "node")
        scored = _cosine(pairs.select("query", "node", "from", "code"), "query long, node long, score double")
        merged = found.withColumn("left", F.lit(True)).union(scored.withColumn("left", F.lit(False)))
        found = merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= BEAM).drop("rank").checkpoint()

    candidates = found.join(copies, "node").where("query != id").join(queries.select("query", "from"), "query")
    scored = _cosine(candidates.select("query", "id", "from", "vector"), "query long, id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select(F.col("query").alias("query_id"), "rank", "id", "score")
