"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.session import checkpoint_root


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link per node to its component's representative, for the links
    ``a[i]``-``b[i]`` that one task holds; connects the same nodes."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    inner = root != np.arange(len(nodes))
    return nodes[inner], nodes[root[inner]]


def _place(node: str, round_number: int) -> Column:
    """A node with its place in the round's order."""
    return F.struct(F.xxhash64(F.lit(round_number), F.col(node)).alias("place"), F.col(node).alias("node"))


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node`` and its component's ``root`` for every node of ``links`` (a, b).

    Each round, a node moves to the one of its neighbours and itself that comes
    first in an order drawn anew for the round; links are then redrawn between
    the places moved to. That shrinks every component, chains included, by a
    constant share per round. Only minima are gathered per node, so one with a
    large share of all links is as cheap as any other.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a != b").distinct().checkpoint()
    labels = None
    for round_number in range(max_rounds):
        if links.isEmpty():
            break
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = (
            both.groupBy("a")
            .agg(F.min(_place("b", round_number)).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", _place("a", round_number))["node"].alias("to"))
            .checkpoint()
        )
        if labels is None:
            labels = moves.select("node", F.col("to").alias("root"))
        else:
            step = moves.select(F.col("node").alias("root"), "to")
            labels = labels.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        left = moves.select(F.col("node").alias("a"), F.col("to").alias("x"))
        right = moves.select(F.col("node").alias("b"), F.col("to").alias("y"))
        moved = links.join(left, "a").join(right, "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        links = moved.where("a != b").distinct().checkpoint()
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels
