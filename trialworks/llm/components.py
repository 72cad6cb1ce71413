"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialworks.llm.storage import staged


def connected_components(edges: DataFrame, seed: int = 7) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``, long); self-links are allowed.

    Each round hooks every node to the least node up to two edges away, in an order of the ids that a random mask
    reshuffles, and contracts the graph to the hooks. A star, whatever its size, shrinks to one node at once; the number
    of nodes falls by a constant factor a round, whatever the graph's diameter. ``component`` is the id of one member."""
    masks = random.Random(seed)
    edges = staged(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                   "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        mask = F.lit(masks.getrandbits(62))
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = F.least(F.col("a").bitwiseXOR(mask), F.min(F.col("b").bitwiseXOR(mask)))
        around = both.groupBy("a").agg(least.alias("least")).withColumnRenamed("a", "b")
        hooks = staged(both.join(around, "b").groupBy("a").agg(F.min("least").bitwiseXOR(mask).alias("hook"))
                       .withColumnRenamed("a", "node"), "hooks")
        if labels is None:
            labels = hooks.withColumnRenamed("hook", "component")
        else:
            labels = staged(labels.join(hooks.withColumnRenamed("node", "component"), "component", "left")
                            .select("node", F.coalesce("hook", "component").alias("component")), "labels")
        for end in ("a", "b"):
            edges = edges.join(hooks.select(F.col("node").alias(end), F.col("hook").alias(f"to_{end}")), end)
        edges = staged(edges.where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                       .distinct(), "edges")
    return labels


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 joined by the pairs (a, b): the least node of each node's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
