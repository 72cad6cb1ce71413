"""Set-similarity join of texts by word shingles: pairs whose Jaccard similarity reaches a threshold.

The join follows the chosen-path method. A set's MinHash signature turns Jaccard similarity into the share
of equal coordinates. Every run starts from one root, and each node of the recursion samples a few
coordinates and sends a set to the child that its values there name, so similar sets keep meeting and
others part. Small nodes are compared by brute force. In a large node every set is first compared with one
leader: sets close to it are linked to it and leave, the rest is split further. What could be similar to a set that
left is compared with those sets before it goes on. Independent runs repeat until the chance to miss a pair at the
threshold is below what the target recall allows.

Signatures only propose groups. Inside each group every pair of sets is compared exactly, in cells of
bounded size, so links are exact and counted once.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from trialworks.llm.components import connected_components, local_roots
from trialworks.llm.pair_cells import deal_cells, map_cells
from trialworks.llm.shingles import COORDINATES, child_nodes, shingle_rows
from trialworks.llm.storage import id_then_row, row_of, staged
from trialworks.llm.text_units import binary_parts, code_units

#: Sets in a node that brute force compares; rows and shingles of one side of an exact comparison.
SMALL_NODE, BLOCK_ROWS, BLOCK_SHINGLES = 128, 2048, 4_000_000
#: Rows of four numbers that are small enough to send to every executor, about 30 MB.
BROADCAST_ROWS = 500_000
_COLUMNS = 4096


def runs_needed(recall: float, levels: int = 3) -> int:
    """Independent runs after which a pair at the threshold has met with probability ``recall``.

    A node sends such a pair to one common child on average; ``levels`` is the depth the estimate assumes."""
    meet = 1.0
    for _ in range(levels):
        meet = 1 - math.exp(-meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _share(threshold: float) -> float:
    """Share of coordinates that a node samples: two sets at the threshold then meet in one child on average."""
    return 1 / (threshold * COORDINATES)


def _children(threshold: float):
    """Nodes below ``path`` that a set with the signature goes to."""
    @F.arrow_udf("array<long>")
    def children(path: pa.Array, signature: pa.Array) -> pa.Array:
        values = binary_parts(signature, np.uint16)[0].reshape(-1, COORDINATES)
        nodes, row = child_nodes(path.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), values, _share(threshold))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(path) + 1)).astype(np.int32)), pa.array(nodes))
    return children


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal coordinates of two signatures."""
    left, right = (binary_parts(x, np.uint16)[0].reshape(-1, COORDINATES) for x in (a, b))
    return pa.array((left == right).mean(1))


def _compare_small(least: float):
    """Links of each set to the first of its local group, where signatures agree in a share ``least`` of coordinates."""
    def work(table: pa.Table, starts: np.ndarray) -> pa.Table:
        cell, row = table["cell"].to_numpy(), table["row"].to_numpy()
        signature = binary_parts(table["signature"].chunk(0), np.uint16)[0].reshape(-1, COORDINATES)
        pairs, gap = [np.empty((2, 0), np.int64)], 1
        while len(i := np.flatnonzero(cell[gap:] == cell[:-gap])):
            i = i[(signature[i] == signature[i + gap]).mean(1) >= least]
            pairs.append(np.stack([i, i + gap]))
            gap += 1
        a, b = np.concatenate(pairs, 1)
        root = local_roots(len(row), a, b)
        linked = np.flatnonzero(root != np.arange(len(row)))
        return pa.table({"a": row[linked], "b": row[root[linked]]})
    return work


def _near_leavers(least: float):
    """Links of the sets of side 1 to their leader where a set of side 0 agrees in a share ``least`` of coordinates."""
    def work(table: pa.Table, starts: np.ndarray) -> pa.Table:
        side, row, leader = (table[c].to_numpy() for c in ("side", "row", "leader"))
        signature = binary_parts(table["signature"].chunk(0), np.uint16)[0].reshape(-1, COORDINATES)
        near = np.zeros(len(row), bool)
        for s, e in zip(starts[:-1], starts[1:]):
            cut = s + int(np.searchsorted(side[s:e], 1))
            for i in range(s, cut):
                near[cut:e] |= (signature[cut:e] == signature[i]).mean(1) >= least
        return pa.table({"a": row[near], "b": leader[near]})
    return work


def _compare_with_leavers(compared: DataFrame, leaves: Column, doubtful: Column, least: float) -> DataFrame:
    """Links to the leader of ``doubtful`` sets that are likely similar to one that ``leaves``, in cells of bounded size."""
    def count(which: Column) -> Column:
        return F.ceil(F.count_if(which) / BLOCK_ROWS)

    sizes = compared.groupBy("node").agg(count(leaves).alias("left"), count(doubtful).alias("right")).where("left > 0 AND right > 0")
    met = compared.where(leaves | doubtful).withColumn("side", F.when(leaves, 0).otherwise(1)).join(sizes, "node")
    facing = F.when(F.col("side") == 0, F.col("right")).otherwise(F.col("left"))
    own = F.pmod(F.xxhash64("row"), F.when(F.col("side") == 0, F.col("left")).otherwise(F.col("right")))
    dealt = met.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), facing - 1)))
    cell = F.when(F.col("side") == 0, F.xxhash64("node", "own", "other")).otherwise(F.xxhash64("node", "other", "own"))
    return map_cells(dealt.select("row", "leader", cell.alias("cell"), "side", "signature"), _near_leavers(least), "a long, b long")


def _propose_groups(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """(a, b) links between sets that are likely similar; every pair at the threshold is joined by a path of them."""
    children = _children(threshold)
    # Standard deviation of a signature's estimate at the threshold; sets within it thrice are looked at.
    deviation = math.sqrt(threshold * (1 - threshold) / COORDINATES)
    likely = threshold - 3 * deviation
    # Two sets at the threshold differ by 1 - threshold at most, so what is near a set near the leader is not far from the leader.
    near, far = 1 - 1.5 * (1 - threshold), 1 - 3.5 * (1 - threshold)
    like, follows = F.col("like"), F.col("row") != F.col("leader")
    nodes = sets.select("row", F.explode("nodes").alias("node"))
    small, split = [], []
    while True:
        nodes = staged(nodes, "nodes")
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size"), F.min("row").alias("leader")).where("size > 1")
        met = staged(nodes.join(sizes, "node"), "shared-nodes")
        small.append(met.where(F.col("size") <= SMALL_NODE).select("row", "node"))
        large = met.where(F.col("size") > SMALL_NODE)
        if large.isEmpty():
            break
        leaders = large.select("leader").distinct().join(sets.select(F.col("row").alias("leader"), F.col("signature").alias("lead")), "leader")
        compared = staged(large.join(leaders, "leader").join(sets.select("row", "signature"), "row")
                          .withColumn("like", _likeness("signature", "lead")).drop("lead"), "compared")
        split.append(compared)
        nodes = compared.where((like < near) & follows) \
            .select("row", F.explode(children("node", "signature")).alias("node"))
    dealt = reduce(DataFrame.unionAll, small).withColumnRenamed("node", "cell").join(sets.select("row", "signature"), "row") \
        .select("row", "cell", F.lit(0).alias("side"), "signature")
    found = map_cells(dealt, _compare_small(likely), "a long, b long")
    if not split:
        return found
    # Nodes of all levels have names of their own, so one pass looks at them together.
    compared = reduce(DataFrame.unionAll, split)
    return found.unionAll(compared.where((like >= likely) & follows).select(F.col("row").alias("a"), F.col("leader").alias("b"))) \
        .unionAll(_compare_with_leavers(compared, (like >= near) & follows, (like >= far) & (like < likely), likely))


def _shared_counts(tokens: np.ndarray, owner: np.ndarray, n: int, cut: int) -> np.ndarray:
    """Shingles that each of the sets before ``cut`` has in common with each from ``cut`` on (all with all if cut is n)."""
    _, code, seen = np.unique(tokens, return_inverse=True, return_counts=True)
    common = np.cumsum(seen > 1) - 1
    keep = seen[code] > 1
    code, owner = common[code[keep]], owner[keep]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    shared = np.zeros((cut, n - cut or n), np.float32)
    width = min(_COLUMNS, int(common[-1]) + 1) if len(common) else 0
    for first in range(0, int(common[-1]) + 1 if len(common) else 0, _COLUMNS):
        a, b = np.searchsorted(code, [first, first + _COLUMNS])
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], code[a:b] - first] = 1
        shared += has[:cut] @ (has[cut:] if cut < n else has).T
    return shared


def _compare_exactly(threshold: float):
    """For each set of a cell: how many texts of the cell it links to, and one set that it is joined with."""
    def work(table: pa.Table, starts: np.ndarray) -> pa.Table:
        row, side, copies = (table[c].to_numpy() for c in ("row", "side", "copies"))
        tokens, begins = binary_parts(table["shingles"].chunk(0), np.uint32)
        count, to = np.zeros(len(row), np.int64), row.copy()
        for s, e in zip(starts[:-1], starts[1:]):
            n = e - s
            if n < 2:
                continue
            sizes = np.diff(begins[s:e + 1])
            cut = int(np.searchsorted(side[s:e], 1))
            if cut == 0:
                continue
            shared = _shared_counts(tokens[begins[s]:begins[e]], np.repeat(np.arange(n), sizes), n, cut)
            right = np.arange(cut, n) if cut < n else np.arange(n)
            union = sizes[:cut, None] + sizes[right][None, :] - shared
            similar = shared >= threshold * union
            similar &= np.arange(cut)[:, None] != right[None, :]
            count[s:s + cut] += similar @ copies[s + right]
            if cut < n:
                count[s + right] += similar.T @ copies[s:s + cut]
            a, b = np.nonzero(similar)
            to[s:e] = row[s + local_roots(n, a, right[b])]
        return pa.table({"row": row, "n": count, "to": to})
    return work


def similar_texts(docs: DataFrame, text: Column | str, doc_id: str, threshold: float = 0.8, words: int = 5,
                  recall: float = 0.99) -> DataFrame:
    """One row per row of ``docs``, linked where shingle sets have a Jaccard similarity of ``threshold`` or more.

    Texts are lower-cased and split at white space; a shingle is a run of ``words`` words, and a text with fewer
    words is one shingle. Returns

    - ``doc_id``: as in ``docs`` (null and repeated ids keep a row each),
    - ``class_id``: least doc_id with the same shingle set,
    - ``group_id``: least doc_id reachable over links,
    - ``n_links``: other rows linked directly, copies included,
    - ``kept``: true for one row of each group, the one with the least doc_id.

    A text that is null or without words links with nothing and is kept. An empty table gives an empty result."""
    text = F.col(text) if isinstance(text, str) else text
    read = docs.select(F.col(doc_id).cast("long").alias("id"), code_units(F.lower(text)).alias("units"))
    texts = staged(read.mapInArrow(shingle_rows(words, runs_needed(recall), _share(threshold)),
                                   "id long, set_key binary, n_shingles int, nodes array<long>, signature binary, shingles binary")
                   .withColumn("row", F.monotonically_increasing_id()), "shingles")
    filled = texts.where("n_shingles > 0")
    classes = staged(filled.groupBy("set_key").agg(F.min(id_then_row("id", "row")).alias("first"), F.min("id").alias("class_id"),
                                                   F.count("*").alias("copies")).withColumn("row", row_of("first")), "classes")
    sets = staged(texts.select("row", "nodes", "signature", F.col("n_shingles").cast("long").alias("n_shingles"))
                  .join(classes.select("row", "copies"), "row"), "sets")
    proposed = connected_components(_propose_groups(sets, threshold, recall)).withColumnRenamed("node", "row")
    members = proposed.join(sets.select("row", "copies", "n_shingles"), "row")
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS),
                                                        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = staged(deal_cells(members.join(sizes, "component"), "component", "row", "blocks")
                   .select("row", "cell", "side", "copies"), "cells")
    # Few texts have near duplicates, as a rule; their row numbers then go to the shingles instead of all shingles to them.
    few = dealt.count() <= BROADCAST_ROWS
    dealt = texts.select("row", "shingles").join(F.broadcast(dealt) if few else dealt, "row").select("row", "cell", "side", "copies", "shingles")
    checked = staged(map_cells(dealt, _compare_exactly(threshold), "row long, n long, to long"), "links")
    joined = connected_components(checked.select(F.col("row").alias("a"), F.col("to").alias("b")))
    linked = classes.join(checked.groupBy("row").agg(F.sum("n").alias("n")), "row", "left") \
        .join(joined.withColumnRenamed("node", "row"), "row", "left") \
        .withColumn("component", F.coalesce("component", "row"))
    groups = linked.groupBy("component").agg(F.min("class_id").alias("group_id"), row_of(F.min("first")).alias("first_row"))
    linked = staged(linked.join(groups, "component").select(
        "set_key", "class_id", "group_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "first_row"), "groups")
    return _one_row_per_text(texts, linked)


def _one_row_per_text(texts: DataFrame, linked: DataFrame) -> DataFrame:
    rows = texts.select("row", "id", "set_key", "n_shingles").join(linked, "set_key", "left")
    lone = F.col("n_shingles") == 0
    return rows.select(
        F.col("id").alias("doc_id"),
        F.when(lone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(lone, F.col("id")).otherwise(F.col("group_id")).alias("group_id"),
        F.when(lone, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        (lone | (F.col("row") == F.col("first_row"))).alias("kept"))
