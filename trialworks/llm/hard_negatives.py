"""Hard negatives: vectors of another label that score close to an anchor's positives, but not as high.

Every anchor is compared with all vectors by a vertical scan. A block of vectors is laid out as columns, one for each
dimension, and an anchor reads them from its largest component to its smallest. After each few columns, what the others
can still add lies between a least and a most value, which follow from the columns' extremes. Vectors that can no longer
reach a wanted range of scores or its best places leave the scan; the few that stay get their exact score.

The scan runs twice: for the best vectors of the anchor's own label, then for the ranges that their scores set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.llm.storage import staged

#: Anchors that a task holds at once; vectors for which a task of their own pays off.
ANCHORS, VECTORS = 4096, 8192
#: Components below this size keep the scores of up to 8,192 dimensions exact in double precision.
LARGEST = 1 << 20
FIRST_COLUMNS = 8


class Block:
    """Vectors of one length as columns, with the extremes of each column."""

    def __init__(self, row: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.row, self.ids, self.labels = row, ids, labels
        self.columns = np.ascontiguousarray(vectors.T)
        self.least, self.most = self.columns.min(1, initial=LARGEST), self.columns.max(1, initial=-LARGEST)


class Anchor:
    """An anchor, the ranges of scores that it wants, and the best vectors found in each so far."""

    def __init__(self, row: int, label: int, vector: np.ndarray, ranges: list[tuple[float, float]], same: bool, best: int):
        self.row, self.label, self.ranges, self.same, self.best = row, label, ranges, same, best
        self.order = np.argsort(-np.abs(vector), kind="stable")
        self.vector = vector[self.order]
        self.found = [np.empty((2, 0), np.int64) for _ in ranges]

    def _needed(self, i: int, lower: np.ndarray, upper: np.ndarray) -> float:
        """A score below which no vector can enter range ``i`` or its best places."""
        low, high = self.ranges[i]
        held = self.found[i][0]
        if len(held) == self.best:
            low = max(low, held[-1])
        sure = lower[(lower >= low) & (upper <= high)]
        return low if len(sure) < self.best else np.partition(sure, -self.best)[-self.best]

    def scan(self, block: Block) -> None:
        ends = self.vector * block.least[self.order], self.vector * block.most[self.order]
        rest_least, rest_most = (np.r_[np.cumsum(part[::-1])[::-1], 0] for part in (np.minimum(*ends), np.maximum(*ends)))
        left = np.flatnonzero(((block.labels == self.label) == self.same) & (block.row != self.row))
        score, start = np.zeros(len(left)), 0
        while start < len(self.vector) and len(left):
            stop = min(len(self.vector), max(FIRST_COLUMNS, 2 * start))
            score += self.vector[start:stop] @ block.columns[np.ix_(self.order[start:stop], left)]
            lower, upper = score + rest_least[stop], score + rest_most[stop]
            stays = np.zeros(len(left), bool)
            for i, (_, high) in enumerate(self.ranges):
                stays |= (upper >= self._needed(i, lower, upper)) & (lower <= high)
            left, score, start = left[stays], score[stays], stop
        for i, (low, high) in enumerate(self.ranges):
            hit = (score >= low) & (score <= high)
            if hit.any():
                found = np.concatenate([self.found[i], [score[hit].astype(np.int64), block.ids[left[hit]]]], 1)
                self.found[i] = found[:, np.lexsort((found[1], -found[0]))[:self.best]]


def _scan_cells(same: bool, best: int):
    """For cells of anchors (side 0) and vectors (side 1): each anchor's best vectors in each of its ranges."""
    def results(anchors: list[Anchor]) -> Iterator[pa.RecordBatch]:
        rows = [(a.row, i, vec_id, score) for a in anchors for i, found in enumerate(a.found) for score, vec_id in found.T.tolist()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                                             names=["anchor", "range", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, held = [], None
        for batch in batches:
            cell, side, row, ids, label = (batch[c].to_numpy() for c in ("cell", "side", "row", "id", "label"))
            cuts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (side[1:] != side[:-1]), True]) if len(cell) else []
            for s, e in zip(cuts[:-1], cuts[1:]):
                if cell[s] != held:
                    yield from results(anchors)
                    anchors, held = [], cell[s]
                vectors = batch["vector"].slice(s, e - s).flatten().to_numpy().astype(float).reshape(e - s, -1)
                if side[s]:
                    block = Block(row[s:e], ids[s:e], label[s:e], vectors)
                    for anchor in anchors:
                        anchor.scan(block)
                else:
                    ranges = batch["ranges"].slice(s, e - s).to_pylist()
                    anchors += [Anchor(*x, [(r["low"], r["high"]) for r in own], same, best) for *x, own in zip(row[s:e], label[s:e], vectors, ranges)]
        yield from results(anchors)
    return run


def _best_in_ranges(anchors: DataFrame, vectors: DataFrame, blocks: int, groups: int, same: bool, best: int) -> DataFrame:
    """(anchor, range, found): the ``best`` vectors of each range of each anchor, highest score and then least id first."""
    def cell(block: Column | str, group: Column | str) -> Column:
        return F.xxhash64(F.size("vector"), block, group).alias("cell")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own_block, own_group = (F.pmod(F.xxhash64("row"), F.lit(n)).cast("int") for n in (blocks, groups))
    values = ["row", "id", "label", "vector"]
    asking = anchors.withColumn("group", each(groups)).select(cell(own_block, "group"), F.lit(0).alias("side"), *values, "ranges")
    asked = vectors.withColumn("block", each(blocks)).select(cell("block", own_group), F.lit(1).alias("side"), *values,
                                                             F.lit(None).cast(anchors.schema["ranges"].dataType).alias("ranges"))
    found = asking.unionAll(asked).repartition("cell").sortWithinPartitions("cell", "side") \
        .mapInArrow(_scan_cells(same, best), "anchor long, range int, id long, score long")
    # A group holds at most ``best`` vectors for each group of vectors that was scanned.
    top = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))), 1, best)
    return found.groupBy("anchor", "range").agg(top.alias("found"))


def hard_negatives(vectors: DataFrame, vector: str, vec_id: str, label: str, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best vectors of another label that score ``least`` to ``most`` percent of the positive.

    A component x counts as floor(``scale`` * x), and a score is the inner product of two vectors, so it is an exact
    integer. Higher scores come first, then smaller ids. An anchor is a row where ``is_anchor`` holds; its positives are
    the first ``positives`` other rows of its label. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score, for up to ``negatives`` rows of each anchor and positive.

    Rows without an id, a label or a vector take no part, nor do those with a null or non-finite component or one of
    2**20 or more after scaling. Vectors of different length do not meet, and empty ones meet none. Rows that share an id
    count as different rows. An empty table gives an empty result."""
    x = F.col(vector).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) * scale < LARGEST)) & (F.size(x) > 0)
    rows = vectors.where(sound & F.col(vec_id).isNotNull() & F.col(label).isNotNull()) \
        .select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
                F.transform(x, lambda v: F.floor(v * scale).cast("int")).alias("vector")).withColumn("row", F.monotonically_increasing_id())
    rows = staged(rows, "scaled-vectors")
    asks = rows.where("asks")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors")).first()
    blocks = max(1, math.ceil(size.anchors / ANCHORS))
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, min(math.ceil(size.rows / VECTORS), math.ceil(partitions / blocks)))
    whole = F.array(F.struct(F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    own = staged(_best_in_ranges(asks.withColumn("ranges", whole), rows, blocks, groups, True, positives).select(
        F.col("anchor").alias("row"), F.transform("found", lambda f: F.struct(f["id"], (-f["minus"]).alias("score"))).alias("positives")), "positives")
    wanted = F.transform("positives", lambda p: F.struct((p["score"] * least / 100).alias("low"), (p["score"] * most / 100).alias("high")))
    near = _best_in_ranges(asks.join(own, "row").withColumn("ranges", wanted), rows, blocks, groups, False, negatives)
    met = near.withColumnRenamed("anchor", "row").join(own, "row").join(asks.select("row", "id"), "row")
    positive = F.element_at("positives", F.col("range") + 1)
    return met.select("id", positive.alias("positive"), F.posexplode("found").alias("rank", "negative")).select(
        F.col("id").alias("anchor_id"), F.col("positive.id").alias("positive_id"), (F.col("rank") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"), F.col("positive.score").alias("positive_score"), (-F.col("negative.minus")).alias("negative_score"))
