"""Batches of texts of similar length with as little padding as possible.

The lengths of all texts are counted. Dynamic programming over that histogram finds the bucket boundaries
whose padding is least, and inside a bucket every text is padded to the boundary. A batch takes as many texts
of one bucket as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialworks.llm.storage import staged

#: Rows that one task numbers.
RUN_ROWS = 100_000


def optimal_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """Upper lengths of at most ``buckets`` buckets with the least total padding.

    ``lengths`` are distinct and ascending. Padding of a bucket is its upper length times its texts, less their tokens."""
    n = len(lengths)
    texts = np.r_[0, np.cumsum(counts)].astype(float)
    # Tokens are the same for every choice, so only what the buckets are padded to counts.
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    came = np.zeros((min(buckets, n), n + 1), np.int64)
    for k in range(len(came)):
        total = cost[:n, None] + lengths[None, :] * (texts[None, 1:] - texts[:n, None])
        total[np.arange(n)[:, None] > np.arange(n)[None, :]] = np.inf
        came[k, 1:] = total.argmin(0)
        cost = np.r_[0, total.min(0)]
    ends, at = [], n
    for k in range(len(came) - 1, -1, -1):
        if at:
            ends.append(lengths[at - 1])
            at = came[k, at]
    return np.array(ends[::-1], np.int64)


def rounded_length(length: Column, steps: int = 64) -> Column:
    """The length rounded up to one of ``steps`` values in each doubling, so that any corpus has a short histogram."""
    unit = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) ) / steps)
    return (F.ceil(length / unit) * unit).cast("long")


def packed_batches(docs: DataFrame, length: Column, doc_id: str, token_budget: int = 65_536, buckets: int = 16) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, padded_length, batch_id, slot.

    ``length`` gives a text's tokens. All texts of a batch are padded to ``padded_length``, and a batch holds at most
    ``token_budget`` tokens with padding; a longer text has a batch of its own and is not cut. ``slot`` is the
    place in the batch. Lengths that are null count as 0, and such texts are packed too. Repeated ids keep a row
    each. An empty table gives an empty result."""
    rows = staged(docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"))
                  .withColumn("rounded", rounded_length(F.col("n_tokens")))
                  .withColumn("row", F.monotonically_increasing_id()), "lengths")
    histogram = sorted((r[0], r[1]) for r in rows.groupBy("rounded").count().collect())
    if not histogram:
        return rows.select("doc_id", "n_tokens", F.col("rounded").alias("padded_length"), F.lit(0).cast("long").alias("batch_id"),
                           F.lit(0).cast("long").alias("slot"))
    lengths, counts = np.array(histogram, np.int64).T
    uppers = optimal_boundaries(lengths, counts, buckets)
    bucket = F.lit(0)
    for upper in uppers[:-1]:
        bucket = bucket + (F.col("rounded") > int(upper)).cast("int")
    padded = F.element_at(F.array(*[F.lit(int(u)) for u in uppers]), F.col("bucket") + 1).cast("long")
    texts = np.add.reduceat(counts, np.r_[0, np.searchsorted(lengths, uppers[:-1], "right")])
    runs = F.element_at(F.array(*[F.lit(int(-(-t // RUN_ROWS))) for t in texts]), F.col("bucket") + 1)
    dealt = rows.withColumn("bucket", bucket).withColumn("run", F.pmod(F.xxhash64("row"), runs))
    # Runs are numbered one by one and then joined end to end, so that only the last batch of a bucket is not full.
    inside = Window.partitionBy("bucket", "run").orderBy("row")
    ahead = Window.partitionBy("bucket").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("bucket", "run").count()
    offsets = sizes.select("bucket", "run", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("offset"))
    room = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest("padded_length", F.lit(1)))).cast("long")
    return dealt.withColumn("place", F.row_number().over(inside) - 1).join(offsets, ["bucket", "run"]) \
        .withColumn("place", F.col("place") + F.col("offset")).withColumn("padded_length", padded).withColumn("room", room) \
        .select("doc_id", "n_tokens", "padded_length",
                (F.floor(F.col("place") / F.col("room")) * len(uppers) + F.col("bucket")).cast("long").alias("batch_id"),
                F.pmod("place", "room").cast("long").alias("slot"))
