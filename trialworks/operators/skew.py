"""Equi-join that splits hot keys.

Study data is keyed by subject, and one shared account may hold a large
share of all rows. A plain shuffle join sends every row of that key to one
task. ``salted_join`` finds the hot keys with an aggregate (partial counts per
map task, so the counting itself is skew-free), spreads the big side's rows of
those keys over ``buckets`` salt values and repeats the matching rows of the
small side once per salt. Only keys with at least ``hot_rows`` rows are salted
and at most ``max_hot_keys`` of them, so the broadcast hot-key list has a
fixed size bound; every other key takes the ordinary shuffle path, which
gives the same rows. AQE's skew-join splitting stays enabled as a second line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_BUCKETS = 64
MAX_HOT_KEYS = 10_000


def hot_keys(big: DataFrame, on: Sequence[str], hot_rows: int, max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys with at least ``hot_rows`` rows, the largest first, at most ``max_hot_keys``."""
    counts = big.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.filter(F.col("_rows") >= hot_rows)
            .orderBy(F.col("_rows").desc())
            .limit(max_hot_keys)
            .select(*on, F.lit(True).alias("_hot")))


def salted_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                salt_source: Sequence[str] | None = None, hot_rows: int = DEFAULT_HOT_ROWS,
                buckets: int = DEFAULT_BUCKETS, counts_from: DataFrame | None = None,
                hot_on: Sequence[str] | None = None) -> DataFrame:
    """``big.join(small, on, how)`` with hot keys of ``big`` split over ``buckets`` tasks.

    ``how`` is ``inner`` or ``left`` (rows of ``big`` are never lost). ``salt_source``
    names columns of ``big`` hashed to pick a row's salt (default: all its columns).
    ``counts_from`` is a cheaper frame holding at least the rows of ``big`` per key (for
    example the key column of the raw scan) used to find the hot keys, so that ``big``
    itself is not computed twice. ``hot_on`` (a subset of ``on``, default all of it) names the
    columns whose values make a key hot, so ``counts_from`` needs only those columns: rows that
    agree on ``on`` agree on ``hot_on`` and so get the same treatment on both sides."""
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    on = list(on)
    hot_cols = list(hot_on) if hot_on else on
    if not set(hot_cols) <= set(on):
        raise ValueError("hot_on must be a subset of the join columns")
    hot = F.broadcast(hot_keys(counts_from if counts_from is not None else big, hot_cols, hot_rows))
    source = [F.col(c) for c in (salt_source or big.columns)]
    salted_big = (big.join(hot, hot_cols, "left")
                  .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*source), F.lit(buckets)))
                              .otherwise(F.lit(0)))
                  .drop("_hot"))
    salted_small = (small.join(hot, hot_cols, "left")
                    .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                                                   .otherwise(F.array(F.lit(0)))))
                    .drop("_hot"))
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")
