"""Distribution summaries: quantiles, box-plot numbers, kernel densities, level counts.

Quantiles use Spark's exact ``percentile`` (linear interpolation between
order statistics), whose aggregation buffer holds one counter per distinct
value and merges map-side, so questionnaire scores cost a few dozen counters
per group at any row count. Densities are evaluated from a value histogram
joined to the evaluation grid, never from pairs of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID_POINTS = 512
SQRT_2PI = 2.5066282746310002


def quartiles(value: str | Column) -> Column:
    """Array of the 25th, 50th and 75th percentiles (linear interpolation)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.percentile(c.cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))


def median_quartiles(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """n (non-missing values), median, q1 and q3 per group."""
    agg = df.groupBy(*keys).agg(F.count(value).alias("n"), quartiles(value).alias("_q"))
    return agg.select(*keys, "n", F.col("_q")[1].alias("median"), F.col("_q")[0].alias("q1"),
                      F.col("_q")[2].alias("q3"))


def boxplot_stats(df: DataFrame, keys: Sequence[str], value: str, low: float | None = None,
                  high: float | None = None) -> DataFrame:
    """Quartiles, whiskers (most extreme values within 1.5 IQR) and outlier counts per group.

    Values outside ``[low, high]`` (the axis limits) are dropped first."""
    keys = list(keys)
    v = df.filter(F.col(value).isNotNull())
    if low is not None:
        v = v.filter(F.col(value) >= low)
    if high is not None:
        v = v.filter(F.col(value) <= high)
    hist = v.groupBy(*keys, F.col(value).cast("double").alias("x")).agg(F.count(F.lit(1)).alias("c"))
    q = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), quartiles(value).alias("_q")) \
        .select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    joined = hist.join(q, keys)
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("whisker_high"))
    out = q.join(whiskers, keys)
    outliers = hist.join(out.select(*keys, "whisker_low", "whisker_high"), keys).groupBy(*keys).agg(
        F.sum(F.when((F.col("x") < F.col("whisker_low")) | (F.col("x") > F.col("whisker_high")),
                     F.col("c")).otherwise(0)).alias("n_outliers"))
    return out.join(outliers, keys).select(
        *keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("n_outliers").cast("long"))


def silverman_bandwidth(n: Column, sd: Column, q1: Column, q3: Column, any_value: Column) -> Column:
    """h = 0.9 min(sd, IQR / 1.34) n^(-1/5); a zero minimum falls back to sd, |value|, then 1."""
    lo = F.least(sd, (q3 - q1) / 1.34)
    scale = (F.when(lo > 0, lo).when(sd > 0, sd)
             .when(F.abs(any_value) > 0, F.abs(any_value)).otherwise(F.lit(1.0)))
    return 0.9 * scale * F.pow(n.cast("double"), -0.2)


def group_bandwidths(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: n, min, max, distinct values and Silverman's bandwidth."""
    agg = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(value).alias("sd"), quartiles(value).alias("_q"),
        F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi"),
        F.count_distinct(value).alias("n_distinct"))
    h = silverman_bandwidth(F.col("n"), F.col("sd"), F.col("_q")[0], F.col("_q")[2], F.col("lo"))
    return agg.withColumn("bandwidth", h).drop("_q")


def kernel_density(df: DataFrame, keys: Sequence[str], value: str, grid: DataFrame,
                   bandwidth: str = "bandwidth", grid_keys: Sequence[str] | None = None) -> DataFrame:
    """Gaussian kernel density on a grid: sum over values of phi((x - v) / h) / (n h).

    ``grid`` holds ``grid_keys`` (default ``keys``), ``point``, ``x`` and ``bandwidth``.
    The values are first reduced to a histogram per group, so the join to the grid has
    (distinct values x grid points) rows per group whatever the group size."""
    keys = list(keys)
    gkeys = list(grid_keys or keys)
    hist = df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("v")) \
        .agg(F.count(F.lit(1)).alias("c"))
    sizes = hist.groupBy(*keys).agg(F.sum("c").alias("_n"))
    pairs = grid.join(hist, gkeys)
    z = (F.col("x") - F.col("v")) / F.col(bandwidth)
    kernel = F.col("c") * F.exp(-0.5 * z * z) / SQRT_2PI
    dens = pairs.groupBy(*keys, "point", "x", bandwidth).agg(F.sum(kernel).alias("_k"))
    dens = dens.join(sizes, keys)
    return dens.select(*keys, "point", "x", (F.col("_k") / (F.col("_n") * F.col(bandwidth))).alias("density"),
                       bandwidth)


def even_grid(frame: DataFrame, lo: Column, hi: Column, points: int = GRID_POINTS) -> DataFrame:
    """``points`` evenly spaced x values from ``lo`` to ``hi`` for every row of ``frame``."""
    step = (hi - lo) / (points - 1)
    return frame.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points)))) \
        .withColumn("x", lo + (F.col("point") - 1) * step)
