"""Ranks, quartiles and densities of continuous values, where a group may hold any number of distinct ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialworks.operators.summaries import GRID_POINTS, SQRT_2PI, even_grid, silverman_bandwidth
from trialworks.session import checkpoint_dir

#: Bins per bandwidth. Moving the values of a bin to their mean changes a kernel at u bandwidths by a share of at most
#: (1 + u^2) / (8 * 150^2): under 1 % up to u = 38.6, beyond which the kernel is zero in double precision.
BINS = 150


def running_sums(df: DataFrame, keys: Sequence[str], value: str, sums: Mapping[str, str]) -> DataFrame:
    """Add a column for each name in ``sums``: the sum of its weight over a group's rows up to each ``value``.

    Values are distinct within a group. Rows are dealt out by ranges of group and value, so a large group is spread over
    tasks. Each range is summed on its own and starts from the total of the group's ranges before it."""
    checkpoint_dir(df.sparkSession)
    # The ranges are drawn from a sample, so they are kept: computed again, they might differ.
    ranged = df.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(*keys, "_range").agg(*[F.sum(w).alias(f"_{name}") for name, w in sums.items()])
    earlier = Window.partitionBy(*keys).orderBy("_range")
    own = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    before = totals.select(*keys, "_range", *[(F.sum(f"_{name}").over(earlier) - F.col(f"_{name}")).alias(f"_{name}") for name in sums])
    return ranged.withColumns({name: F.sum(w).over(own) for name, w in sums.items()}).join(before, [*keys, "_range"]) \
        .withColumns({name: F.col(name) + F.col(f"_{name}") for name in sums}).drop("_range", *[f"_{name}" for name in sums])


def exact_quartiles(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keys, n, q1, median and q3, by linear interpolation between the ordered values; nulls are left out."""
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_sums(counted, keys, "_v", {"_upto": "_c"})
    sizes = ranked.groupBy(*keys).agg(F.max("_upto").alias("n"))
    shares = {"q1": 0.25, "median": 0.5, "q3": 0.75}

    def at(rank):
        return F.min(F.when(F.col("_upto") >= rank, F.col("_v")))

    place = {name: (F.col("n") - 1) * q + 1 for name, q in shares.items()}
    ends = ranked.join(sizes, [*keys]).groupBy(*keys, "n").agg(*[
        x for name, p in place.items() for x in (at(F.floor(p)).alias(f"{name}_low"), at(F.ceil(p)).alias(f"{name}_high"))])
    return ends.select(*keys, "n", *[(F.col(f"{name}_low") + (p - F.floor(p)) * (F.col(f"{name}_high") - F.col(f"{name}_low"))).alias(name)
                                     for name, p in place.items()])


def binned_density(df: DataFrame, keys: Sequence[str], value: str, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of each group at ``points`` places from its least to its largest value.

    Values are gathered in bins of a fraction of the bandwidth first, so the work depends on how many bandwidths a group
    spans and not on its distinct values. The result is within 1 % of the sum over all values. Returns keys, point, x,
    density and bandwidth; a group whose values are all equal has neither density nor bandwidth."""
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("v"))
    spread = values.groupBy(*keys).agg(F.stddev_samp("v").alias("sd"), F.min("v").alias("low"), F.max("v").alias("high"))
    groups = exact_quartiles(values, keys, "v").join(spread, [*keys])
    h = silverman_bandwidth(F.col("n"), F.col("sd"), F.col("q1"), F.col("q3"), F.col("low"))
    groups = groups.select(*keys, "n", "low", "high", F.when(F.col("high") > F.col("low"), h).alias("bandwidth")).checkpoint()
    bins = values.join(groups.where("bandwidth IS NOT NULL"), [*keys]) \
        .groupBy(*keys, F.floor((F.col("v") - F.col("low")) * BINS / F.col("bandwidth")).alias("bin")) \
        .agg(F.avg("v").alias("centre"), F.count(F.lit(1)).alias("c"))
    grid = even_grid(groups, F.col("low"), F.col("high"), points)
    u = (F.col("x") - F.col("centre")) / F.col("bandwidth")
    sums = bins.join(grid.select(*keys, "point", "x", "bandwidth"), [*keys]).groupBy(*keys, "point") \
        .agg(F.sum(F.col("c") * F.exp(-0.5 * u * u)).alias("sum"))
    return grid.join(sums, [*keys, "point"], "left").select(
        *keys, "point", "x", (F.col("sum") / SQRT_2PI / (F.col("n") * F.col("bandwidth"))).alias("density"), "bandwidth")
