"""Between-group tests written as aggregates.

Every test first reduces subject-level rows to something small: moments per
group (Welch), a value histogram per group (rank tests, Shapiro-Wilk) or a
contingency table (chi-square, Fisher). Those reductions combine map-side, so
a group of any size never has to fit in one task. Ranks come from running
sums over the histogram, not from sorting the rows. Tail probabilities are
evaluated on the final one-row-per-test frames only.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialworks.functions.distributions import (chi2_upper_tail, normal_quantile, normal_upper_tail,
                                                t_two_sided, t_upper_tail)

RUNNING = (Window.unboundedPreceding, Window.currentRow)

# Executors may not have this package installed: ship the code of the
# functions that run inside Python workers with the task itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def moments(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, mean and sample variance of ``value`` per group (NULLs skipped)."""
    return df.groupBy(*keys).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.var_samp(value).alias("var"))


def welch_statistic(mx: Column, vx: Column, nx: Column, my: Column, vy: Column, ny: Column,
                    require_both_variances: bool = False) -> tuple[Column, Column]:
    """Welch t and Welch-Satterthwaite df; NULL when a sample has under two values or the
    standard error is zero (or, with ``require_both_variances``, either variance is zero)."""
    sx, sy = vx / nx, vy / ny
    se2 = sx + sy
    defined = (nx >= 2) & (ny >= 2) & (se2 > 0)
    if require_both_variances:
        defined = defined & (vx > 0) & (vy > 0)
    t = F.when(defined, (mx - my) / F.sqrt(se2))
    df = F.when(defined, se2 * se2 / (sx * sx / (nx - 1) + sy * sy / (ny - 1)))
    return t, df


def welch_p(t: Column, df: Column, alternative: str) -> Column:
    if alternative == "greater":
        return t_upper_tail(t, df)
    if alternative == "less":
        return t_upper_tail(-t, df)
    return t_two_sided(t, df)


def value_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return (df.filter(F.col(value).isNotNull())
            .groupBy(*keys, F.col(value).cast("double").alias("x"))
            .agg(F.count(F.lit(1)).alias("c")))


def windowed_sums(df: DataFrame, keys: Sequence[str], value: str, sums: Mapping[str, str]) -> DataFrame:
    """Running sums by one window per group, for values with few distinct ones, such as scores.

    ``operators.continuous.running_sums`` does the same for any number of distinct values."""
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(*RUNNING)
    return df.withColumns({name: F.sum(weight).over(w) for name, weight in sums.items()})


#: ``windowed_sums`` or a function that takes and returns the same.
RunningSums = Callable[[DataFrame, Sequence[str], str, Mapping[str, str]], DataFrame]


def rank_sum_vs_reference(df: DataFrame, keys: Sequence[str], sample: str, value: str,
                          reference: str, alternative: str = "greater", correction: float = 0.5,
                          sums: RunningSums = windowed_sums) -> DataFrame:
    """Wilcoxon-Mann-Whitney test of the ``reference`` sample (x) against every other sample (y).

    Normal approximation with mid-ranks, tie correction and continuity ``correction``. ``sums`` ranks the values.
    Returns keys, ``sample``, n_control, n_arm, w, z, p."""
    keys = list(keys)
    hist = value_histogram(df, keys + [sample], value)
    control = hist.filter(F.col(sample) == reference).select(*keys, "x", F.col("c").alias("cx"))
    other = hist.filter(F.col(sample) != reference).select(*keys, sample, "x", F.col("c").alias("cy"))
    pairs = other.select(*keys, sample).distinct()
    combined = control.join(pairs, keys).join(other, keys + [sample, "x"], "full")
    return _rank_sum_from_pair_histogram(combined, keys + [sample], alternative, correction, sums)


def rank_sum_two_samples(df: DataFrame, keys: Sequence[str], sample: str, value: str,
                         x_label: str, y_label: str, alternative: str = "two-sided",
                         correction: float = 0.5) -> DataFrame:
    """Rank-sum test of sample ``x_label`` against ``y_label`` within each key group."""
    keys = list(keys)
    hist = value_histogram(df, keys + [sample], value)
    x = hist.filter(F.col(sample) == x_label).select(*keys, "x", F.col("c").alias("cx"))
    y = hist.filter(F.col(sample) == y_label).select(*keys, "x", F.col("c").alias("cy"))
    return _rank_sum_from_pair_histogram(x.join(y, keys + ["x"], "full"), keys, alternative, correction)


def _rank_sum_from_pair_histogram(combined: DataFrame, group: list[str], alternative: str,
                                  correction: float, sums: RunningSums = windowed_sums) -> DataFrame:
    combined = combined.select(*group, "x", F.coalesce("cx", F.lit(0)).cast("double").alias("cx"),
                               F.coalesce("cy", F.lit(0)).cast("double").alias("cy"))
    combined = combined.withColumn("t", F.col("cx") + F.col("cy"))
    combined = sums(combined, group, "x", {"upto": "t"}).withColumn("mid", F.col("upto") - (F.col("t") - 1) / 2)
    agg = combined.groupBy(*group).agg(
        F.sum("cx").alias("nx"), F.sum("cy").alias("ny"),
        F.sum(F.col("cx") * F.col("mid")).alias("rx"),
        F.sum(F.col("t") ** 3 - F.col("t")).alias("ties"))
    nx, ny = F.col("nx"), F.col("ny")
    n = nx + ny
    w_stat = F.col("rx") - nx * (nx + 1) / 2
    var = nx * ny / 12 * (n + 1 - F.col("ties") / (n * (n - 1)))
    d = w_stat - nx * ny / 2
    if alternative == "greater":
        corr = F.lit(correction)
    elif alternative == "less":
        corr = F.lit(-correction)
    else:
        corr = F.signum(d) * correction
    ok = (nx > 0) & (ny > 0) & (var > 0)
    z = F.when(ok, (d - corr) / F.sqrt(var))
    if alternative == "greater":
        p = normal_upper_tail(z)
    elif alternative == "less":
        p = normal_upper_tail(-z)
    else:
        p = F.least(F.lit(1.0), 2 * normal_upper_tail(F.abs(z)))
    return agg.select(*group, nx.cast("long").alias("n_control"), ny.cast("long").alias("n_arm"),
                      F.when((nx > 0) & (ny > 0), w_stat).alias("w"), z.alias("z"), p.alias("p"))


def kruskal_wallis(df: DataFrame, keys: Sequence[str], sample: str, value: str, sums: RunningSums = windowed_sums) -> DataFrame:
    """Kruskal-Wallis H with mid-ranks and tie correction; df = samples present - 1. ``sums`` ranks the values."""
    keys = list(keys)
    hist = value_histogram(df, keys + [sample], value)
    totals = hist.groupBy(*keys, "x").agg(F.sum("c").cast("double").alias("t"))
    totals = sums(totals, keys, "x", {"upto": "t"}).withColumn("mid", F.col("upto") - (F.col("t") - 1) / 2)
    ties = totals.groupBy(*keys).agg(F.sum(F.col("t") ** 3 - F.col("t")).alias("ties"))
    per_sample = hist.join(totals, keys + ["x"]).groupBy(*keys, sample).agg(
        F.sum("c").cast("double").alias("nk"), F.sum(F.col("c") * F.col("mid")).alias("rk"))
    per_key = per_sample.groupBy(*keys).agg(
        F.sum("nk").alias("_n"), F.sum(F.col("rk") ** 2 / F.col("nk")).alias("_s"),
        F.count(F.lit(1)).alias("_k")).join(ties, keys)
    n = F.col("_n")
    denom = 1 - F.col("ties") / (n ** 3 - n)
    ok = (F.col("_k") >= 2) & (denom > 0)
    h = F.when(ok, (12 / (n * (n + 1)) * F.col("_s") - 3 * (n + 1)) / denom)
    dfree = (F.col("_k") - 1).cast("int")
    return per_key.select(*keys, n.cast("long").alias("n"), h.alias("h"), dfree.alias("df"),
                          chi2_upper_tail(h, dfree).alias("p"))


def chi_square_independence(counts: DataFrame, keys: Sequence[str], row: str, col: str,
                            count: str = "n") -> DataFrame:
    """Pearson chi-square over the full row-by-column grid, using only the observed cells:
    sum((O - E)^2 / E) = sum over observed cells of O^2 / E - n."""
    keys = list(keys)
    rows = counts.groupBy(*keys, row).agg(F.sum(count).alias("_r"))
    cols = counts.groupBy(*keys, col).agg(F.sum(count).alias("_c"))
    margins = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.min("_r").alias("min_r"),
                                      F.sum("_r").alias("_tot")) \
        .join(cols.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_cols"), F.min("_c").alias("min_c")), keys)
    cells = counts.join(rows, keys + [row]).join(cols, keys + [col]).join(margins.select(*keys, "_tot"), keys)
    expected = F.col("_r") * F.col("_c") / F.col("_tot")
    obs = cells.groupBy(*keys).agg(F.sum(F.col(count).cast("double") ** 2 / expected).alias("_s"))
    out = margins.join(obs, keys)
    dfree = ((F.col("n_rows") - 1) * (F.col("n_cols") - 1)).cast("int")
    stat = F.when(dfree > 0, F.col("_s") - F.col("_tot"))
    return out.select(*keys, F.col("_tot").cast("long").alias("n"), stat.alias("statistic"),
                      dfree.alias("df"), chi2_upper_tail(stat, dfree).alias("p"),
                      (F.col("min_r") * F.col("min_c") / F.col("_tot")).alias("min_expected"))


def benjamini_hochberg(df: DataFrame, family: Sequence[str], p: str = "p", out: str = "p_adj",
                       family_size: int | None = None) -> DataFrame:
    """Benjamini-Hochberg adjustment within each family of result rows; NULL p stays NULL.

    Both windows range over values, so equal p-values share their rank and their result."""
    fam = list(family)
    part = Window.partitionBy(*fam) if fam else Window.partitionBy(F.lit(0))
    order = part.orderBy(F.col(p).asc_nulls_last())
    m = F.lit(family_size) if family_size is not None else F.count(p).over(part)
    ranked = df.withColumn("_rank", F.count(p).over(order)).withColumn("_m", m)
    scaled = F.col("_m") * F.col(p) / F.col("_rank")
    desc = part.orderBy(F.col(p).desc_nulls_first())
    adjusted = ranked.withColumn(out, F.when(F.col(p).isNotNull(), F.least(F.lit(1.0), F.min(scaled).over(desc))))
    return adjusted.drop("_rank", "_m")


# ---------------------------------------------------------------- Shapiro-Wilk

def _poly_up(x: Column, coefficients: Sequence[float]) -> Column:
    """Polynomial with coefficients from the constant term up."""
    acc = F.lit(coefficients[-1])
    for coef in reversed(coefficients[:-1]):
        acc = acc * x + F.lit(coef)
    return acc


# Royston (1992, 1995) polynomial coefficients, constant term first: the
# corrections of the two largest weights, then the mean and log-sd of the
# normalizing transform for n of 4 to 11 and for n of 12 or more.
SW_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
SW_C3 = (0.5440, -0.39978, 0.025054, -6.714e-4)
SW_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
SW_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
SW_C6 = (-0.4803, -0.082676, 0.0030302)
SW_GAMMA = (-2.273, 0.459)


def shapiro_wilk(df: DataFrame, keys: Sequence[str], value: str, max_p_n: int = 5000,
                 chunk: int = 65536) -> DataFrame:
    """Shapiro-Wilk W and Royston's p per group (keys, n, w, p).

    Ranks are expanded from the value histogram in chunks of ``chunk`` ranks, spread over
    tasks, and the normal scores are Column expressions; sums of scores and score-weighted
    values give W without sorting any group in one task. n < 3 or constant values give NULL W
    and p; above ``max_p_n`` values p is NULL."""
    keys = list(keys)
    hist = value_histogram(df, keys, value)
    part = Window.partitionBy(*keys)
    hist = hist.withColumn("hi", F.sum("c").over(part.orderBy("x").rowsBetween(*RUNNING))) \
        .withColumn("n", F.sum("c").over(part)) \
        .withColumn("lo", F.col("hi") - F.col("c") + 1)
    n = F.col("n")

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("lo") <= rank) & (rank <= F.col("hi")), F.col("x")))

    stats = hist.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.sum(F.col("c") * F.col("x")).alias("sx"),
        F.sum(F.col("c") * F.col("x") * F.col("x")).alias("sxx"),
        F.min("x").alias("x1"), F.max("x").alias("xn"),
        value_at(F.lit(2)).alias("x2"), value_at(n - 1).alias("xn1"))

    starts = hist.select(*keys, "x", "n", "hi",
                         F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(chunk))).alias("start"))
    ranks = starts.repartition(*keys, "start").select(
        *keys, "x", "n",
        F.explode(F.sequence(F.col("start"), F.least(F.col("start") + chunk - 1, F.col("hi")))).alias("i"))
    score = normal_quantile((F.col("i") - 0.375) / (F.col("n") + 0.25))
    sums = ranks.groupBy(*keys).agg(F.sum(score * score).alias("S"), F.sum(score * F.col("x")).alias("smx"))

    # Each step is its own column so the quantile expressions are evaluated once per group
    # instead of being inlined into every later formula.
    nd = F.col("nd")
    out = (stats.join(sums, keys)
           .withColumn("nd", F.col("n").cast("double"))
           .withColumn("ssq", F.col("sxx") - F.col("sx") * F.col("sx") / nd)
           .withColumn("mn", normal_quantile((nd - 0.375) / (nd + 0.25)))
           .withColumn("mn1", normal_quantile((nd - 1 - 0.375) / (nd + 0.25))))
    u = 1 / F.sqrt(nd)
    root_s = F.sqrt(F.col("S"))
    out = (out.withColumn("an", F.col("mn") / root_s + _poly_up(u, SW_C1))
           .withColumn("an1", F.col("mn1") / root_s + _poly_up(u, SW_C2)))
    mn, mn1, an, an1 = F.col("mn"), F.col("mn1"), F.col("an"), F.col("an1")
    big = nd > 5
    out = out.withColumn(
        "phi", F.when(big, (F.col("S") - 2 * mn * mn - 2 * mn1 * mn1) / (1 - 2 * an * an - 2 * an1 * an1))
        .otherwise((F.col("S") - 2 * mn * mn) / (1 - 2 * an * an)))
    outer = F.col("xn") - F.col("x1")
    inner = F.col("xn1") - F.col("x2")
    middle = F.col("smx") - mn * outer - F.when(big, mn1 * inner).otherwise(F.lit(0.0))
    sax = an * outer + F.when(big, an1 * inner).otherwise(F.lit(0.0)) + middle / F.sqrt(F.col("phi"))
    out = out.withColumn("sax", F.when(nd == 3, F.sqrt(F.lit(0.5)) * outer).otherwise(sax))
    defined = (nd >= 3) & (F.col("xn") > F.col("x1"))
    out = out.withColumn("w", F.when(defined, F.least(F.lit(1.0), F.col("sax") ** 2 / F.col("ssq"))))
    w = F.col("w")
    log_n = F.log(nd)
    gamma = _poly_up(nd, SW_GAMMA)
    z_large = (F.log(1 - w) - _poly_up(log_n, SW_C5)) / F.exp(_poly_up(log_n, SW_C6))
    z_small = (-F.log(gamma - F.log(1 - w)) - _poly_up(nd, SW_C3)) / F.exp(_poly_up(nd, SW_C4))
    out = out.withColumn("z", F.when((nd >= 12) & (w < 1), z_large)
                         .when((nd >= 4) & (nd <= 11) & (F.log(1 - w) < gamma), z_small))
    p_exact3 = F.greatest(F.lit(0.0), 6 / math.pi * (F.asin(F.sqrt(w)) - math.pi / 3))
    p = (F.when(w.isNull() | (nd > max_p_n), F.lit(None).cast("double"))
         .when(nd == 3, p_exact3)
         .when(F.col("z").isNull(), F.lit(1e-99))
         .otherwise(normal_upper_tail(F.col("z"))))
    return out.select(*keys, F.col("n").cast("long").alias("n"), "w", p.alias("p"))


# ---------------------------------------------------------------- Fisher's exact test

# Random tables that one task row draws: a few MB of working memory.
DRAWS_PER_BLOCK = 20_000
_SMALL_LOG_FACTORIALS = np.cumsum(np.log(np.maximum(1, np.arange(256))))


def log_factorial(k: np.ndarray) -> np.ndarray:
    """log(k!) elementwise: summed logarithms for small counts, Stirling's series for the others."""
    x = np.maximum(k, 1).astype(float)
    series = x * np.log(x) - x + 0.5 * np.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * x ** 3)
    return np.where(k < 256, _SMALL_LOG_FACTORIALS[np.minimum(k, 255)], series)


def count_unlikely_tables(table: np.ndarray, draws: int, rng: np.random.Generator) -> int:
    """How many of ``draws`` random tables with the totals of ``table`` are at most as probable as it is.

    A row is dealt column by column from what the rows before it left, as if column labels were shuffled."""
    if table.shape[1] > table.shape[0]:
        table = table.T
    left = np.tile(table.sum(0), (draws, 1))
    weight = np.zeros(draws)
    for total in table.sum(1)[:-1]:
        open_places = np.full(draws, total)
        for j in range(left.shape[1] - 1):
            cell = rng.hypergeometric(left[:, j], left[:, j + 1:].sum(1), open_places)
            left[:, j] -= cell
            open_places -= cell
            weight -= log_factorial(cell)
        left[:, -1] -= open_places
        weight -= log_factorial(open_places)
    weight -= log_factorial(left).sum(1)
    return int((weight <= -log_factorial(table).sum() + math.log1p(1e-7)).sum())


def fisher_simulated(counts: DataFrame, keys: Sequence[str], row: str, col: str, count: str = "n",
                     draws: int = 1_000_000, seed: int = 1) -> DataFrame:
    """Fisher's exact test per key group of a contingency-count frame, estimated from random tables.

    Returns keys, n, n_draws, p = (1 + hits) / (draws + 1) and its standard error, for tables of any size
    up to a billion subjects. Draws are made in blocks spread over the tasks; each block has its own seed, so
    the result depends on the seed and the counts alone."""
    keys = list(keys)

    @F.pandas_udf("long")
    def hits(rows: pd.Series, cols: pd.Series, ns: pd.Series, block: pd.Series) -> pd.Series:
        found = []
        for r, c, n, b in zip(rows, cols, ns, block):
            (r_names, r_at), (c_names, c_at) = (np.unique(np.asarray(x, str), return_inverse=True) for x in (r, c))
            table = np.zeros((len(r_names), len(c_names)), np.int64)
            np.add.at(table, (r_at, c_at), n)
            size = min(DRAWS_PER_BLOCK, draws - b * DRAWS_PER_BLOCK)
            found.append(count_unlikely_tables(table, size, np.random.default_rng([seed, b])))
        return pd.Series(found)

    cell = F.struct(F.col(row).cast("string").alias("r"), F.col(col).cast("string").alias("c"),
                    F.col(count).cast("long").alias("n"))
    tables = counts.where(F.col(count) > 0).groupBy(*keys).agg(F.array_sort(F.collect_list(cell)).alias("_cells"))
    blocks = tables.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit((draws - 1) // DRAWS_PER_BLOCK))))
    # An explicit number of partitions keeps adaptive execution from gathering these few small rows in one task.
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = blocks.repartition(parts, *keys, "_block") \
        .withColumn("_hits", hits("_cells.r", "_cells.c", "_cells.n", "_block")) \
        .groupBy(*keys).agg(F.sum("_hits").alias("_hits"),
                            F.first(F.aggregate("_cells.n", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    p = (1 + F.col("_hits")) / F.lit(draws + 1)
    return found.select(*keys, "n", F.lit(draws).cast("long").alias("n_draws"), p.alias("p"),
                        F.sqrt(p * (1 - p) / draws).alias("std_error"))
