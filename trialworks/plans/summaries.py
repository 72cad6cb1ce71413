"""Descriptive tables and the numbers behind the trial's figures.

Outcome summaries, box-plot statistics, violin and ridge densities read the
stored change table or the stored assessments; every summary is an
aggregate per small group (outcome, time or wave, arm).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.operators.continuous import binned_density, running_sums
from trialworks.operators.stat_tests import kruskal_wallis, rank_sum_vs_reference
from trialworks.operators.summaries import (boxplot_stats, even_grid, group_bandwidths, kernel_density,
                                            median_quartiles)
from trialworks.plans.cleaning import OUTCOMES, assessments_long, assessments_table, change_table
from trialworks.plans.effects import pre_post_values
from trialworks.plans.study import DEFAULT_SETTINGS, StudyInputs
from trialworks.session import checkpoint_dir
from trialworks.sources import tables as T

# Axis limits of the published box and violin plots; values outside are dropped.
AXIS_LOW, AXIS_HIGH = 0, 30


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and quartiles of each outcome by arm, at baseline ('pre') and last wave ('post')."""
    values = pre_post_values(change_table(spark, data_dir))
    out = median_quartiles(values, ["outcome", "time", "arm"], "value")
    return out.select("outcome", "time", "arm", "n", "median", "q1", "q3")


def outcome_summary_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and quartiles of each cleaned score per arm at every wave."""
    out = median_quartiles(assessments_long(spark, data_dir), ["outcome", "wave", "arm"], "score")
    return out.select("outcome", "wave", "arm", "n", "median", "q1", "q3")


def approx_outcome_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error about 1 / accuracy of n) for very large groups."""
    long = assessments_long(spark, data_dir)
    q = F.percentile_approx(F.col("score").cast("double"), [0.25, 0.5, 0.75], accuracy)
    agg = long.groupBy("outcome", "wave", "arm").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("outcome", "wave", "arm", "n", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def outcome_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of each outcome by time and arm within the axis limits."""
    values = pre_post_values(change_table(spark, data_dir))
    return boxplot_stats(values, ["outcome", "time", "arm"], "value", AXIS_LOW, AXIS_HIGH)


def outcome_violin_density(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    """Kernel density per outcome, time and arm over each group's own range (violin plot data)."""
    keys = ["outcome", "time", "arm"]
    values = pre_post_values(change_table(spark, data_dir))
    values = values.filter(F.col("value").between(AXIS_LOW, AXIS_HIGH))
    bw = group_bandwidths(values, keys, "value")
    grid = even_grid(bw, F.col("lo"), F.col("hi"), points).select(*keys, "point", "x", "bandwidth",
                                                                 "n_distinct")
    dens = kernel_density(values, keys, "value", grid.drop("n_distinct"))
    dens = dens.join(grid.select(*keys, "point", "n_distinct"), keys + ["point"])
    return dens.select(*keys, F.col("point").cast("int"), "x",
                       F.when(F.col("n_distinct") > 1, F.col("density")).alias("density"), "bandwidth")


def change_ridge_density(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    """Densities of change per arm within each outcome on a shared bandwidth and grid (ridge plot)."""
    change = change_table(spark, data_dir)
    bw = group_bandwidths(change, ["outcome", "arm"], "delta")
    shared = bw.groupBy("outcome").agg(F.avg("bandwidth").alias("bandwidth"), F.min("lo").alias("lo"),
                                       F.max("hi").alias("hi"))
    grid = even_grid(shared, F.col("lo") - 3 * F.col("bandwidth"), F.col("hi") + 3 * F.col("bandwidth"), points)
    grid = grid.select("outcome", "point", "x", "bandwidth")
    dens = kernel_density(change, ["outcome", "arm"], "delta", grid, grid_keys=["outcome"])
    return dens.select("outcome", "arm", F.col("point").cast("int"), "x", "density", "bandwidth")


def time_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's mean score per outcome over the time between its first and last assessment.

    The mean is the area under the straight lines that join the scores, divided by the time they span. Assessments count
    at the time their form was filled in; those without one are left out, and of several at one time the latest wave
    counts. A subject needs two times."""
    assessments = assessments_table(spark, data_dir)
    filled = StudyInputs(spark, data_dir).table(T.QUESTIONNAIRE, ["submission_id", "submitted_at"]) \
        .where(F.col("submitted_at").isNotNull()).join(assessments, "submission_id").distinct()
    names = [name for _, name in OUTCOMES]
    row = F.struct(F.unix_micros(F.col("submitted_at").cast("timestamp")).alias("at"), "wave", *names)
    # A subject has one row for each wave, so its list is short.
    subjects = filled.groupBy("email", "arm").agg(F.array_sort(F.collect_list(row)).alias("s"))
    alone = F.filter("s", lambda x, i: F.coalesce(F.get("s", i + 1)["at"] != x["at"], F.lit(True)))
    subjects = subjects.withColumn("s", alone).where(F.size("s") > 1)
    steps = F.sequence(F.lit(1), F.size("s") - 1)

    def mean(name: str) -> Column:
        area = F.transform(steps, lambda i: (F.get("s", i)["at"] - F.get("s", i - 1)["at"]) * (F.get("s", i)[name] + F.get("s", i - 1)[name]) / 2.0)
        return F.aggregate(area, F.lit(0.0), lambda a, b: a + b) / (F.element_at("s", -1)["at"] - F.element_at("s", 1)["at"])

    return subjects.select("email", "arm", F.inline(F.array(*[
        F.struct(F.lit(label).alias("outcome"), mean(name).alias("score")) for label, name in OUTCOMES])))


def violin_density_binned(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    """Density of the subjects' time-weighted mean scores per outcome and arm, a continuous outcome."""
    checkpoint_dir(spark)
    scores = time_weighted_scores(spark, data_dir).checkpoint()
    density = binned_density(scores, ["outcome", "arm"], "score", points)
    return density.withColumn("point", F.col("point").cast("int"))


def mean_score_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the arms differ in how severe symptoms were over the whole trial, and not only at its end?

    Rank tests of the subjects' time-weighted mean scores, a continuous outcome whose ranks are spread over tasks: per
    outcome a Kruskal-Wallis row over all arms (arm is null, statistic H), and for each treated arm a rank-sum row of the
    control against it (statistic W, alternative greater)."""
    checkpoint_dir(spark)
    scores = time_weighted_scores(spark, data_dir).checkpoint()
    overall = kruskal_wallis(scores, ["outcome"], "arm", "score", running_sums).select(
        "outcome", F.lit(None).cast("string").alias("arm"), F.lit("Kruskal-Wallis").alias("method"), "n", F.col("h").alias("statistic"), "p")
    arms = rank_sum_vs_reference(scores, ["outcome"], "arm", "score", DEFAULT_SETTINGS.control_arm, "greater", sums=running_sums).select(
        "outcome", "arm", F.lit("rank-sum").alias("method"), (F.col("n_control") + F.col("n_arm")).alias("n"), F.col("w").alias("statistic"), "p")
    return overall.unionByName(arms)
