"""Between-arm tests of the change table: treatment effects, pairwise and rank tests, normality.

Every job reads the stored change table (one row per subject and outcome)
and reduces it to moments or value histograms per outcome and arm before
any test arithmetic, so the work is a handful of small aggregates however
many subjects there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.operators.stat_tests import (benjamini_hochberg, kruskal_wallis, moments,
                                             rank_sum_vs_reference, shapiro_wilk, welch_p,
                                             welch_statistic)
from trialworks.plans.cleaning import change_table
from trialworks.plans.study import DEFAULT_SETTINGS, StudySettings

# Outcome and arm pairs compared with the rank-sum test instead of Welch's t,
# because the arm's change failed the normality screen.
RANK_SUM_OVERRIDES = (("UCLA-3", "App"),)

EFFECT_COLUMNS = ["outcome", "arm", "method", "statistic", "df", "p", "p_adj"]


def welch_vs_control(change: DataFrame, control: str, value: str = "delta",
                     alternative: str = "greater", require_variance: bool = True) -> DataFrame:
    """Welch test of the control (x) against every other arm (y) per outcome; NULL where the control has no values."""
    m = moments(change, ["outcome", "arm"], value)
    x = m.filter(F.col("arm") == control).select(
        "outcome", F.col("n").alias("nx"), F.col("mean").alias("mx"), F.col("var").alias("vx"))
    y = m.filter(F.col("arm") != control).select(
        "outcome", "arm", F.col("n").alias("ny"), F.col("mean").alias("my"), F.col("var").alias("vy"))
    both = y.join(x, "outcome", "left")
    t, dfree = welch_statistic(F.col("mx"), F.col("vx"), F.col("nx"), F.col("my"), F.col("vy"), F.col("ny"),
                               require_both_variances=require_variance)
    both = both.select("outcome", "arm", t.alias("statistic"), dfree.alias("df"))
    return both.withColumn("p", welch_p(F.col("statistic"), F.col("df"), alternative))


def rank_sum_rows(change: DataFrame, control: str, value: str = "delta") -> DataFrame:
    return rank_sum_vs_reference(change, ["outcome"], "arm", value, control, "greater")


def rank_sum_effects(change: DataFrame, control: str, value: str = "delta", require_variance: bool = True) -> DataFrame:
    """Rank-sum rows in the layout of the effect tables, one for every outcome and arm but the control.

    With ``require_variance`` a sample that is missing, has under two values or does not vary gives NULL statistic and p;
    otherwise the values of ``rank_sum_rows`` stay as they are."""
    m = moments(change, ["outcome", "arm"], value).withColumn("varies", (F.col("n") >= 2) & (F.col("var") > 0))
    arms = m.filter(F.col("arm") != control).select("outcome", "arm", "varies")
    against = m.filter(F.col("arm") == control).select("outcome", F.col("varies").alias("control_varies"))
    tested = F.col("varies") & F.col("control_varies") if require_variance else F.lit(True)
    return arms.join(against, "outcome", "left").join(rank_sum_rows(change, control, value), ["outcome", "arm"], "left").select(
        "outcome", "arm", F.lit("rank-sum").alias("method"), F.when(tested, F.col("w")).alias("statistic"),
        F.lit(None).cast("double").alias("df"), F.when(tested, F.col("p")).alias("p"))


def _is_override(overrides: Sequence[tuple[str, str]]):
    cond = F.lit(False)
    for outcome, arm in overrides:
        cond = cond | ((F.col("outcome") == outcome) & (F.col("arm") == arm))
    return cond


def treatment_effects_from(change: DataFrame, settings: StudySettings = DEFAULT_SETTINGS,
                           overrides: Sequence[tuple[str, str]] = RANK_SUM_OVERRIDES) -> DataFrame:
    """Each arm's change against the control per outcome, one-sided, BH within outcome."""
    control = settings.control_arm
    welch = welch_vs_control(change, control).filter(~_is_override(overrides)) \
        .select("outcome", "arm", F.lit("Welch").alias("method"), "statistic", "df", "p")
    ranks = rank_sum_effects(change, control).filter(_is_override(overrides))
    return benjamini_hochberg(welch.unionByName(ranks), ["outcome"]).select(*EFFECT_COLUMNS)


def treatment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did each treatment arm reduce symptoms more than the waiting list? One row per outcome and arm."""
    return treatment_effects_from(change_table(spark, data_dir))


def fdr_adjusted_test_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch and rank-sum rows of every outcome and arm against the control, adjusted as one family."""
    change = change_table(spark, data_dir)
    control = DEFAULT_SETTINGS.control_arm
    welch = welch_vs_control(change, control).select(
        "outcome", "arm", F.lit("Welch").alias("method"), "statistic", "df", "p")
    ranks = rank_sum_effects(change, control, require_variance=False)
    return benjamini_hochberg(welch.unionByName(ranks), []).select(
        "outcome", "arm", "method", "statistic", "df", "p", "p_adj")


def welch_pairwise_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided Welch tests of change between every pair of arms, BH within outcome."""
    m = moments(change_table(spark, data_dir), ["outcome", "arm"], "delta")
    a = m.select("outcome", F.col("arm").alias("arm_a"), F.col("n").alias("n_a"),
                 F.col("mean").alias("mean_a"), F.col("var").alias("var_a"))
    b = m.select("outcome", F.col("arm").alias("arm_b"), F.col("n").alias("n_b"),
                 F.col("mean").alias("mean_b"), F.col("var").alias("var_b"))
    # Both sides hold one row per outcome and arm; the pair condition is evaluated within outcome.
    pairs = a.join(b, "outcome").filter(F.col("arm_a") < F.col("arm_b"))
    t, dfree = welch_statistic(F.col("mean_a"), F.col("var_a"), F.col("n_a"),
                               F.col("mean_b"), F.col("var_b"), F.col("n_b"))
    pairs = pairs.withColumn("t", t).withColumn("df", dfree)
    pairs = pairs.withColumn("p", welch_p(F.col("t"), F.col("df"), "two-sided"))
    out = benjamini_hochberg(pairs, ["outcome"])
    return out.select("outcome", "arm_a", "arm_b", "n_a", "n_b", "mean_a", "mean_b", "t", "df", "p", "p_adj")


def rank_sum_vs_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilcoxon-Mann-Whitney test of each arm's change against the control (alternative greater)."""
    out = rank_sum_rows(change_table(spark, data_dir), DEFAULT_SETTINGS.control_arm)
    return out.select("outcome", "arm", "n_control", "n_arm", "w", "z", "p")


def kruskal_wallis_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis test of change across all arms per outcome."""
    return kruskal_wallis(change_table(spark, data_dir), ["outcome"], "arm", "delta")


def baseline_score_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis test of baseline scores across arms per outcome (randomization check)."""
    return kruskal_wallis(change_table(spark, data_dir), ["outcome"], "arm", "pre")


def pre_post_values(change: DataFrame) -> DataFrame:
    """Change table in long form: one value per subject, outcome and time ('pre' or 'post')."""
    return change.select("email", "arm", "outcome", F.inline(F.array(
        F.struct(F.lit("pre").alias("time"), F.col("pre").alias("value")),
        F.struct(F.lit("post").alias("time"), F.col("post").alias("value")))))


def normality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test of baseline and last scores per arm, outcome and time."""
    values = pre_post_values(change_table(spark, data_dir))
    sw = shapiro_wilk(values, ["arm", "outcome", "time"], "value")
    return sw.select("arm", "outcome", "time", "n", "w", "p", (F.col("p") > 0.05).alias("normal"))


def normality_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test of the change scores per arm and outcome."""
    sw = shapiro_wilk(change_table(spark, data_dir), ["arm", "outcome"], "delta")
    return sw.select("arm", "outcome", "n", "w", "p", (F.col("p") > 0.05).alias("normal"))
