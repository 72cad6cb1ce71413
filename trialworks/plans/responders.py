"""Who responds, how soon, and whether a treatment works better for some subjects than for others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialworks.functions.distributions import f_upper_tail, normal_upper_tail
from trialworks.operators.continuous import running_sums
from trialworks.operators.stat_tests import benjamini_hochberg
from trialworks.plans.analysis import BASELINE_VARIABLES, analysis_frame, scale_reliability
from trialworks.plans.cleaning import CHANGE_INPUTS, OUTCOMES, assessments_table, change_table
from trialworks.plans.medication import highest_medication
from trialworks.plans.study import DEFAULT_SETTINGS, StudyInputs, StudySettings
from trialworks.session import checkpoint_dir
from trialworks.sources import tables as T

DAY = 86_400_000_000  # microseconds


def reliable_change(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Subjects per outcome and arm whose change exceeds the questionnaire's measurement error, and the arm's lead over the control.

    The error follows from the scale's reliability and spread at baseline and is the same for all arms. Where either is
    unknown, only the number of subjects is given."""
    change = change_table(spark, data_dir, settings)
    alpha = scale_reliability(spark, data_dir).where("wave = 0").select("outcome", "alpha").distinct()
    limits = change.groupBy("outcome").agg(F.stddev_samp("pre").alias("sd")).join(alpha, "outcome", "left").select(
        "outcome", (1.96 * F.col("sd") * F.sqrt(2 * (1 - F.col("alpha")))).alias("threshold"))
    arms = change.groupBy("outcome", "arm", "delta").agg(F.count(F.lit(1)).alias("c")).join(limits, "outcome").groupBy("outcome", "arm", "threshold").agg(
        F.sum("c").alias("n"), *[F.when(F.col("threshold").isNotNull(), F.sum(F.when(hit, F.col("c")).otherwise(0))).alias(name) for name, hit in (
            ("n_improved", F.col("delta") < -F.col("threshold")), ("n_worse", F.col("delta") > F.col("threshold")))])
    share = F.col("n_improved") / F.col("n")
    arms = arms.withColumns({"q": share, "v": share * (1 - share) / F.col("n")})
    control = arms.where(F.col("arm") == settings.control_arm).select("outcome", F.col("q").alias("q0"), F.col("v").alias("v0"))
    lead = F.when(F.col("arm") != settings.control_arm, F.col("q") - F.col("q0"))
    margin = 1.96 * F.sqrt(F.col("v") + F.col("v0"))
    return arms.join(control, "outcome", "left").select(
        "outcome", "arm", "n", "threshold", "n_improved", (F.col("n") - F.col("n_improved") - F.col("n_worse")).alias("n_unchanged"), "n_worse",
        lead.alias("difference"), (lead - margin).alias("ci_low"), (lead + margin).alias("ci_high"))


def response_times(inputs: StudyInputs, assessments: DataFrame, share: float = 0.5) -> DataFrame:
    """Per subject and outcome, microseconds from baseline to the first score of at most ``share`` of it, or else to the last.

    Assessments without a date are left out, as are subjects without a baseline above 0 or a later assessment."""
    dates = inputs.table(T.QUESTIONNAIRE, ["submission_id", "submitted_at"]).where("submitted_at IS NOT NULL").distinct()
    scores = OUTCOMES[:2]
    # Subtracting stored times keeps the session's time zone out of the days between them.
    start = F.lit("1970-01-01").cast(dates.schema["submitted_at"].dataType)
    at = ((F.col("submitted_at") - start).cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")
    # One row per wave at most, so a subject's visits fit in an array.
    visits = assessments.join(dates, "submission_id").groupBy("email", "arm").agg(F.collect_list(F.struct(
        F.col("wave"), at.alias("at"), *[F.col(name) for _, name in scores])).alias("visits"))
    first = visits.withColumn("base", F.get(F.filter("visits", lambda v: v.wave == 0), 0)).where("base IS NOT NULL")
    later = first.withColumn("later", F.filter("visits", lambda v: v.at > F.col("base.at"))).where(F.size("later") > 0)

    def outcome(label: str, name: str):
        base = F.col("base")[name]
        hits = F.filter("later", lambda v: v[name] <= share * base)
        return F.struct(F.lit(label).alias("outcome"), (base > 0).alias("ill"), (F.size(hits) > 0).alias("responded"),
                        (F.coalesce(F.array_min(hits["at"]), F.array_max(F.col("later.at"))) - F.col("base.at")).alias("time"))

    return later.select("arm", F.inline(F.array(*[outcome(*s) for s in scores]))).where("ill").drop("ill")


def compare_times(times: DataFrame, control: str) -> DataFrame:
    """Median time to response of every arm and its log-rank test against the control, from (outcome, arm, time, responded).

    Times may all differ, so the subjects still at risk are counted by running sums that are spread over tasks."""
    group = ["outcome", "arm"]
    checkpoint_dir(times.sparkSession)
    # Kept, since several steps read it and finding the times anew shuffles all submissions.
    counted = times.groupBy(*group, "time").agg(F.count(F.lit(1)).alias("c"), F.count_if("responded").alias("d")).checkpoint()
    sizes = counted.groupBy(*group).agg(F.sum("c").alias("n"), F.sum("d").alias("n_responded"))
    others = counted.where(F.col("arm") == control).drop("arm").join(sizes.where(F.col("arm") != control).select(*group), "outcome")
    zero = F.lit(0).cast("long")
    both = counted.select(*group, "time", "c", "d", zero.alias("c0"), zero.alias("d0")).unionByName(
        others.select(*group, "time", zero.alias("c"), zero.alias("d"), F.col("c").alias("c0"), F.col("d").alias("d0")))
    both = both.groupBy(*group, "time").agg(*[F.sum(x).alias(x) for x in ("c", "d", "c0", "d0")])
    # Subjects are at risk up to their own time, that time included.
    upto = running_sums(both, group, "time", {"gone": "c", "gone0": "c0"})
    totals = both.groupBy(*group).agg(F.sum("c").alias("n"), F.sum("c0").alias("n0"))
    risk = upto.join(totals, group).where("d + d0 > 0").select(
        *group, "time", "d", (F.col("d") + F.col("d0")).alias("all_d"), (F.col("n") - F.col("gone") + F.col("c")).alias("m"),
        (F.col("n") - F.col("gone") + F.col("c") + F.col("n0") - F.col("gone0") + F.col("c0")).alias("all_m"))
    f, d, m = F.col("m") / F.col("all_m"), F.col("all_d"), F.col("all_m")
    tests = risk.groupBy(*group).agg(F.sum(F.col("d") - d * f).alias("more"),
                                     F.sum(F.when(m > 1, d * f * (1 - f) * (m - d) / F.greatest(m - 1, F.lit(1)))).alias("variance"))
    z = F.when((F.col("arm") != control) & (F.col("variance") > 0), F.col("more") / F.sqrt("variance"))
    # Where all at risk respond nobody is left; exp(-100) stands for that.
    left = F.when(F.col("d") < F.col("m"), F.log(1 - F.col("d") / F.greatest(F.col("m"), F.lit(1)))).otherwise(-100.0)
    curve = running_sums(risk.where("d > 0").select(*group, "time", left.alias("log")), group, "time", {"without": "log"})
    medians = curve.where(F.exp("without") <= 0.5 + 1e-9).groupBy(*group).agg((F.min("time") / F.lit(DAY)).alias("median_days"))
    return sizes.join(medians, group, "left").join(tests.select(*group, z.alias("z")), group, "left").select(
        *group, "n", "n_responded", "median_days", "z", (2 * normal_upper_tail(F.abs("z"))).alias("p"))


def time_to_response(spark: SparkSession, data_dir: str, share: float = 0.5, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """How soon depression and anxiety scores fall to ``share`` of baseline in each arm, compared with the control.

    Subjects who left before responding count as long as they were seen."""
    times = response_times(StudyInputs(spark, data_dir, settings), assessments_table(spark, data_dir, settings), share)
    return compare_times(times, settings.control_arm)


def subgroup_effects(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each arm's mean change against the control's at every level of the baseline characteristics and of medication use.

    The interaction test asks whether the effect differs between the levels; its p-values are adjusted per outcome."""
    inputs = StudyInputs(spark, data_dir, settings)
    subjects = inputs.store(CHANGE_INPUTS).get_or_build("analysis_dataset", lambda: analysis_frame(spark, data_dir, settings))
    subjects = subjects.join(highest_medication(inputs).select("email", F.col("med").cast("string").alias("medication")), "email", "left")
    variables = [*[v.column for v in BASELINE_VARIABLES if not v.continuous], "medication"]
    scores = (("PHQ-9", "phq9"), ("GAD-7", "gad7"), ("UCLA-3", "ucla3"))
    levels = subjects.select("arm", *[(F.col(f"{s}_post") - F.col(f"{s}_pre")).alias(s) for _, s in scores], F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("level")) for v in variables]))).where("level IS NOT NULL")
    long = levels.select("arm", "variable", "level", F.inline(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(s).alias("change")) for o, s in scores])))
    cells = long.groupBy("outcome", "variable", "level", "arm").agg(
        F.count("change").alias("n"), F.avg("change").alias("mean"), (F.var_pop("change") * F.count("change")).alias("squares"))
    control = cells.where(F.col("arm") == settings.control_arm).select(
        "outcome", "variable", "level", F.col("n").alias("n_control"), F.col("mean").alias("mean0"), F.col("squares").alias("squares0"))
    rows = cells.where(F.col("arm").isin(*settings.treated_arms)).join(control, ["outcome", "variable", "level"]).withColumns({
        "effect": F.col("mean") - F.col("mean0"), "w": 1 / (1 / F.col("n") + 1 / F.col("n_control"))})
    test = ["outcome", "arm", "variable"]
    whole = Window.partitionBy(*test)
    rows = rows.withColumn("centre", F.sum(F.col("w") * F.col("effect")).over(whole) / F.sum("w").over(whole))
    tests = rows.groupBy(*test).agg(
        (F.count(F.lit(1)) - 1).alias("df1"), (F.sum(F.col("n") + F.col("n_control")) - 2 * F.count(F.lit(1))).alias("df2"),
        F.sum(F.col("squares") + F.col("squares0")).alias("within"), F.sum(F.col("w") * (F.col("effect") - F.col("centre")) ** 2).alias("between"))
    tests = tests.withColumn("s2", F.try_divide("within", "df2"))
    ratio = F.try_divide(F.col("between"), F.col("df1") * F.col("s2"))
    tests = benjamini_hochberg(tests.withColumn("p_interaction", f_upper_tail(ratio, F.col("df1"), F.col("df2"))), ["outcome"], p="p_interaction")
    return rows.join(tests, test).select(*test, "level", F.col("n").alias("n_arm"), "n_control", "effect",
                                         F.sqrt(F.col("s2") / F.col("w")).alias("std_error"), "p_interaction", "p_adj")
