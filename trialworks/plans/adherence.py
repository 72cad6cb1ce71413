"""App usage and group-session attendance against the adherence rules.

Usage records are reduced to one value per subject and month by a maximum
(repeated export records are alternative readings, not increments), then
laid out as one row per subject with a column per declared month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.recode import sentinel_to_null
from trialworks.functions.scoring import all_periods_active, row_sum_skip_nulls
from trialworks.functions.text import normalize_email
from trialworks.operators.relational import share_of_total
from trialworks.plans.cleaning import change_table
from trialworks.plans.study import DEFAULT_SETTINGS, StudyInputs, StudySettings
from trialworks.sources import tables as T

USAGE_COUNTERS = ["n_of_logins", "n_of_sessions", "n_of_exercises", "n_of_journal_entries"]
USAGE_MONTHS = (1, 2, 3)
UNKNOWN_ABSENCES = 99
MAX_ABSENCES = 4
# Sessions of the group-therapy programme: the largest meaningful absence count.
THERAPY_SESSIONS = 12


def usage_records(inputs: StudyInputs) -> DataFrame:
    """Usage records with normalized e-mail and total interactions (counters summed, NULL as 0)."""
    df = inputs.table(T.APP_USAGE, ["email", "wave", *USAGE_COUNTERS])
    return df.select(normalize_email("email").alias("email"), "wave",
                     row_sum_skip_nulls(USAGE_COUNTERS).alias("interactions")) \
        .filter(F.col("email").isNotNull())


def usage_by_wave_frame(inputs: StudyInputs, months: tuple[int, ...] = USAGE_MONTHS) -> DataFrame:
    monthly = usage_records(inputs).groupBy("email", "wave").agg(F.max("interactions").alias("v"))
    cols = [F.max(F.when(F.col("wave") == m, F.col("v"))).cast("long").alias(f"w{m}") for m in months]
    wide = monthly.groupBy("email").agg(*cols)
    return wide.withColumn("adhered", all_periods_active([f"w{m}" for m in months]))


def usage_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly app interactions per subject and whether every month was active."""
    return usage_by_wave_frame(StudyInputs(spark, data_dir))


def usage_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject-months with several usage records and what taking the maximum discards."""
    rec = usage_records(StudyInputs(spark, data_dir))
    agg = rec.groupBy("email", "wave").agg(
        F.count(F.lit(1)).alias("n_records"), F.max("interactions").alias("max_interactions"),
        F.sum("interactions").alias("sum_interactions"),
        F.count_distinct("interactions").alias("n_distinct_values"))
    return agg.filter(F.col("n_records") >= 2).select(
        "email", F.col("wave").cast("int"), "n_records", F.col("max_interactions").cast("long"),
        F.col("sum_interactions").cast("long"), "n_distinct_values")


def arm_cohort(spark: SparkSession, data_dir: str, arm: str | None = None) -> DataFrame:
    """Distinct analysed subjects (e-mail, arm) of the change table, optionally one arm."""
    c = change_table(spark, data_dir).select("email", "arm").distinct()
    return c.filter(F.col("arm") == arm) if arm else c


def app_adherence(spark: SparkSession, data_dir: str, arm: str = "App") -> DataFrame:
    """App-arm subjects by adherence: true, false, or NULL (unknown or no usage records)."""
    usage = usage_by_wave_frame(StudyInputs(spark, data_dir)).select("email", "adhered")
    cohort = arm_cohort(spark, data_dir, arm).join(usage, "email", "left")
    return cohort.groupBy("adhered").agg(F.count(F.lit(1)).alias("n"))


def usage_summary(spark: SparkSession, data_dir: str, arm: str = "App") -> DataFrame:
    """Mean, SD, min and max of monthly and total usage among adherent subjects of the arm."""
    usage = usage_by_wave_frame(StudyInputs(spark, data_dir)).filter(F.col("adhered"))
    subjects = arm_cohort(spark, data_dir, arm).join(usage, "email")
    subjects = subjects.withColumn("total", F.col("w1") + F.col("w2") + F.col("w3"))
    measures = ["w1", "w2", "w3", "total"]
    stats = []
    for m in measures:
        stats += [F.count(m).alias(f"{m}_n"), F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_sd"),
                  F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max")]
    one = subjects.agg(*stats)
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_n").alias("n"),
                              F.col(f"{m}_mean").alias("mean"), F.col(f"{m}_sd").alias("sd"),
                              F.col(f"{m}_min").cast("long").alias("min"),
                              F.col(f"{m}_max").cast("long").alias("max")) for m in measures])
    return one.select(F.inline(rows))


def absences_by_subject(inputs: StudyInputs) -> DataFrame:
    """Smallest known absence count per normalized e-mail (99 means unknown)."""
    df = inputs.table(T.ABSENCES, ["email", "faltas"])
    df = df.select(normalize_email("email").alias("email"),
                   sentinel_to_null("faltas", UNKNOWN_ABSENCES).alias("faltas"))
    return df.filter(F.col("email").isNotNull()).groupBy("email").agg(F.min("faltas").alias("faltas"))


def attendance_adherence(spark: SparkSession, data_dir: str, arm: str = "GCBT",
                         max_absences: int = MAX_ABSENCES) -> DataFrame:
    """Share of therapy-arm subjects who missed at most ``max_absences`` sessions."""
    inputs = StudyInputs(spark, data_dir)
    cohort = arm_cohort(spark, data_dir, arm).join(absences_by_subject(inputs), "email", "left")
    counts = cohort.groupBy((F.col("faltas") <= max_absences).alias("met_criteria")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, "n", name="perc")


def attendance_by_session_count(spark: SparkSession, data_dir: str, arm: str = "GCBT",
                                sessions: int = THERAPY_SESSIONS) -> DataFrame:
    """The attendance rule at every threshold: per ``max_absences`` from 0 to ``sessions``, how many
    therapy-arm subjects missed at most that many sessions, more, or an unknown number.

    Subjects are counted once per absence count (at most ``sessions`` + 2 groups); only those
    counts are expanded over the thresholds, so the work does not grow with the thresholds."""
    inputs = StudyInputs(spark, data_dir)
    cohort = arm_cohort(spark, data_dir, arm).join(absences_by_subject(inputs), "email", "left")
    per_count = cohort.groupBy("faltas").agg(F.count(F.lit(1)).alias("n"))
    expanded = per_count.withColumn("max_absences", F.explode(F.sequence(F.lit(0), F.lit(sessions))))

    def total(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    out = expanded.groupBy("max_absences").agg(
        total(F.col("faltas") <= F.col("max_absences")).alias("n_met"),
        total(F.col("faltas") > F.col("max_absences")).alias("n_not_met"),
        total(F.col("faltas").isNull()).alias("n_unknown"),
        F.sum("n").cast("long").alias("n_subjects"))
    return out.select(F.col("max_absences").cast("int"), "n_met", "n_not_met", "n_unknown", "n_subjects",
                      F.try_divide(F.col("n_met"), F.col("n_subjects").cast("double")).alias("perc_met"))


def absence_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the attendance sheet per absence count, the unknown code as NULL."""
    df = StudyInputs(spark, data_dir).table(T.ABSENCES, ["faltas"])
    counts = df.groupBy(sentinel_to_null("faltas", UNKNOWN_ABSENCES).cast("int").alias("faltas")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, "n", name="share")



def adherence_adjusted_effects(spark: SparkSession, data_dir: str, max_absences: int = MAX_ABSENCES,
                               settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each treatment's effect among the subjects who adhered to it, with random assignment as the instrument.

    The difference between all subjects of an arm and the control is divided by the share that adhered: an app user
    active in every month, or a therapy subject who missed at most ``max_absences`` sessions. Unknown adherence counts
    as none. Everything follows from one aggregate of means, variances and a covariance per outcome and arm."""
    inputs = StudyInputs(spark, data_dir, settings)
    usage = usage_by_wave_frame(inputs).select("email", F.col("adhered").alias("used"))
    attended = absences_by_subject(inputs).select("email", (F.col("faltas") <= max_absences).alias("attended"))
    adhered = F.when(F.col("arm") == "App", F.col("used")).when(F.col("arm") == "GCBT", F.col("attended"))
    change = change_table(spark, data_dir, settings).join(usage, "email", "left").join(attended, "email", "left") \
        .select("outcome", "arm", F.col("delta").cast("double").alias("delta"), F.coalesce(adhered, F.lit(False)).cast("double").alias("a"))
    sums = change.groupBy("outcome", "arm").agg(
        F.count(F.lit(1)).alias("n"), F.sum("a").cast("long").alias("n_adhered"), F.avg("delta").alias("mean"),
        F.var_samp("delta").alias("var"), F.var_samp("a").alias("var_a"), F.covar_samp("delta", "a").alias("cov"))
    control = sums.where(F.col("arm") == settings.control_arm).select(
        "outcome", F.col("n").alias("control_n"), F.col("mean").alias("control_mean"), F.col("var").alias("control_var"))
    out = sums.where(F.col("arm") != settings.control_arm).join(control, "outcome", "left") \
        .withColumn("itt", F.col("mean") - F.col("control_mean")).withColumn("s", F.col("n_adhered") / F.col("n")) \
        .withColumn("effect", F.try_divide("itt", "s"))
    # Variance of what is left of the change once the effect is taken off the subjects who adhered.
    rest = F.greatest(F.col("var") + F.col("effect") ** 2 * F.col("var_a") - 2 * F.col("effect") * F.col("cov"), F.lit(0.0))
    enough = (F.col("n") > 1) & (F.col("control_n") > 1)
    error = F.when(enough, F.try_divide(F.sqrt(rest / F.col("n") + F.col("control_var") / F.col("control_n")), F.col("s")))
    out = out.withColumn("std_error", F.when(F.col("effect").isNotNull(), error))
    return out.select("outcome", "arm", "n", "n_adhered", "itt", "effect", "std_error",
                      (F.col("effect") - 1.96 * F.col("std_error")).alias("ci_low"), (F.col("effect") + 1.96 * F.col("std_error")).alias("ci_high"))
