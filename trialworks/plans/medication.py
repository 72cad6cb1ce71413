"""Intake forms: two column layouts harmonized, and medication use of the analysed cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.text import normalize_email
from trialworks.operators.relational import share_of_total
from trialworks.plans.cleaning import change_table
from trialworks.plans.study import StudyInputs
from trialworks.sources import tables as T

# Form versions of each intake layout and the columns holding medication use
# and treatment start in that layout.
INTAKE_LAYOUTS = (
    ((1, 2), "data_usa_medicacao", "data_iniciou_trat"),
    ((3, 4), "data_phq9_usa_medicacao", "data_phq9_iniciou_trat"),
)


def harmonized_forms(inputs: StudyInputs) -> DataFrame:
    """One row per intake form: form_id, form_version, email, med, trat. Fails on an unknown version."""
    cols = ["form_id", "form_version", "data_email_participante"]
    for _, med, trat in INTAKE_LAYOUTS:
        cols += [med, trat]
    df = inputs.table(T.INTAKE, cols)
    med_expr, trat_expr = None, None
    for versions, med, trat in INTAKE_LAYOUTS:
        cond = F.col("form_version").isin(list(versions))
        med_expr = F.when(cond, F.col(med)) if med_expr is None else med_expr.when(cond, F.col(med))
        trat_expr = F.when(cond, F.col(trat)) if trat_expr is None else trat_expr.when(cond, F.col(trat))
    known = F.lit(False)
    for versions, _, _ in INTAKE_LAYOUTS:
        known = known | F.col("form_version").isin(list(versions))
    fail = F.raise_error(F.concat(F.lit("intake form version fits no layout: "),
                                  F.coalesce(F.col("form_version").cast("string"), F.lit("NULL"))))
    checked = F.when(known, F.lit(True)).otherwise(fail.cast("boolean"))
    return df.filter(checked).select(
        "form_id", "form_version", normalize_email("data_email_participante").alias("email"),
        med_expr.cast("int").alias("med"), trat_expr.cast("int").alias("trat"))


def harmonize_intake_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map both intake layouts to (e-mail, medication use, treatment started)."""
    return harmonized_forms(StudyInputs(spark, data_dir))


def highest_medication(inputs: StudyInputs) -> DataFrame:
    forms = harmonized_forms(inputs).filter(F.col("email").isNotNull())
    return forms.groupBy("email").agg(F.max("med").alias("med"))


def medication_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each analysed subject's highest medication-use code over all forms."""
    inputs = StudyInputs(spark, data_dir)
    cohort = change_table(spark, data_dir).select("email").distinct()
    joined = cohort.join(highest_medication(inputs), "email", "left")
    counts = joined.groupBy("med").agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, "n", name="pct")


def medication_use_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medication-use distribution of analysed subjects per arm."""
    inputs = StudyInputs(spark, data_dir)
    cohort = change_table(spark, data_dir).select("email", "arm").distinct()
    joined = cohort.join(highest_medication(inputs), "email", "left")
    counts = joined.groupBy("arm", "med").agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, "n", ["arm"], name="pct")
