"""Regression models of the trial: effects over all waves and predictors of dropping out.

Subjects are reduced to counted patterns in one pass; scores have few values and waves are few, so the patterns number
in the thousands at most, whatever the number of subjects, and the fit runs on them.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.scoring import INSTRUMENTS
from trialworks.operators.estimation import VisitPattern, fit_counted_logistic, fit_random_intercept, two_sided_normal_p
from trialworks.plans.cleaning import OUTCOMES, assessments_table, best_per_wave
from trialworks.plans.study import DEFAULT_SETTINGS, StudyInputs, StudySettings

WAVES = (0, 1, 2, 3)


def visit_patterns(assessments: DataFrame, waves: tuple[int, ...] = WAVES) -> DataFrame:
    """Sums per outcome, arm and set of waves seen, from one row per subject and wave."""
    scores = [F.max(F.when(F.col("wave") == w, F.col(name))).alias(f"{name}_{w}") for _, name in OUTCOMES for w in waves]
    subjects = assessments.groupBy("email", "arm").agg(*scores)
    long = subjects.select("arm", F.inline(F.array(*[
        F.struct(F.lit(label).alias("outcome"), F.array(*[F.col(f"{name}_{w}").cast("long") for w in waves]).alias("scores"))
        for label, name in OUTCOMES])))
    seen = sum(F.when(F.col("scores")[i].isNotNull(), 1 << i).otherwise(0) for i in range(len(waves)))
    score = [F.coalesce(F.col("scores")[i], F.lit(0)) for i in range(len(waves))]
    total = sum(score[1:], score[0])
    return long.withColumn("seen", seen).where("seen > 0").groupBy("outcome", "arm", "seen").agg(
        F.count(F.lit(1)).alias("subjects"), *[F.sum(s).alias(f"sum_{w}") for w, s in zip(waves, score)],
        F.sum(sum((s * s for s in score[1:]), score[0] * score[0])).alias("squares"), F.sum(total * total).alias("squared_totals"))


def repeated_measures_effects(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each arm's change from baseline to every follow-up wave against the control's, from all waves at once.

    A subject who missed waves still counts with the others. Negative estimates favour the arm."""
    patterns: dict[str, list[VisitPattern]] = {}
    for r in visit_patterns(assessments_table(spark, data_dir, settings)).collect():
        waves = tuple(w for i, w in enumerate(WAVES) if r["seen"] >> i & 1)
        patterns.setdefault(r["outcome"], []).append(VisitPattern(
            r["arm"], waves, r["subjects"], tuple(r[f"sum_{w}"] for w in waves), r["squares"], r["squared_totals"]))
    rows = []
    for outcome, own in sorted(patterns.items()):
        fit, n = fit_random_intercept(own), sum(p.subjects * len(p.visits) for p in own)
        for arm in settings.treated_arms:
            for wave in WAVES[1:]:
                treated, control = (fit.change(a, WAVES[0], wave) for a in (arm, settings.control_arm))
                estimate = error = p = None
                if treated and control:
                    estimate = treated[0] - control[0]
                    if fit.residual_sd:
                        error = math.sqrt(treated[1] + control[1])
                        p = two_sided_normal_p(estimate / error)
                rows.append((outcome, arm, wave, n, estimate, error, p, fit.subject_sd, fit.residual_sd))
    return spark.createDataFrame(rows, "outcome string, arm string, wave int, n long, estimate double, std_error double, p double, "
                                       "subject_sd double, residual_sd double")


def dropout_patterns(inputs: StudyInputs) -> DataFrame:
    """Subjects and dropouts per arm and baseline totals, over everyone with a complete baseline."""
    scores = [inst.name for inst in INSTRUMENTS]
    first = [F.max(F.when(F.col("wave") == WAVES[0], F.col(s))).alias(s) for s in scores]
    subjects = best_per_wave(inputs).groupBy("email").agg(*first, F.count_if(F.col("wave") == WAVES[-1]).alias("stayed"))
    return subjects.where(F.col(scores[0]).isNotNull()).join(inputs.arm_of_subject(), "email").groupBy("arm", *scores).agg(
        F.count(F.lit(1)).alias("subjects"), F.count_if(F.col("stayed") == 0).alias("dropped"))


def attrition_predictors(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Logistic regression of dropping out before the last wave on arm and baseline totals; the control arm is the reference.

    Where the data have no unique finite maximum, for example because an arm lost nobody, the estimates are NULL."""
    arms, scores = sorted(settings.treated_arms), [inst.name for inst in INSTRUMENTS]
    counted = dropout_patterns(StudyInputs(spark, data_dir, settings)).collect()
    features = np.array([[1, *[r["arm"] == a for a in arms], *[r[s] for s in scores]] for r in counted], float).reshape(len(counted), -1)
    subjects, dropped = (np.array([r[c] for r in counted], float) for c in ("subjects", "dropped"))
    fit = fit_counted_logistic(features, subjects, dropped)
    rows = []
    for i, term in enumerate(["intercept", *arms, *scores]):
        found = (None,) * 4
        if fit is not None:
            estimate, error = float(fit[0][i]), float(fit[1][i])
            found = estimate, error, math.exp(estimate), two_sided_normal_p(estimate / error)
        rows.append((term, int(subjects.sum()), int(dropped.sum()), *found))
    return spark.createDataFrame(rows, "term string, n long, n_dropped long, estimate double, std_error double, odds_ratio double, p double")
