"""End-to-end job: raw exports to treatment effects, writing every intermediate table.

Stages, each written to its own folder of one run directory:

1. ``submissions``: distinct submissions, labelled and scored.
2. ``quarantine``: submissions that cannot enter scoring, with reasons.
3. ``assessments``: most severe complete submission per subject and wave.
4. ``pre_post_change``: baseline, last wave and change (partitioned by outcome).
5. ``treatment_effects``: the test rows.

Every stage reads the table the previous stage wrote, so lineage is cut at
each boundary and a lost executor only recomputes the current stage. A stage
whose ``_SUCCESS`` marker exists is skipped, so a stopped run started again
finishes the remaining stages and a finished run changes nothing; an
overwrite replaces a half-written stage, so no row is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.plans.cleaning import (CHANGE_INPUTS, assessments_frame, change_frame, quarantine_frame,
                                       score_submissions)
from trialworks.plans.effects import treatment_effects_from
from trialworks.plans.study import StudyInputs
from trialworks.sources.store import TableStore


def _stage(store: TableStore, name: str, build: Callable[[], DataFrame],
           partition_by: list[str] | None = None) -> DataFrame:
    return store.get_or_build(name, build, partition_by)


def run_pipeline(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    inputs = StudyInputs(spark, data_dir)
    _stage(store, "submissions", lambda: score_submissions(spark, data_dir))
    _stage(store, "quarantine", lambda: quarantine_frame(inputs))
    assessments = _stage(store, "assessments", lambda: assessments_frame(inputs))
    change = _stage(store, "pre_post_change", lambda: change_frame(assessments, inputs), ["outcome"])
    change = change.select("email", "arm", "outcome", "pre", "post", "delta", "last_wave")
    effects = _stage(store, "treatment_effects", lambda: treatment_effects_from(change))
    return effects.select("outcome", "arm", "method", "statistic", "df", "p", "p_adj")


def treatment_effects_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment effects computed in one resumable run from the raw tables."""
    inputs = StudyInputs(spark, data_dir)
    base = inputs.store(CHANGE_INPUTS, extra="pipeline")
    store = TableStore(spark, f"{base.scope}/pipeline", base.root)
    return run_pipeline(spark, data_dir, store).withColumn("statistic", F.col("statistic").cast("double"))
