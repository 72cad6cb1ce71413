"""Merge newly received submissions into stored assessment and change tables.

State kept between runs, one version folder per run:

* ``wave_best``: the most severe complete submission per (subject, wave),
  whatever the subject's arm. Merging an increment is a ``max(struct)``
  aggregate over old and new rows, so repeating an increment changes nothing.
* ``subjects``: each subject's resolved arm and whether it has a birth year,
  as used by the stored tables.
* ``assessments`` and ``pre_post_change``: the published tables.

A run reads the version of the newest ``CURRENT.v`` marker, writes the next
version and only then moves the pointer, so a run stopped at any point
leaves the previous version in place and is simply run again. Subjects are
recomputed when the increment changes one of their kept (subject, wave) rows
or when their arm or birth-year status changed; all other rows are carried
over unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.operators.relational import filter_group_size
from trialworks.plans.cleaning import birth_year_keys, change_frame, most_severe
from trialworks.plans.study import DEFAULT_SETTINGS, StudyInputs, StudySettings
from trialworks.sources import tables as T
from trialworks.sources.store import hadoop_path

BEST_COLUMNS = ["email", "wave", "submission_id", "phq", "gad", "ucla"]
# Received-at cut-off that splits the rows already processed from the increment
# when a store is first built from the tables.
DEFAULT_CUTOFF = "2023-10-01 00:00:00"


def _read_pointer(spark: SparkSession, store_dir: str) -> int | None:
    """The newest published version: the highest number among the markers."""
    fs, folder = hadoop_path(spark, store_dir)
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "CURRENT.v*"))
    return max((int(f.getPath().getName().removeprefix("CURRENT.v")) for f in found or []), default=None)


def _write_pointer(spark: SparkSession, store_dir: str, version: int) -> None:
    """Publish ``version`` by an empty marker of its own; nothing is replaced, so a stop at any point loses nothing."""
    fs, marker = hadoop_path(spark, f"{store_dir}/CURRENT.v{version}")
    fs.create(marker, True).close()


def best_of(rows: DataFrame) -> DataFrame:
    return most_severe(rows, ["email", "wave"])


def complete_scored(inputs: StudyInputs, received_from: str | None, received_before: str | None) -> DataFrame:
    rows = inputs.scored_rows(extra=["received_at"])
    if received_from is not None:
        rows = rows.filter(F.col("received_at") >= F.lit(received_from).cast("timestamp_ntz"))
    if received_before is not None:
        rows = rows.filter(F.col("received_at") < F.lit(received_before).cast("timestamp_ntz"))
    return rows.filter(F.col("email").isNotNull() & F.col("wave").isNotNull() & F.col("phq").isNotNull()
                       & F.col("gad").isNotNull() & F.col("ucla").isNotNull())


def subject_state(inputs: StudyInputs, emails: DataFrame) -> DataFrame:
    """Resolved arm and birth-year flag of the given subjects."""
    arms = inputs.arm_of_subject()
    births = birth_year_keys(inputs).withColumn("has_birth", F.lit(True))
    return emails.join(arms, "email", "left").join(births, "email", "left") \
        .select("email", "arm", F.coalesce(F.col("has_birth"), F.lit(False)).alias("has_birth"))


def refresh_assessments(spark: SparkSession, data_dir: str, store_dir: str,
                        received_from: str | None = None, received_before: str | None = None,
                        settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Apply the submissions received in [received_from, received_before) and return the change table."""
    inputs = StudyInputs(spark, data_dir, settings)
    current = _read_pointer(spark, store_dir)
    new_version = 0 if current is None else current + 1
    out = f"{store_dir}/v{new_version}"
    increment = best_of(complete_scored(inputs, received_from, received_before))

    if current is None:
        old_best = increment.limit(0)
        old_subjects = spark.createDataFrame([], "email string, arm string, has_birth boolean")
        old_assess = spark.createDataFrame([], "email string, wave int, arm string, submission_id long, "
                                               "phq int, gad int, ucla int")
        old_change = spark.createDataFrame([], "email string, arm string, outcome string, pre int, post int, "
                                               "delta int, last_wave int")
    else:
        base = f"{store_dir}/v{current}"
        old_best = spark.read.parquet(f"{base}/wave_best")
        old_subjects = spark.read.parquet(f"{base}/subjects")
        old_assess = spark.read.parquet(f"{base}/assessments")
        old_change = spark.read.parquet(f"{base}/pre_post_change")

    merged = best_of(old_best.select(*BEST_COLUMNS).unionByName(increment.select(*BEST_COLUMNS)))
    merged.write.mode("overwrite").parquet(f"{out}/wave_best")
    merged = spark.read.parquet(f"{out}/wave_best")

    subjects = subject_state(inputs, merged.select("email").distinct())
    subjects.write.mode("overwrite").parquet(f"{out}/subjects")
    subjects = spark.read.parquet(f"{out}/subjects")

    changed = subjects.join(old_subjects.withColumnsRenamed({"arm": "_arm", "has_birth": "_birth"}), "email", "left") \
        .filter(~F.col("arm").eqNullSafe(F.col("_arm")) | ~F.col("has_birth").eqNullSafe(F.col("_birth"))) \
        .select("email")
    # A subject's stored rows change only where its kept (subject, wave) row changed: the
    # difference of the two written best-row tables, not a second scan of the increment.
    improved = merged.select(*BEST_COLUMNS).join(old_best.select(*BEST_COLUMNS), BEST_COLUMNS, "left_anti")
    touched = improved.select("email").union(changed).distinct()

    recomputed = merged.join(touched, "email", "left_semi").join(
        subjects.filter(F.col("arm").isNotNull()).select("email", "arm"), "email")
    recomputed = filter_group_size(recomputed, "email", settings.min_waves) \
        .select("email", "wave", "arm", "submission_id", "phq", "gad", "ucla")
    assessments = old_assess.join(touched, "email", "left_anti").unionByName(recomputed)
    assessments.write.mode("overwrite").parquet(f"{out}/assessments")
    assessments = spark.read.parquet(f"{out}/assessments")

    touched_assess = assessments.join(touched, "email", "left_semi")
    change = old_change.join(touched, "email", "left_anti").unionByName(change_frame(touched_assess, inputs))
    change.write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/pre_post_change")
    _write_pointer(spark, store_dir, new_version)
    return spark.read.parquet(f"{out}/pre_post_change").select(
        "email", "arm", "outcome", "pre", "post", "delta", "last_wave")


def refresh_assessments_incremental(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build the store from rows received before ``cutoff``, then merge the rest as one increment."""
    inputs = StudyInputs(spark, data_dir)
    store = inputs.store([T.QUESTIONNAIRE, T.MANIFEST, T.ARMS, T.DEMOGRAPHICS], extra=cutoff)
    store_dir = f"{store.root}/{store.scope}/incremental"
    if _read_pointer(spark, store_dir) is None:
        refresh_assessments(spark, data_dir, store_dir, received_before=cutoff)
    return refresh_assessments(spark, data_dir, store_dir, received_from=cutoff)
