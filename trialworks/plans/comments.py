"""What subjects write in their open comments on adverse effects."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trialworks.operators.skew import salted_join
from trialworks.plans.study import DEFAULT_SETTINGS, StudyInputs, StudySettings
from trialworks.session import checkpoint_dir


@F.arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text with letters and their accents as single characters where these exist (NFC)."""
    return pa.array([t if t is None else unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def comment_words(inputs: StudyInputs) -> DataFrame:
    """The distinct lower-case words of every follow-up submission's comment, for subjects with an arm; comments without a word are left out."""
    follow_ups = inputs.manifest().where("wave > 0").select("source_file")
    rows = inputs.responses(["submission_id", "source_file", "neq_21"]).where(F.col("email").isNotNull() & F.col("neq_21").rlike(r"\p{L}"))
    # Rows that share a submission id are copies.
    rows = rows.join(follow_ups, "source_file", "left_semi").select("submission_id", "email", "neq_21").distinct()
    words = F.array_distinct(F.transform(F.regexp_extract_all(composed("neq_21"), F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    return salted_join(rows, inputs.arm_of_subject(), ["email"], salt_source=["submission_id"], hot_rows=inputs.settings.hot_rows,
                       counts_from=inputs.subject_keys()).select("arm", words.alias("words"))


def adverse_comment_words(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Words that a treated arm's comments on adverse effects contain more or less often than the control's.

    The log odds ratio adds half a comment to each count, so words that one side never uses have a value too."""
    # An empty word in every comment counts the comments in the same pass.
    every = F.explode(F.concat(F.array(F.lit("")), F.col("words"))).alias("word")
    arms = [*settings.treated_arms, settings.control_arm]
    checkpoint_dir(spark)
    counted = comment_words(StudyInputs(spark, data_dir, settings)).select("arm", every).groupBy("word").agg(
        *[F.count_if(F.col("arm") == arm).alias(arm) for arm in arms]).checkpoint()
    totals = counted.where("word = ''").first()
    total = {arm: totals[arm] if totals else 0 for arm in arms}
    long = counted.where("word <> ''").select("word", F.col(settings.control_arm).alias("n_control"), F.inline(F.array(*[
        F.struct(F.lit(arm).alias("arm"), F.col(arm).alias("n_arm"), F.lit(total[arm]).cast("long").alias("arm_comments")) for arm in settings.treated_arms])))
    long = long.where("n_arm + n_control > 0").withColumn("control_comments", F.lit(total[settings.control_arm]).cast("long"))
    a, c = F.col("n_arm") + 0.5, F.col("n_control") + 0.5
    b, d = F.col("arm_comments") - F.col("n_arm") + 0.5, F.col("control_comments") - F.col("n_control") + 0.5
    ratio = F.log(a * d / (b * c))
    return long.select("arm", "word", "n_arm", "arm_comments", "n_control", "control_comments", ratio.alias("log_odds_ratio"),
                       (ratio / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)).alias("z"))
