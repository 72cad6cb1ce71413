"""Adverse effects reported by treated subjects (Negative Effects Questionnaire).

The unit is the submission: every distinct follow-up submission of a treated
analysed subject counts, repeats included. Follow-up submissions meet the
cohort through ``salted_join`` because one shared account can own a large
share of them. Each submission is laid out as one row per item, and the
arm-week-item tables are a few conditional counts per group, combined
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.operators.skew import salted_join
from trialworks.plans.cleaning import change_table
from trialworks.plans.study import NEQ_ITEMS, StudyInputs
from trialworks.sources import tables as T
from trialworks.sources.store import TableStore

# Answer codes of the yes/no items and labels of the five intensity levels,
# in level order.
ANSWER_LABELS = {1: "No", 2: "Yes"}
INTENSITY_LEVELS = ["I was not affected", "Slightly", "Moderately", "Very", "Extremely"]
FOLLOW_UP_WAVES = (1, 2, 3)


def _answer(i: int) -> str:
    return f"neq_{i:02d}"


def _intensity(i: int) -> str:
    return f"neq_{i:02d}b"


NEQ_COLUMNS = [_answer(i) for i in NEQ_ITEMS] + [_intensity(i) for i in NEQ_ITEMS]


def treated_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct follow-up submissions of treated analysed subjects with arm and week.

    Other files and subjects are dropped before copies are removed, which shuffles every column."""
    inputs = StudyInputs(spark, data_dir)
    rows = inputs.responses(["submission_id", "source_file", *NEQ_COLUMNS])
    weeks = inputs.manifest().filter(F.col("wave").isin(list(FOLLOW_UP_WAVES))).select("source_file", "week")
    rows = rows.join(weeks, "source_file")
    cohort = change_table(spark, data_dir).filter(F.col("arm").isin(list(inputs.settings.treated_arms))) \
        .select("email", "arm").distinct()
    return salted_join(rows, cohort, ["email"], "inner", salt_source=["submission_id"],
                       hot_rows=inputs.settings.hot_rows, counts_from=inputs.subject_keys()).distinct()


def answer_label(code: F.Column) -> F.Column:
    return F.when(code == 1, F.lit(ANSWER_LABELS[1])).when(code == 2, F.lit(ANSWER_LABELS[2]))


def intensity_label(code: F.Column) -> F.Column:
    expr = None
    for i, label in enumerate(INTENSITY_LEVELS, start=1):
        expr = F.when(code == i, F.lit(label)) if expr is None else expr.when(code == i, F.lit(label))
    return expr


def item_codes(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per submission and item 1 to 20 with the raw answer code ``a`` and intensity ``b``."""
    items = F.array(*[F.struct(F.lit(i).alias("item"), F.col(_answer(i)).alias("a"),
                               F.col(_intensity(i)).alias("b")) for i in NEQ_ITEMS])
    return df.select(*keep, F.inline(items))


def treated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = treated_submissions(spark, data_dir).withColumn("week", F.col("week").cast("int"))
    return item_codes(subs, ["submission_id", "email", "arm", "week"])


def adverse_effect_answers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per treated follow-up submission and item with the labelled answer and intensity."""
    items = treated_items(spark, data_dir)
    return items.select("submission_id", "email", "arm", "week", "item",
                        answer_label(F.col("a")).alias("answer"), intensity_label(F.col("b")).alias("intensity"))


def _count(cond: F.Column) -> F.Column:
    return F.count_if(cond)


def _report(spark: SparkSession, data_dir: str, df: DataFrame, name: str, order: list[str]) -> DataFrame:
    """Write the report table sorted by ``order`` into the table store and return it."""
    inputs = StudyInputs(spark, data_dir)
    store: TableStore = inputs.store([T.QUESTIONNAIRE, T.MANIFEST, T.ARMS, T.DEMOGRAPHICS])
    return store.write(df.orderBy(*[F.col(c).asc_nulls_last() for c in order]), name)


def adverse_effect_frequency_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    agg = treated_items(spark, data_dir).groupBy("arm", "week", "item").agg(
        _count(F.col("a") == 2).alias("n_yes"), _count(F.col("a").isin(1, 2)).alias("n_answered"),
        F.count(F.lit(1)).alias("n_submissions"))
    return agg.select("arm", "week", "item", "n_yes", "n_answered",
                      (F.col("n_submissions") - F.col("n_answered")).alias("n_missing"),
                      F.try_divide(100.0 * F.col("n_yes"), F.col("n_answered")).alias("pct"))


def adverse_effect_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many submissions reported each adverse effect, out of those answering, per arm and week."""
    df = adverse_effect_frequency_frame(spark, data_dir)
    return _report(spark, data_dir, df, "adverse_effect_frequency", ["arm", "week", "item"])


def adverse_effect_intensity_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    levels = range(1, len(INTENSITY_LEVELS) + 1)
    agg = treated_items(spark, data_dir).groupBy("arm", "week", "item").agg(
        F.count(F.lit(1)).alias("n_submissions"), *[_count(F.col("b") == k).alias(f"l{k}") for k in levels])
    agg = agg.withColumn("denominator", sum(F.col(f"l{k}") for k in levels))
    cells = F.array(*[F.struct(F.lit(label).alias("level"), F.lit(k).alias("level_order"),
                               F.col(f"l{k}").alias("n"))
                      for k, label in zip(levels, INTENSITY_LEVELS)],
                    F.struct(F.lit(None).cast("string").alias("level"), F.lit(None).cast("int").alias("level_order"),
                             (F.col("n_submissions") - F.col("denominator")).alias("n")))
    long = agg.select("arm", "week", "item", "denominator", F.inline(cells))
    long = long.filter(F.col("level").isNotNull() | (F.col("n") > 0))
    return long.select("arm", "week", "item", "level", F.col("level_order").cast("int"), "n", "denominator",
                       F.when(F.col("level").isNotNull(), F.try_divide(100.0 * F.col("n"), F.col("denominator")))
                       .alias("pct"))


def adverse_effect_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of reported intensity over the five declared levels per arm, week and item."""
    df = adverse_effect_intensity_frame(spark, data_dir)
    return _report(spark, data_dir, df, "adverse_effect_intensity", ["arm", "week", "item", "level_order"])


def adverse_effect_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all treated submissions answering yes per arm, week and item (bar chart data)."""
    agg = treated_items(spark, data_dir).groupBy("arm", "week", "item").agg(
        _count(F.col("a") == 2).alias("n"), F.count(F.lit(1)).alias("denominator"))
    return agg.filter(F.col("n") > 0).select(
        "arm", "week", "item", "n", "denominator", (F.col("n") / F.col("denominator")).alias("share"))


def adverse_effect_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers whose intensity contradicts the yes/no answer, per wave file and item."""
    inputs = StudyInputs(spark, data_dir)
    rows = inputs.table(T.QUESTIONNAIRE, ["submission_id", "source_file", *NEQ_COLUMNS]).distinct()
    a, b = F.col("a"), F.col("b")
    agg = item_codes(rows, ["source_file"]).groupBy("source_file", "item").agg(
        _count((a == 1) & b.isNotNull()).alias("n_intensity_after_no"),
        _count((a == 2) & b.isNull()).alias("n_yes_without_intensity"),
        _count(a.isNull() & b.isNotNull()).alias("n_intensity_without_answer"),
        _count((a.isNotNull() & ~a.isin(1, 2)) | (b.isNotNull() & ~b.between(1, 5))).alias("n_bad_code"))
    any_count = (F.col("n_intensity_after_no") + F.col("n_yes_without_intensity")
                 + F.col("n_intensity_without_answer") + F.col("n_bad_code")) > 0
    return agg.filter(any_count)
