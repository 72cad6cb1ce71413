"""Data-quality reports on the raw exports: copies, repeats, late rows, key spellings, headers.

Each report is one or two aggregates over the raw rows. Distinct counts use
Spark's two-level distinct aggregation (partial per map task), so a key held
by a large share of rows is still combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialworks.functions.text import clean_name, normalize_email, unique_names_in_order
from trialworks.plans.study import StudyInputs
from trialworks.session import checkpoint_dir
from trialworks.sources import tables as T

# Tables holding a subject e-mail, with the column it is in.
EMAIL_SOURCES = (
    (T.QUESTIONNAIRE, "email"),
    (T.ARMS, "email"),
    (T.DEMOGRAPHICS, "email"),
    (T.APP_USAGE, "email"),
    (T.ABSENCES, "email"),
    (T.INTAKE, "data_email_participante"),
)

SECONDS_PER_DAY = 86400


def repeat_submission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wave file: stored rows, exact copies, distinct submissions, subjects and repeats."""
    inputs = StudyInputs(spark, data_dir)
    raw = inputs.table(T.QUESTIONNAIRE, ["source_file"]).groupBy("source_file") \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    subs = inputs.responses(["submission_id", "source_file"]).distinct()
    per_file = subs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_submissions"), F.count("email").alias("n_with_email"),
        F.count_distinct("email").alias("n_subjects"))
    out = raw.join(per_file, "source_file")
    return out.select("source_file", "n_rows", (F.col("n_rows") - F.col("n_submissions")).alias("n_exact_copies"),
                      "n_submissions", "n_with_email", "n_subjects",
                      (F.col("n_with_email") - F.col("n_subjects")).alias("n_repeat"))


def late_arrival_report(spark: SparkSession, data_dir: str, late_days: float = 7.0) -> DataFrame:
    """Per wave file: submissions, those without a fill-in time, those late by more than
    ``late_days`` and the largest delay in days."""
    inputs = StudyInputs(spark, data_dir)
    subs = inputs.table(T.QUESTIONNAIRE, ["submission_id", "source_file", "submitted_at", "received_at"]).distinct()
    # Subtracting the stored times themselves keeps the session's time zone out of the delay.
    delay = (F.col("received_at") - F.col("submitted_at")).cast("interval second").cast("decimal(18,6)").cast("double")
    agg = subs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_submissions"),
        F.count_if(F.col("submitted_at").isNull()).alias("n_no_time"),
        F.count_if(delay > late_days * SECONDS_PER_DAY).alias("n_late"),
        (F.max(delay) / SECONDS_PER_DAY).alias("max_delay_days"))
    return agg


def approx_distinct_subjects_per_file(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Stored rows and an approximate count of distinct subjects (HyperLogLog++) per wave file."""
    rows = StudyInputs(spark, data_dir).responses(["source_file"])
    return rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.approx_count_distinct("email", rsd).alias("n_subjects"))


def email_rows(inputs: StudyInputs) -> DataFrame:
    """(source_table, raw, email) for every row of every table holding a subject e-mail."""
    frames = []
    for name, column in EMAIL_SOURCES:
        df = inputs.table(name, [column])
        frames.append(df.select(F.lit(name).alias("source_table"), F.col(column).alias("raw"),
                                normalize_email(column).alias("email")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.filter(F.col("email").isNotNull())


def email_normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table and normalized e-mail: how many raw spellings and rows map to it."""
    rows = email_rows(StudyInputs(spark, data_dir))
    return rows.groupBy("source_table", "email").agg(F.count_distinct("raw").alias("n_spellings"),
                                                     F.count(F.lit(1)).alias("n_rows"))


def subject_linkage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every normalized e-mail found in any source, the sources holding it and its resolved arm."""
    inputs = StudyInputs(spark, data_dir)
    present = email_rows(inputs).select("source_table", "email").distinct()
    flags = {T.QUESTIONNAIRE: "in_questionnaire", T.ARMS: "in_arms", T.DEMOGRAPHICS: "in_demographics",
             T.APP_USAGE: "in_usage", T.ABSENCES: "in_absences", T.INTAKE: "in_intake"}
    per_email = present.groupBy("email").agg(
        *[F.max(F.col("source_table") == name).alias(flag) for name, flag in flags.items()])
    arms = inputs.resolved_arms().select("email", "arm")
    out = per_email.join(arms, "email", "left")
    n_sources = sum(F.col(flag).cast("int") for flag in flags.values())
    return out.select("email", *flags.values(), "arm", n_sources.cast("int").alias("n_sources"))


def _without(text: Column, at: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.char_length(text)))


def deletion_marks(people: DataFrame, key: str) -> DataFrame:
    """(id, at, rest): for every character of ``key``, hashes of the text and of what deleting the character leaves.

    Deleting any character of a run gives the same text; only the last one is deleted. Place 0 stands for the whole text."""
    text = F.col(key)
    places = F.filter(F.sequence(F.lit(0), F.char_length(text)),
                      lambda at: (at == 0) | (F.substring(text, at, F.lit(1)) != F.substring(text, at + 1, F.lit(1))))
    return people.select(F.xxhash64(key).alias("id"), F.inline(F.transform(places, lambda at: F.struct(
        at.alias("at"), F.xxhash64(F.when(at == 0, text).otherwise(_without(text, at))).alias("rest")))))


def slip_pairs(people: DataFrame, key: str) -> DataFrame:
    """Pairs (a, b) of rows whose distinct ``key`` texts are one slip apart, a's text before b's by code point.

    A slip is a character missing, extra or replaced, or two neighbours swapped. Two such texts are equal once a character
    is deleted from one or both, so rows meet on hashes of what deletions leave. Only hashes are dealt out for every
    deletion; the rows themselves follow for those that meet another."""
    shared = deletion_marks(people, key).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("rest"))).where("n > 1").drop("n")
    checkpoint_dir(people.sparkSession)
    met = shared.join(people.select(F.xxhash64(key).alias("id"), F.struct(*people.columns).alias("row")), "id").drop("id").checkpoint()

    a, b, at_a, at_b = F.col(f"a.{key}"), F.col(f"b.{key}"), F.col("at_a"), F.col("at_b")
    at = F.least(at_a, at_b)

    def same_but(width):
        return (F.substring(a, F.lit(1), at - 1) == F.substring(b, F.lit(1), at - 1)) \
            & (F.substring(a, at + width, F.char_length(a)) == F.substring(b, at + width, F.char_length(b)))

    # Swapped neighbours meet twice, once for each of the two characters.
    swapped = (at_a < at_b) & (F.substring(a, at, F.lit(2)) == F.reverse(F.substring(b, at, F.lit(2)))) & same_but(2)
    slip = F.when(at_a == 0, (at_b > 0) & (a == _without(b, at_b))).when(at_b == 0, b == _without(a, at_a)) \
        .otherwise((F.char_length(a) == F.char_length(b)) & (same_but(1) | swapped))
    return met.select("rest", F.col("row").alias("a"), F.col("at").alias("at_a")) \
        .join(met.select("rest", F.col("row").alias("b"), F.col("at").alias("at_b")), "rest").where((a < b) & slip).select("a", "b")


def mistyped_email_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of subject e-mails one typing slip apart, with their arms and the number of sources that hold both.

    Pairs that share no source are the likeliest to be one subject under two spellings."""
    inputs = StudyInputs(spark, data_dir)
    bit = F.element_at(F.create_map(*[F.lit(x) for i, (name, _) in enumerate(EMAIL_SOURCES) for x in (name, 1 << i)]), F.col("source_table"))
    people = email_rows(inputs).groupBy("email").agg(F.bit_or(bit).alias("sources")) \
        .join(inputs.resolved_arms().select("email", "arm"), "email", "left").select("email", "sources", "arm")
    checkpoint_dir(spark)
    pairs = slip_pairs(people.checkpoint(), "email")
    return pairs.select(F.col("a.email").alias("email_a"), F.col("b.email").alias("email_b"), F.col("a.arm").alias("arm_a"), F.col("b.arm").alias("arm_b"),
                        F.bit_count(F.col("a.sources").bitwiseAND(F.col("b.sources"))).cast("int").alias("n_shared_sources"))


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique ASCII snake_case column names from the raw sheet headers, per source file."""
    headers = StudyInputs(spark, data_dir).table(T.HEADERS, ["source_file", "position", "raw_header"])
    headers = headers.dropDuplicates(["source_file", "position"])
    sheet = F.sort_array(F.collect_list(F.struct("position", "raw_header", clean_name("raw_header").alias("base"))))
    files = headers.groupBy("source_file").agg(sheet.alias("sheet"))
    files = files.withColumn("clean_name", unique_names_in_order(F.col("sheet.base")))
    named = files.select("source_file", F.explode(F.arrays_zip("sheet", "clean_name")).alias("h"))
    return named.select("source_file", "h.sheet.position", "h.sheet.raw_header", "h.clean_name")
