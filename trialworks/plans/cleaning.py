"""From raw submissions to the cleaned assessments and the change table.

Plan shape, designed for a subject that owns a large share of all rows:

1. Scores are Column expressions on the scan (no UDF).
2. The most severe submission per subject and wave is an aggregate of
   ``max(struct(phq, gad, -submission_id, ...))``. Map-side partial
   aggregation reduces every task's rows to one per key before the shuffle, so
   neither exact re-export copies nor a hot subject reach one task whole.
3. Only those per-(subject, wave) rows meet the arm table, hash-partitioned
   on the e-mail; the wave-count window and the change aggregate reuse that
   partitioning without another shuffle.
4. The birth-year filter is a semi-join against de-duplicated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.scoring import INSTRUMENTS, score_scale
from trialworks.operators.relational import (BoundedField, filter_group_size, share_of_total,
                                              top_per_group_bounded, top_per_group_with_ties)
from trialworks.operators.skew import salted_join
from trialworks.plans.study import ITEM_COLUMNS, DEFAULT_SETTINGS, StudyInputs, StudySettings
from trialworks.sources import tables as T

ASSESSMENT_INPUTS = [T.QUESTIONNAIRE, T.MANIFEST, T.ARMS]
CHANGE_INPUTS = ASSESSMENT_INPUTS + [T.DEMOGRAPHICS]
OUTCOMES = [(inst.outcome, inst.name) for inst in INSTRUMENTS]


def complete_rows(inputs: StudyInputs) -> DataFrame:
    """Stored responses with an e-mail, a known wave and all three totals."""
    s = inputs.scored_rows()
    return s.filter(F.col("email").isNotNull() & F.col("wave").isNotNull()
                    & F.col("phq").isNotNull() & F.col("gad").isNotNull() & F.col("ucla").isNotNull())


LONG_RANGE = (-(2 ** 63), 2 ** 63 - 1)


def _score_field(instrument) -> BoundedField:
    n = len(instrument.items)
    return BoundedField(instrument.name, F.col(instrument.name), (instrument.low - instrument.offset) * n,
                        (instrument.high - instrument.offset) * n, out_type="int")


def most_severe(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Most severe complete submission per key: highest phq, then gad, then the smallest id.

    The totals' ranges follow from the instruments, so the choice is a hash aggregate
    over one packed number (no sort of the submissions)."""
    phq, gad, ucla = (_score_field(inst) for inst in INSTRUMENTS)
    submission = BoundedField("submission_id", F.col("submission_id"), *LONG_RANGE, descending=True)
    best = top_per_group_bounded(rows, keys, [phq, gad, submission], [ucla])
    return best.select(*keys, "submission_id", "phq", "gad", "ucla")


def best_per_wave(inputs: StudyInputs) -> DataFrame:
    """Most severe complete submission per e-mail and wave: highest phq, gad, then smallest id."""
    return most_severe(complete_rows(inputs), ["email", "wave"])


def assessments_frame(inputs: StudyInputs) -> DataFrame:
    """Cleaned assessments: one row per randomized subject and wave, subjects with 2+ waves."""
    best = best_per_wave(inputs).join(inputs.arm_of_subject(), "email")
    kept = filter_group_size(best, "email", inputs.settings.min_waves)
    return kept.select("email", "wave", "arm", "submission_id", "phq", "gad", "ucla")


def birth_year_keys(inputs: StudyInputs) -> DataFrame:
    """Distinct e-mails with at least one demographics row holding a birth year."""
    demo = inputs.demographic_rows(["ano_de_nascimento"])
    return demo.filter(F.col("ano_de_nascimento").isNotNull()).select("email").distinct()


def _score_digits() -> list[tuple[str, int, int]]:
    """(name, low, decimal width) of each total, in packing order."""
    fields = [_score_field(inst) for inst in INSTRUMENTS]
    return [(f.name, f.low, f.width) for f in fields]


def _pack_scores() -> F.Column:
    """The three totals of a row as one long, each in its own run of decimal digits."""
    packed, shift = F.lit(0).cast("long"), 0
    for name, low, width in reversed(_score_digits()):
        packed = packed + (F.col(name) - F.lit(low)).cast("long") * F.lit(10 ** shift)
        shift += width
    return packed


def _unpack_scores(packed: F.Column) -> F.Column:
    fields, shift = [], 0
    for name, low, width in reversed(_score_digits()):
        value = F.floor(packed / F.lit(10 ** shift)) % F.lit(10 ** width) + F.lit(low)
        fields.insert(0, value.cast("int").alias(name))
        shift += width
    return F.when(packed.isNotNull(), F.struct(*fields))


def subject_endpoints(assessments: DataFrame) -> DataFrame:
    """Per subject: arm, baseline row, last-wave row and the last wave number.

    The arm is fixed per subject, so it is a grouping key; the three totals travel packed in
    one long, so every aggregate buffer is fixed-width and the aggregate hashes."""
    packed = _pack_scores()
    ends = assessments.groupBy("email", "arm").agg(
        F.count(F.lit(1)).alias("n_waves"),
        F.min("wave").alias("first_wave"),
        F.max("wave").alias("last_wave"),
        F.max(F.when(F.col("wave") == 0, packed)).alias("_pre"),
        F.max_by(packed, F.col("wave")).alias("_post"),
    )
    return ends.select("email", "arm", "n_waves", "first_wave", "last_wave",
                       _unpack_scores(F.col("_pre")).alias("pre"), _unpack_scores(F.col("_post")).alias("post"))


def change_frame(assessments: DataFrame, inputs: StudyInputs) -> DataFrame:
    """Change table: one row per subject and outcome with pre, post, delta and last wave."""
    ends = subject_endpoints(assessments).filter(F.col("pre").isNotNull())
    ends = ends.join(birth_year_keys(inputs), "email", "left_semi")
    per_outcome = F.array(*[
        F.struct(F.lit(label).alias("outcome"), F.col(f"pre.{name}").alias("pre"),
                 F.col(f"post.{name}").alias("post"))
        for label, name in OUTCOMES])
    long = ends.select("email", "arm", "last_wave", F.inline(per_outcome))
    return long.select("email", "arm", "outcome", F.col("pre").cast("int").alias("pre"),
                       F.col("post").cast("int").alias("post"),
                       (F.col("post") - F.col("pre")).cast("int").alias("delta"),
                       F.col("last_wave").cast("int").alias("last_wave"))


# ---------------------------------------------------------------- stored tables

def assessments_table(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS,
                      rebuild: bool = False) -> DataFrame:
    """The stored assessments table of ``data_dir``, built when missing or stale."""
    inputs = StudyInputs(spark, data_dir, settings)
    store = inputs.store(ASSESSMENT_INPUTS)
    if rebuild:
        return store.write(assessments_frame(inputs), "assessments")
    return store.get_or_build("assessments", lambda: assessments_frame(inputs))


def change_table(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS,
                 rebuild: bool = False) -> DataFrame:
    """The stored change table (partitioned by outcome), built when missing or stale."""
    inputs = StudyInputs(spark, data_dir, settings)
    store = inputs.store(CHANGE_INPUTS)

    def build() -> DataFrame:
        return change_frame(assessments_table(spark, data_dir, settings), inputs)

    if rebuild:
        return store.write(build(), "pre_post_change", partition_by=["outcome"])
    table = store.get_or_build("pre_post_change", build, partition_by=["outcome"])
    return table.select("email", "arm", "outcome", "pre", "post", "delta", "last_wave")


# ---------------------------------------------------------------- queries

def score_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """PHQ-9, GAD-7 and UCLA-3 totals of every distinct submission."""
    inputs = StudyInputs(spark, data_dir)
    rows = inputs.responses(["submission_id", "source_file", *ITEM_COLUMNS])
    # Copies are exact, so de-duplicating the narrow scored rows is a hash aggregate on keys only.
    scored = rows.select("submission_id", "source_file", "email",
                         *[score_scale(inst).alias(inst.name) for inst in INSTRUMENTS]).distinct()
    wave = inputs.manifest().select("source_file", "wave")
    return scored.join(wave, "source_file", "left").select(
        "submission_id", "email", "wave", "phq", "gad", "ucla")


def resolve_arm_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's arm from the raw assignment rows; conflicting or unknown codes give NULL."""
    return StudyInputs(spark, data_dir).resolved_arms()


def clean_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write (replace) the assessments table and return it."""
    return assessments_table(spark, data_dir, rebuild=True)


def pre_post_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write (replace) the change table, partitioned by outcome, and return it."""
    return change_table(spark, data_dir, rebuild=True).select(
        "email", "arm", "outcome", "pre", "post", "delta", "last_wave")


def most_severe_submission_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete submission tied for its subject-wave's highest (phq, gad)."""
    inputs = StudyInputs(spark, data_dir)
    rows = complete_rows(inputs)
    hot = inputs.settings.hot_rows

    keys = inputs.subject_keys()

    def join(big, small, on):
        return salted_join(big, small, on, "inner", salt_source=["submission_id"], hot_rows=hot,
                           counts_from=keys, hot_on=["email"])

    # (phq, gad) ranked as one number: gad stays below its own range's width, so the
    # maximum of phq * width + gad is the lexicographic maximum of the pair.
    gad = _score_field(INSTRUMENTS[1])
    severity = F.col("phq") * F.lit(gad.high - gad.low + 1) + (F.col("gad") - F.lit(gad.low))
    ranked = rows.withColumn("_severity", severity.cast("long"))
    tied = top_per_group_with_ties(ranked, ["email", "wave"], ["_severity"], join=join).drop("_severity")
    tied = tied.distinct()  # rows sharing a submission id are exact copies
    with_arm = salted_join(tied, inputs.arm_of_subject(), ["email"], "inner",
                           salt_source=["submission_id"], hot_rows=hot, counts_from=keys)
    return with_arm.select("submission_id", "email", "wave", "arm", "phq", "gad", "ucla")


def quarantine_frame(inputs: StudyInputs) -> DataFrame:
    """One row per distinct submission and reason it cannot enter scoring."""
    rows = inputs.responses(["submission_id", "source_file", *ITEM_COLUMNS])
    missing = sum(F.col(c).isNull().cast("int") for c in ITEM_COLUMNS)
    out_of_range = sum(
        (F.col(c).isNotNull() & ~F.col(c).between(inst.low, inst.high)).cast("int")
        for inst in INSTRUMENTS for c in inst.items)
    rows = rows.select("submission_id", "source_file", "email", missing.alias("_missing"),
                       out_of_range.alias("_range")).distinct()
    known = inputs.manifest().select("source_file", F.lit(True).alias("_known"))
    rows = rows.join(known, "source_file", "left")
    rows = salted_join(rows, inputs.arm_of_subject(), ["email"], "left",
                       salt_source=["submission_id"], hot_rows=inputs.settings.hot_rows,
                       counts_from=inputs.subject_keys())
    n_missing, n_range = F.col("_missing"), F.col("_range")
    def reason(name, hit, n_items):
        return F.struct(F.lit(name).alias("reason"), hit.alias("hit"), n_items.cast("int").alias("n_items"))

    reasons = F.array(
        reason("no_email", F.col("email").isNull(), F.lit(0)),
        reason("unknown_file", F.col("_known").isNull(), F.lit(0)),
        reason("missing_item", n_missing > 0, n_missing),
        reason("out_of_range", n_range > 0, n_range),
        reason("no_arm", F.col("arm").isNull(), F.lit(0)),
    )
    exploded = rows.select("submission_id", F.inline(reasons))
    return exploded.filter("hit").select("submission_id", "reason", F.col("n_items").cast("int"))


def quarantine_invalid_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table (submissions that cannot be scored, with reasons) and return it."""
    inputs = StudyInputs(spark, data_dir)
    store = inputs.store(ASSESSMENT_INPUTS)
    return store.write(quarantine_frame(inputs), "quarantine")


def cleaning_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning stage, from raw submissions to the change table."""
    inputs = StudyInputs(spark, data_dir)
    distinct_ids = inputs.table(T.QUESTIONNAIRE, ["submission_id"]).distinct()
    # Rows sharing a submission id are exact copies, so a distinct over (id, e-mail) keeps one
    # per submission with both as hash keys (no first-value buffer, which would need a sort).
    complete = complete_rows(inputs).select("submission_id", "email").distinct()
    per_subject = complete.groupBy("email").agg(F.count(F.lit(1)).alias("n"))
    complete_with_arm = per_subject.join(inputs.arm_of_subject(), "email").agg(F.sum("n"))
    top = best_per_wave(inputs).join(inputs.arm_of_subject(), "email")
    assessments = assessments_table(spark, data_dir)
    endpoints = subject_endpoints(assessments).filter(F.col("pre").isNotNull())
    change = change_table(spark, data_dir)
    stages = [
        ("submissions", 1, distinct_ids.agg(F.count(F.lit(1)))),
        ("complete_with_arm", 2, complete_with_arm),
        ("top_per_wave", 3, top.agg(F.count(F.lit(1)))),
        ("two_or_more_waves", 4, assessments.agg(F.count(F.lit(1)))),
        ("endpoints", 5, endpoints.agg(F.count(F.lit(1)) * 2)),
        ("pre_post", 6, change.agg(F.count(F.lit(1)))),
    ]
    frames = [df.select(F.lit(name).alias("stage"), F.lit(order).alias("stage_order"),
                        F.coalesce(F.col(df.columns[0]).cast("long"), F.lit(0)).alias("n_rows"))
              for name, order, df in stages]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def subjects_without_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned subjects missing from the change table, with the reason."""
    inputs = StudyInputs(spark, data_dir)
    ends = subject_endpoints(assessments_table(spark, data_dir))
    births = birth_year_keys(inputs).withColumn("_birth", F.lit(True))
    ends = ends.join(births, "email", "left")
    dropped = ends.filter(F.col("pre").isNull() | F.col("_birth").isNull())
    return dropped.select(
        "email", "arm", F.col("n_waves").cast("int"), F.col("first_wave").cast("int"),
        F.when(F.col("pre").isNull(), F.lit("no_baseline")).otherwise(F.lit("no_birth_year")).alias("reason"))


def assessments_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score per cleaned subject, wave and outcome."""
    a = assessments_table(spark, data_dir)
    per_outcome = F.array(*[F.struct(F.lit(label).alias("outcome"), F.col(name).alias("score"))
                            for label, name in OUTCOMES])
    return a.select("email", "arm", F.col("wave").cast("int"), F.inline(per_outcome)) \
        .select("email", "arm", "wave", "outcome", F.col("score").cast("int"))


def assessment_wide_by_wave(spark: SparkSession, data_dir: str, waves: tuple[int, ...] = (0, 1, 2, 3)) -> DataFrame:
    """One row per cleaned subject with every outcome's score at each wave."""
    a = assessments_table(spark, data_dir)
    cols = [F.max(F.when(F.col("wave") == w, F.col(name))).cast("int").alias(f"{name}_w{w}")
            for _, name in OUTCOMES for w in waves]
    # The arm is fixed per subject: a grouping key, so the aggregate hashes.
    return a.groupBy("email", "arm").agg(*cols)


def pre_post_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change table with one row per subject and pre/post/delta columns per outcome."""
    c = change_table(spark, data_dir)
    prefixes = {"PHQ-9": "phq9", "GAD-7": "gad7", "UCLA-3": "ucla3"}
    cols = [F.max(F.when(F.col("outcome") == label, F.col(part))).cast("int").alias(f"{prefix}_{part}")
            for label, prefix in prefixes.items() for part in ("pre", "post", "delta")]
    return c.groupBy("email", "arm").agg(F.max("last_wave").cast("int").alias("last_wave"), *cols)


def retention_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of randomized subjects per arm with a complete assessment at each wave."""
    inputs = StudyInputs(spark, data_dir)
    arms = inputs.arm_of_subject()
    assessed = complete_rows(inputs).select("email", "wave").distinct()
    assessed = assessed.join(arms, "email").groupBy("arm", "wave").agg(
        F.count(F.lit(1)).alias("n_assessed"))
    randomized = arms.groupBy("arm").agg(F.count(F.lit(1)).alias("n_randomized"))
    grid = randomized.select("arm", "n_randomized",
                             F.explode(F.array(*[F.lit(w) for w in manifest_waves(inputs)])).alias("wave"))
    out = grid.join(assessed, ["arm", "wave"], "left")
    return out.select("arm", F.col("wave").cast("int"), "n_randomized",
                      F.coalesce("n_assessed", F.lit(0)).alias("n_assessed"),
                      (F.coalesce("n_assessed", F.lit(0)) / F.col("n_randomized")).alias("share"))


def manifest_waves(inputs: StudyInputs) -> list[int]:
    """Distinct waves of the (size-checked) manifest, read on the driver."""
    return sorted(r.wave for r in inputs.manifest().select("wave").distinct().collect())


def endpoint_wave_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed subjects per arm by the wave their post score comes from."""
    c = change_table(spark, data_dir).select("email", "arm", "last_wave").distinct()
    counts = c.groupBy("arm", "last_wave").agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, "n", ["arm"]).select(
        "arm", F.col("last_wave").cast("int"), "n", "share")
