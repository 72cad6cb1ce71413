"""The analysis-ready table of subjects, its summary by arm, and the reliability of the questionnaires."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.recode import recode_values
from trialworks.functions.text import replace_first
from trialworks.operators.relational import columns_matching, first_per_key
from trialworks.operators.summary_table import Variable, summarize
from trialworks.plans.cleaning import CHANGE_INPUTS, assessments_table, pre_post_wide
from trialworks.plans.demographics import HAS_CHILDREN, INCOME_WORDS, MARITAL_STATUS, SEX, SKIN_COLOR
from trialworks.plans.study import DEFAULT_SETTINGS, StudyInputs, StudySettings
from trialworks.sources import tables as T

#: Item columns of each scale.
SCALES = {"PHQ-9": r"phq_\d+", "GAD-7": r"gad_\d+", "UCLA-3": r"ucla_\d+"}


def income_amount(band: Column) -> Column:
    """The lower amount of an income band; a band below an amount comes just before those that start at it."""
    amount = F.regexp_replace(F.regexp_extract(band, r"\d[\d.]*", 0), r"\.", "").try_cast("double")
    return F.when(band.startswith("Less than"), amount - 0.5).otherwise(amount)


BASELINE_VARIABLES = (
    Variable("age", "Age (in years)", continuous=True),
    Variable("skin_color", "Skin color"),
    Variable("sex", "Sex"),
    Variable("sexual_orientation", "Sexual orientation"),
    Variable("marital_status", "Marital status"),
    Variable("has_children", "Has children"),
    Variable("income", "Family income (in Brazilian reais)", order_by=income_amount),
    Variable("education", "Education level"),
    Variable("working", "Currently working"),
)


def recoded_demographics(inputs: StudyInputs) -> DataFrame:
    """One whole demographics row per subject with a birth year, recoded: of several rows the first in column order."""
    columns = inputs.table(T.DEMOGRAPHICS).columns
    rows = inputs.demographic_rows([c for c in columns if c != "email"]).where(F.col("ano_de_nascimento").isNotNull())
    after = columns[columns.index("ano_de_nascimento"):]
    row = first_per_key(rows.select("email", *after), ["email"], after)
    income = F.col("renda_merged")
    for word, label in INCOME_WORDS:
        income = replace_first(income, word, label)
    return row.select(
        "email", (F.lit(inputs.settings.reference_year) - F.col("ano_de_nascimento")).cast("int").alias("age"),
        recode_values("cor", SKIN_COLOR).alias("skin_color"), recode_values("sexo", SEX).alias("sex"),
        replace_first("orientacao_sexual", "ss", "s").alias("sexual_orientation"),
        recode_values("estado_civil", MARITAL_STATUS).alias("marital_status"), recode_values("filhos", HAS_CHILDREN).alias("has_children"),
        income.alias("income"), F.col("grau_de_escolaridade").alias("education"), F.col("trabalho").alias("working"))


def analysis_frame(spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    scores = [f"{scale}_{time}" for scale in ("phq9", "gad7", "ucla3") for time in ("pre", "post")]
    people = recoded_demographics(StudyInputs(spark, data_dir, settings))
    return pre_post_wide(spark, data_dir).select("email", "arm", *scores).join(people, "email") \
        .select("email", "arm", *[c for c in people.columns if c != "email"], *scores)


def analysis_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write (replace) the analysis-ready table, one row per analysed subject, and return it."""
    return StudyInputs(spark, data_dir).store(CHANGE_INPUTS).write(analysis_frame(spark, data_dir), "analysis_dataset")


def summary_table(spark: SparkSession, data_dir: str, variables: Sequence[Variable] = BASELINE_VARIABLES, by: str = "arm",
                  strata: Sequence[str] = (), missing: str = "Unknown") -> DataFrame:
    """Variables of the analysis-ready table summarized by arm; by default the baseline variables."""
    store = StudyInputs(spark, data_dir).store(CHANGE_INPUTS)
    subjects = store.get_or_build("analysis_dataset", lambda: analysis_frame(spark, data_dir))
    return summarize(subjects, by, variables, strata, missing)


def scale_reliability(spark: SparkSession, data_dir: str, scales: dict[str, str] | None = None) -> DataFrame:
    """Cronbach's alpha of each scale at every wave, and what each item adds, over the submissions kept by cleaning.

    ``scales`` maps a scale to a pattern for its item columns. One pass sums the items and their products per wave; the
    sums are whole numbers, so a variance of zero is found exactly and gives NULL instead of a ratio."""
    answers = StudyInputs(spark, data_dir).table(T.QUESTIONNAIRE)
    items = {scale: columns_matching(answers, pattern) for scale, pattern in (scales or SCALES).items()}
    every = [c for own in items.values() for c in own]
    kept = assessments_table(spark, data_dir).select("submission_id", F.col("wave").cast("int").alias("wave"))
    # Rows that share a submission id are copies.
    rows = answers.select("submission_id", *every).join(kept, "submission_id").distinct()
    pairs = [(a, b) for own in items.values() for i, a in enumerate(own) for b in own[i:]]
    sums = rows.groupBy("wave").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in every],
                                    *[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs])
    out = []
    for r in sums.collect():
        n = r["n"]
        for scale, own in items.items():
            # n (n - 1) times the covariance of two items.
            cov = {(a, b): n * r[f"{a}*{b}"] - r[a] * r[b] for i, a in enumerate(own) for b in own[i:]}
            cov |= {(b, a): v for (a, b), v in cov.items()}
            for item in own:
                rest = [c for c in own if c != item]
                with_rest, rest_variance = sum(cov[item, c] for c in rest), sum(cov[a, b] for a in rest for b in rest)
                spread = cov[item, item] * rest_variance
                out.append((scale, r["wave"], item, n, _alpha(own, cov), _alpha(rest, cov), with_rest / spread ** 0.5 if spread else None))
    return spark.createDataFrame(out, "outcome string, wave int, item string, n long, alpha double, alpha_without double, item_rest_correlation double")


def _alpha(items: list[str], cov: dict[tuple[str, str], int]) -> float | None:
    k, total = len(items), sum(cov[a, b] for a in items for b in items)
    return k / (k - 1) * (1 - sum(cov[a, a] for a in items) / total) if k > 1 and total else None
