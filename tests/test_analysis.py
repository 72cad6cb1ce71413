"""The analysis-ready table, its summary, reliability and adherence effects against direct computations with pandas."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from trialworks.operators.relational import first_per_key
from trialworks.operators.summary_table import Variable, summarize
from trialworks.plans import adherence, analysis, cleaning
from trialworks.plans.study import StudyInputs


def test_first_row_per_key_is_whole_and_puts_nulls_last(spark):
    rows = [("a", None, "x", 1), ("a", 2, None, 5), ("a", 2, "y", 7), ("a", 2, "y", 6), ("b", None, None, None)]
    got = first_per_key(spark.createDataFrame(rows * 2, "k string, o int, s string, v int"), ["k"], ["o", "s"]).collect()
    assert sorted(map(tuple, got)) == [("a", 2, "y", 6), ("b", None, None, None)]


def test_analysis_dataset_takes_one_demographics_row(spark, smallest):
    got = analysis.analysis_dataset(spark, smallest).toPandas().set_index("email")
    raw = pd.read_parquet(os.path.join(smallest, "demographics.parquet")).dropna(subset=["ano_de_nascimento"])
    raw["email"] = raw["email"].map(lambda e: " ".join(e.lower().split()))
    first = raw.sort_values(list(raw.columns[1:]), na_position="last").groupby("email").head(1).set_index("email")
    change = cleaning.change_table(spark, smallest).toPandas()
    assert sorted(got.index) == sorted(change.email.unique())
    first = first.loc[got.index]
    assert (got.age == 2022 - first.ano_de_nascimento).all()
    assert got.education.fillna("-").equals(first.grau_de_escolaridade.fillna("-").rename("education"))
    assert set(got.income.dropna()) <= {"Less than R$ 1.500", "From R$ 1.500 to R$ 3.000", "From R$ 3.001 to R$ 6.000", "From R$ 6.001 to R$ 12.000", "Over R$ 12.000"}
    phq = change[change.outcome == "PHQ-9"].set_index("email").loc[got.index]
    assert (got.phq9_pre == phq.pre).all() and (got.phq9_post == phq.post).all()


def test_summary_table_counts_every_level_and_sorts_income_by_amount(spark, smallest):
    got = analysis.summary_table(spark, smallest).toPandas()
    people = analysis.analysis_dataset(spark, smallest).toPandas()
    assert not got.duplicated(["variable", "arm", "level_order"]).any()
    income = got[(got.variable == "Family income (in Brazilian reais)") & (got.arm == "WL")].sort_values("level_order")
    assert income.level.tolist() == ["Less than R$ 1.500", "From R$ 1.500 to R$ 3.000", "From R$ 3.001 to R$ 6.000", "From R$ 6.001 to R$ 12.000",
                                     "Over R$ 12.000", "Unknown"]
    assert income.level_order.tolist() == [1, 2, 3, 4, 5, 6] and math.isnan(income.pct.iloc[-1])
    own = people[people.arm == "WL"]
    assert income.n.tolist() == [(own.income == level).sum() for level in income.level[:-1]] + [own.income.isna().sum()]
    assert income.pct.iloc[0] == pytest.approx(100 * income.n.iloc[0] / own.income.notna().sum())
    age = got[(got.variable == "Age (in years)") & (got.arm == "WL")].iloc[0]
    assert (age.level_order, age.n) == (0, len(own)) and [age.q1, age["median"], age.q3] == np.quantile(own.age, [0.25, 0.5, 0.75]).tolist()


def test_levels_can_be_declared_renamed_reversed_and_moved(spark):
    df = spark.createDataFrame([("x", "s", "b", 1.0), ("x", "s", "a", None), ("y", "s", "c", 3.0), ("y", None, None, 5.0)], "arm string, site string, v string, w double")

    def levels(arm="x", **kwargs):
        rows = summarize(df, "arm", [Variable("v", "V", **kwargs)], missing="?").where(f"arm = '{arm}'").orderBy("level_order").collect()
        return [(r.level, r.n) for r in rows]

    assert levels() == [("a", 1), ("b", 1), ("c", 0), ("?", 0)]
    assert levels(reverse=True, first=["b"]) == [("b", 1), ("c", 0), ("a", 1), ("?", 0)]
    assert levels(rename={"a": "z"}) == [("b", 1), ("c", 0), ("z", 1), ("?", 0)]
    assert levels(levels=["d", "b"], rename={"b": "B"}) == [("d", 0), ("B", 1), ("?", 1)]
    assert levels("y", levels=["c"]) == [("c", 1), ("?", 1)]
    by_site = summarize(df, "arm", [Variable("w", "W", continuous=True)], strata=["site"], missing="?").collect()
    assert sorted(((r.site, r.arm, r.level, r.level_order, r.n, r.median) for r in by_site), key=str) == sorted([
        ("s", "x", None, 0, 1, 1.0), ("s", "x", "?", 1, 1, None), ("s", "y", None, 0, 1, 3.0), ("s", "y", "?", 1, 0, None),
        (None, "y", None, 0, 1, 5.0), (None, "y", "?", 1, 0, None)], key=str)


def test_scale_reliability_matches_item_covariances(spark, smallest):
    got = analysis.scale_reliability(spark, smallest).toPandas().set_index(["outcome", "wave", "item"])
    kept = cleaning.assessments_table(spark, smallest).toPandas()
    raw = pd.read_parquet(os.path.join(smallest, "questionnaire_responses.parquet")).drop_duplicates("submission_id")
    rows = kept[["submission_id", "wave"]].merge(raw, on="submission_id")
    alpha = lambda x: x.shape[1] / (x.shape[1] - 1) * (1 - x.var().sum() / x.sum(axis=1).var())
    assert len(got) == 19 * kept.wave.nunique()
    for wave, own in rows.groupby("wave"):
        for scale, prefix in (("PHQ-9", "phq_"), ("GAD-7", "gad_"), ("UCLA-3", "ucla_")):
            x = own[[c for c in own if c.startswith(prefix)]].astype(float)
            for item in x:
                r, rest = got.loc[scale, wave, item], x.drop(columns=item)
                assert r.n == len(x)
                assert [r.alpha, r.alpha_without, r.item_rest_correlation] == pytest.approx([alpha(x), alpha(rest), x[item].corr(rest.sum(axis=1))], rel=1e-9)


def test_adherence_adjusted_effects_match_subject_rows(spark, smallest):
    got = adherence.adherence_adjusted_effects(spark, smallest).toPandas()
    change = cleaning.change_table(spark, smallest).toPandas()
    inputs = StudyInputs(spark, smallest)
    used = adherence.usage_by_wave_frame(inputs).toPandas().set_index("email").adhered
    missed = adherence.absences_by_subject(inputs).toPandas().set_index("email").faltas
    assert len(got) == 6
    for r in got.itertuples():
        own, control = (change[(change.outcome == r.outcome) & (change.arm == arm)] for arm in (r.arm, "WL"))
        a = own.email.map(used).eq(True) if r.arm == "App" else own.email.map(missed).lt(5)
        s, itt = a.mean(), own.delta.mean() - control.delta.mean()
        error = math.sqrt((own.delta - itt / s * a).var() / len(own) + control.delta.var() / len(control)) / s
        assert (r.n, r.n_adhered) == (len(own), a.sum())
        assert [r.itt, r.effect, r.std_error, r.ci_low] == pytest.approx([itt, itt / s, error, itt / s - 1.96 * error])
