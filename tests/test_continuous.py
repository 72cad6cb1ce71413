"""Running sums, quartiles and densities of continuous values against numpy. Values are made up for the tests or read from the smallest tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from trialworks.operators.continuous import binned_density, exact_quartiles, running_sums
from trialworks.operators.stat_tests import kruskal_wallis, rank_sum_vs_reference
from trialworks.plans import cleaning, summaries


@pytest.fixture(scope="module")
def values(spark):
    """Three groups: a continuous one with a far outlier, one with ties, one of equal values; nulls do not count."""
    pick = np.random.default_rng(2)
    groups = {"a": np.r_[pick.standard_normal(3000), 25.0], "b": pick.integers(0, 5, 400).astype(float), "c": np.full(9, 2.0)}
    rows = [(g, float(v)) for g, own in groups.items() for v in own] + [("a", None)]
    return groups, spark.createDataFrame(rows, "g string, v double").repartition(5)


def test_running_sums_cross_ranges(spark):
    rows = [(g, float(i), i % 4) for g in "ab" for i in range(500)]
    got = running_sums(spark.createDataFrame(rows, "g string, v double, w long").repartition(3), ["g"], "v", {"upto": "w"}).collect()
    assert sorted((r.g, r.v, r.upto) for r in got) == [(g, float(i), sum(j % 4 for j in range(i + 1))) for g in "ab" for i in range(500)]


def test_quartiles_interpolate(values):
    groups, df = values
    for r in exact_quartiles(df, ["g"], "v").collect():
        assert r.n == len(groups[r.g])
        assert [r.q1, r.median, r.q3] == pytest.approx(np.quantile(groups[r.g], [0.25, 0.5, 0.75]), rel=1e-12)


def _direct(own: np.ndarray, x: np.ndarray) -> tuple[float, np.ndarray]:
    q1, q3 = np.quantile(own, [0.25, 0.75])
    h = 0.9 * (min(own.std(ddof=1), (q3 - q1) / 1.34) or own.std(ddof=1)) * len(own) ** -0.2
    return h, np.exp(-0.5 * ((x[:, None] - own) / h) ** 2).sum(1) / math.sqrt(2 * math.pi) / len(own) / h


def test_binned_densities_stay_within_a_percent(values):
    groups, df = values
    got = binned_density(df, ["g"], "v").toPandas().sort_values("point")
    for g in "ab":
        own = got[got.g == g]
        h, density = _direct(groups[g], own.x.to_numpy())
        assert len(own) == 512 and own.x.iloc[[0, -1]].tolist() == pytest.approx([groups[g].min(), groups[g].max()])
        assert own.bandwidth.to_numpy() == pytest.approx(h, rel=1e-9)
        assert own.density.to_numpy() == pytest.approx(density, rel=0.01, abs=1e-300)
    assert got[got.g == "c"][["density", "bandwidth"]].isna().all().all() and (got.g == "c").sum() == 512


def test_time_weighted_means_match_subject_rows(spark, smallest):
    got = summaries.time_weighted_scores(spark, smallest).toPandas().set_index(["email", "outcome"]).score
    raw = pd.read_parquet(os.path.join(smallest, "questionnaire_responses.parquet"), columns=["submission_id", "submitted_at"]).drop_duplicates("submission_id")
    rows = cleaning.assessments_table(spark, smallest).toPandas().merge(raw, on="submission_id").dropna(subset=["submitted_at"])
    want = {}
    for email, own in rows.sort_values(["submitted_at", "wave"]).drop_duplicates(["email", "submitted_at"], keep="last").groupby("email"):
        at = own.submitted_at.astype("datetime64[us]").astype("int64").to_numpy(float)
        if len(own) > 1:
            want |= {(email, o): np.trapezoid(own[c].to_numpy(float), at) / (at[-1] - at[0]) for o, c in cleaning.OUTCOMES}
    assert got.to_dict() == pytest.approx(want)
    assert len(summaries.violin_density_binned(spark, smallest).columns) == 6


def _mid_ranks(values: pd.Series) -> pd.Series:
    return values.rank(method="average")


def test_rank_tests_agree_with_ranks_spread_over_tasks(spark):
    pick = np.random.default_rng(5)
    rows = [(o, "abc"[i % 3], float(v)) for o in ("few", "many")
            for i, v in enumerate(pick.integers(0, 9, 600) if o == "few" else pick.standard_normal(600))]
    df = spark.createDataFrame([*rows, ("few", "a", None)], "o string, arm string, v double").repartition(4)
    for test, more in ((kruskal_wallis, {}), (rank_sum_vs_reference, {"reference": "a"})):
        plain, spread = (sorted(test(df, ["o"], "arm", "v", **more, **how).collect()) for how in ({}, {"sums": running_sums}))
        assert len(plain) == len(spread) > 1
        for a, b in zip(plain, spread):
            assert list(a[:2]) == list(b[:2]) and list(a[2:]) == pytest.approx(list(b[2:]), rel=1e-12)


def test_mean_scores_are_ranked_as_by_pandas(spark, smallest):
    scores = summaries.time_weighted_scores(spark, smallest).toPandas()
    got = summaries.mean_score_rank_tests(spark, smallest).toPandas()
    assert len(got) == 9
    for r in got.itertuples():
        own = scores[scores.outcome == r.outcome]
        if r.method == "rank-sum":
            own = own[own.arm.isin(["WL", r.arm])]
            control = own.arm == "WL"
            want = _mid_ranks(own.score)[control].sum() - control.sum() * (control.sum() + 1) / 2
        else:
            n, ranks = len(own), _mid_ranks(own.score).groupby(own.arm)
            ties = own.score.value_counts()
            want = (12 / (n * (n + 1)) * (ranks.sum() ** 2 / ranks.count()).sum() - 3 * (n + 1)) / (1 - (ties ** 3 - ties).sum() / (n ** 3 - n))
        assert r.n == len(own) and r.statistic == pytest.approx(want, rel=1e-9) and 0 <= r.p <= 1
