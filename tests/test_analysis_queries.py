"""Analysis queries against direct computations on the smallest tables."""

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest

from trialworks.plans import audits, cleaning, effects, summaries


@pytest.fixture(scope="module")
def change(spark, smallest):
    return cleaning.change_table(spark, smallest).toPandas()


def t_two_sided(t: float, df: float) -> float:
    """Two-sided Student t tail by integrating the density (no statistics library needed)."""
    x = np.linspace(abs(t), abs(t) + 60.0, 600_001)
    log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    density = np.exp(log_c - (df + 1) / 2 * np.log1p(x * x / df))
    return float(2 * np.trapezoid(density, x))


def test_welch_pairs_match_direct_formula(spark, smallest, change):
    got = effects.welch_pairwise_arms(spark, smallest).toPandas()
    arms = sorted(change["arm"].unique())
    assert len(got) == change["outcome"].nunique() * len(list(itertools.combinations(arms, 2)))
    for r in got.itertuples():
        a = change[(change.outcome == r.outcome) & (change.arm == r.arm_a)]["delta"].to_numpy(float)
        b = change[(change.outcome == r.outcome) & (change.arm == r.arm_b)]["delta"].to_numpy(float)
        va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
        t = (a.mean() - b.mean()) / math.sqrt(va + vb)
        df = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
        assert (r.n_a, r.n_b) == (len(a), len(b))
        assert r.mean_a == pytest.approx(a.mean(), rel=1e-12) and r.mean_b == pytest.approx(b.mean(), rel=1e-12)
        assert r.t == pytest.approx(t, rel=1e-9) and r.df == pytest.approx(df, rel=1e-9)
        assert r.p == pytest.approx(t_two_sided(t, df), abs=1e-6)
        assert r.p <= r.p_adj <= 1


def test_treatment_effects_match_direct_formulas(spark, smallest, change):
    got = effects.treatment_effects(spark, smallest).toPandas()
    assert len(got) == 6
    for outcome, rows in got.groupby("outcome"):
        want = {}
        x = change[(change.outcome == outcome) & (change.arm == "WL")]["delta"].to_numpy(float)
        for r in rows.itertuples():
            y = change[(change.outcome == outcome) & (change.arm == r.arm)]["delta"].to_numpy(float)
            if (outcome, r.arm) == ("UCLA-3", "App"):
                both = pd.Series(np.concatenate([x, y]))
                n, ties = len(both), both.value_counts().to_numpy(float)
                w = both.rank()[:len(x)].sum() - len(x) * (len(x) + 1) / 2
                var = len(x) * len(y) / 12 * (n + 1 - (ties ** 3 - ties).sum() / (n * (n - 1)))
                p = math.erfc((w - len(x) * len(y) / 2 - 0.5) / math.sqrt(2 * var)) / 2
                assert r.method == "rank-sum" and r.statistic == pytest.approx(w) and math.isnan(r.df)
            else:
                vx, vy = x.var(ddof=1) / len(x), y.var(ddof=1) / len(y)
                t = (x.mean() - y.mean()) / math.sqrt(vx + vy)
                df = (vx + vy) ** 2 / (vx ** 2 / (len(x) - 1) + vy ** 2 / (len(y) - 1))
                half = t_two_sided(t, df) / 2
                p = half if t > 0 else 1 - half
                assert r.method == "Welch" and r.statistic == pytest.approx(t, rel=1e-9) and r.df == pytest.approx(df, rel=1e-9)
            assert r.p == pytest.approx(p, abs=1e-6)
            want[r.arm] = p
        low, high = sorted(want.values())
        for r in rows.itertuples():
            assert r.p_adj == pytest.approx(min(high, 2 * low) if want[r.arm] == low else high, abs=1e-6)


def test_kruskal_wallis_matches_ranks(spark, smallest, change):
    got = effects.kruskal_wallis_change(spark, smallest).toPandas().set_index("outcome")
    for outcome, group in change.groupby("outcome"):
        ranks = group["delta"].rank(method="average")
        n = len(group)
        h = 12 / (n * (n + 1)) * sum(ranks[group.arm == a].sum() ** 2 / (group.arm == a).sum()
                                     for a in group.arm.unique()) - 3 * (n + 1)
        ties = group["delta"].value_counts().to_numpy(float)
        h /= 1 - (ties ** 3 - ties).sum() / (n ** 3 - n)
        row = got.loc[outcome]
        assert row["n"] == n and row["df"] == group.arm.nunique() - 1
        assert row["h"] == pytest.approx(h, rel=1e-9)


def test_approx_quartiles_within_rank_error(spark, smallest):
    got = summaries.approx_outcome_quartiles(spark, smallest).toPandas()
    long = cleaning.assessments_long(spark, smallest).toPandas()
    for r in got.itertuples():
        values = np.sort(long[(long.outcome == r.outcome) & (long.wave == r.wave) & (long.arm == r.arm)]["score"]
                         .dropna().to_numpy(float))
        n = len(values)
        assert r.n == n
        for q, returned in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = np.nonzero(values == returned)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_approx_distinct_subjects_within_five_percent(spark, smallest):
    got = audits.approx_distinct_subjects_per_file(spark, smallest).toPandas().set_index("source_file")
    raw = pd.read_parquet(os.path.join(smallest, "questionnaire_responses.parquet"), columns=["source_file", "email"])
    raw["key"] = raw["email"].map(lambda e: None if e is None else (" ".join(e.lower().split()) or None))
    for source, group in raw.groupby("source_file"):
        exact = group["key"].dropna().nunique()
        assert got.loc[source, "n_rows"] == len(group)
        assert abs(got.loc[source, "n_subjects"] - exact) <= 0.05 * exact


def test_violin_density_is_the_direct_kernel_sum(spark, smallest, change):
    got = summaries.outcome_violin_density(spark, smallest).toPandas()
    values = pd.concat([change.assign(time="pre", value=change["pre"]), change.assign(time="post", value=change["post"])])
    values = values[values["value"].between(0, 30)]
    checked = 0
    for (outcome, time, arm), group in got.groupby(["outcome", "time", "arm"]):
        x = values[(values.outcome == outcome) & (values.time == time) & (values.arm == arm)]["value"].to_numpy(float)
        if len(np.unique(x)) < 2:
            assert group["density"].isna().all()
            continue
        q1, q3 = np.quantile(x, [0.25, 0.75])
        sd = x.std(ddof=1)
        spread = min(sd, (q3 - q1) / 1.34) or sd
        h = 0.9 * spread * len(x) ** -0.2
        grid = np.linspace(x.min(), x.max(), 512)
        direct = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        group = group.sort_values("point")
        assert list(group["point"]) == list(range(1, 513))
        assert np.allclose(group["x"], grid, atol=1e-9) and group["bandwidth"].iloc[0] == pytest.approx(h, abs=1e-9)
        assert np.allclose(group["density"], direct, rtol=0.01)
        checked += 1
    assert checked > 0


def upper_normal(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def test_rank_sum_matches_mid_ranks(spark, smallest, change):
    got = effects.rank_sum_vs_control(spark, smallest).toPandas()
    assert len(got) == change["outcome"].nunique() * (change["arm"].nunique() - 1)
    for r in got.itertuples():
        x = change[(change.outcome == r.outcome) & (change.arm == "WL")]["delta"]
        y = change[(change.outcome == r.outcome) & (change.arm == r.arm)]["delta"]
        both = pd.concat([x, y], ignore_index=True)
        ranks = both.rank(method="average")
        nx, ny = len(x), len(y)
        w = ranks[:nx].sum() - nx * (nx + 1) / 2
        ties = both.value_counts().to_numpy(float)
        big_n = nx + ny
        var = nx * ny / 12 * (big_n + 1 - (ties ** 3 - ties).sum() / (big_n * (big_n - 1)))
        z = (w - nx * ny / 2 - 0.5) / math.sqrt(var)
        assert (r.n_control, r.n_arm) == (nx, ny)
        assert r.w == pytest.approx(w, rel=1e-12) and r.z == pytest.approx(z, rel=1e-9)
        assert r.p == pytest.approx(upper_normal(z), rel=1e-6, abs=1e-12)


def test_one_false_discovery_family(spark, smallest):
    got = effects.fdr_adjusted_test_family(spark, smallest).toPandas()
    assert set(got["method"]) == {"Welch", "rank-sum"}
    known = got[got["p"].notna()].sort_values("p")
    m = len(known)
    p = known["p"].to_numpy()
    adjusted = np.minimum.accumulate((m * p / np.arange(1, m + 1))[::-1])[::-1].clip(max=1)
    assert np.allclose(known["p_adj"].to_numpy(), adjusted, rtol=1e-12)
    assert got.loc[got["p"].isna(), "p_adj"].isna().all()


def silverman(x: np.ndarray) -> float:
    q1, q3 = np.quantile(x, [0.25, 0.75])
    sd = x.std(ddof=1)
    spread = min(sd, (q3 - q1) / 1.34) or sd or abs(x[0]) or 1.0
    return 0.9 * spread * len(x) ** -0.2


def test_ridge_densities_share_bandwidth_and_grid(spark, smallest, change):
    got = summaries.change_ridge_density(spark, smallest).toPandas()
    for outcome, rows in got.groupby("outcome"):
        deltas = change[change.outcome == outcome]
        arms = sorted(rows["arm"].unique())
        h = np.mean([silverman(deltas[deltas.arm == a]["delta"].to_numpy(float)) for a in arms])
        grid = np.linspace(deltas["delta"].min() - 3 * h, deltas["delta"].max() + 3 * h, 512)
        for arm in arms:
            x = deltas[deltas.arm == arm]["delta"].to_numpy(float)
            part = rows[rows.arm == arm].sort_values("point")
            direct = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
            assert np.allclose(part["x"], grid, atol=1e-9)
            assert np.allclose(part["bandwidth"], h, atol=1e-9)
            assert np.allclose(part["density"], direct, rtol=0.01)


def royston_w(x: np.ndarray) -> float:
    """Shapiro-Wilk W with Royston's (1995) coefficients, for n above 11."""
    from statistics import NormalDist
    x = np.sort(x)
    n = len(x)
    m = np.array([NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    u = 1 / math.sqrt(n)
    mm = float(m @ m)
    an = m[-1] / math.sqrt(mm) + np.polyval([-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], u)
    an1 = m[-2] / math.sqrt(mm) + np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], u)
    phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
    a = m / math.sqrt(phi)
    a[0], a[1], a[-2], a[-1] = -an, -an1, an1, an
    return min(1.0, float((a @ x) ** 2 / ((x - x.mean()) ** 2).sum()))


def test_shapiro_wilk_of_change(spark, smallest, change):
    got = effects.normality_of_change(spark, smallest).toPandas()
    checked = 0
    for r in got.itertuples():
        x = change[(change.outcome == r.outcome) & (change.arm == r.arm)]["delta"].to_numpy(float)
        assert r.n == len(x)
        if len(x) > 11 and np.ptp(x) > 0:
            assert r.w == pytest.approx(royston_w(x), rel=1e-6)
            assert r.normal == (r.p > 0.05)
            checked += 1
    assert checked > 0


def kruskal_h(values: pd.Series, groups: pd.Series) -> float:
    ranks = values.rank(method="average")
    n = len(values)
    h = 12 / (n * (n + 1)) * sum(ranks[groups == g].sum() ** 2 / (groups == g).sum() for g in groups.unique()) \
        - 3 * (n + 1)
    ties = values.value_counts().to_numpy(float)
    return h / (1 - (ties ** 3 - ties).sum() / (n ** 3 - n))


def test_baseline_score_balance(spark, smallest, change):
    got = effects.baseline_score_balance(spark, smallest).toPandas().set_index("outcome")
    for outcome, group in change.groupby("outcome"):
        assert got.loc[outcome, "h"] == pytest.approx(kruskal_h(group["pre"], group["arm"]), rel=1e-9)


def royston_p(w: float, n: int) -> float:
    """Royston's (1995) normal approximation of Shapiro-Wilk p for n of 12 or more."""
    ln = math.log(n)
    mu = 0.0038915 * ln ** 3 - 0.083751 * ln ** 2 - 0.31082 * ln - 1.5861
    sigma = math.exp(0.0030302 * ln ** 2 - 0.082676 * ln - 0.4803)
    return upper_normal((math.log(1 - w) - mu) / sigma)


def test_normality_screen_of_pre_and_post(spark, smallest, change):
    got = effects.normality_screen(spark, smallest).toPandas()
    assert set(got["time"]) == {"pre", "post"}
    checked = 0
    for r in got.itertuples():
        x = change[(change.outcome == r.outcome) & (change.arm == r.arm)][r.time].to_numpy(float)
        assert r.n == len(x)
        if len(x) >= 12 and np.ptp(x) > 0:
            w = royston_w(x)
            assert r.w == pytest.approx(w, rel=1e-6)
            assert r.p == pytest.approx(royston_p(w, len(x)), rel=1e-5, abs=1e-12)
            checked += 1
    assert checked > 0
