import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from trialworks.operators import stat_tests as S
from trialworks.functions import distributions as D
from trialworks.plans.effects import rank_sum_effects, welch_vs_control

# Student's sleep data, treated as two unpaired samples.
X = [0.7, -1.6, -0.2, -1.2, -0.1, 3.4, 3.7, 0.8, 0.0, 2.0]
Y = [1.9, 0.8, 1.1, 0.1, -0.1, 4.4, 5.5, 1.6, 4.6, 3.4]


def two_samples(spark, x, y):
    return spark.createDataFrame([("g", "x", float(v)) for v in x] + [("g", "y", float(v)) for v in y],
                                 "k string, s string, v double")


def test_welch_worked_value(spark):
    m = S.moments(two_samples(spark, X, Y), ["k", "s"], "v")
    a = m.filter("s = 'x'").select("k", *[F.col(c).alias(f"a_{c}") for c in ("n", "mean", "var")])
    b = m.filter("s = 'y'").select("k", *[F.col(c).alias(f"b_{c}") for c in ("n", "mean", "var")])
    t, df = S.welch_statistic(F.col("a_mean"), F.col("a_var"), F.col("a_n"), F.col("b_mean"), F.col("b_var"),
                              F.col("b_n"))
    r = a.join(b, "k").select(t.alias("t"), df.alias("df"), S.welch_p(t, df, "greater").alias("pg"),
                              S.welch_p(t, df, "two-sided").alias("p2")).first()
    assert r.t == pytest.approx(-1.860813, abs=1e-6)
    assert r.df == pytest.approx(17.776474, abs=1e-6)
    assert r.pg == pytest.approx(0.960303, abs=1e-6)
    assert r.p2 == pytest.approx(0.079394, abs=1e-6)


def test_rank_sum_worked_value_and_symmetry(spark):
    df = two_samples(spark, X, Y)
    g = S.rank_sum_two_samples(df, ["k"], "s", "v", "x", "y", "greater").first()
    two = S.rank_sum_two_samples(df, ["k"], "s", "v", "x", "y", "two-sided").first()
    swapped = S.rank_sum_two_samples(df, ["k"], "s", "v", "y", "x", "two-sided").first()
    assert g.w == 25.5 and g.p == pytest.approx(0.970752, abs=1e-6)
    assert two.p == pytest.approx(0.069328, abs=1e-6)
    assert g.w + swapped.w == len(X) * len(Y)
    assert swapped.p == pytest.approx(two.p, abs=1e-12)


def test_shapiro_wilk_worked_values(spark):
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    rows = [("a", float(v)) for v in weights] + [("b", v) for v in X + Y] + [("c", 1.0), ("c", 1.0), ("c", 1.0)]
    out = {r.k: r for r in S.shapiro_wilk(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()}
    assert out["a"].w == pytest.approx(0.788815, abs=1e-6) and out["a"].p == pytest.approx(0.006704, abs=1e-6)
    assert out["b"].w == pytest.approx(0.946073, abs=1e-6) and out["b"].p == pytest.approx(0.311375, abs=1e-6)
    assert out["c"].w is None and out["c"].p is None


def brute_force_kruskal(groups):
    values = sorted(v for g in groups for v in g)
    n = len(values)
    rank = {}
    for v in set(values):
        positions = [i + 1 for i, w in enumerate(values) if w == v]
        rank[v] = sum(positions) / len(positions)
    ties = sum(values.count(v) ** 3 - values.count(v) for v in set(values))
    h = 12 / (n * (n + 1)) * sum(sum(rank[v] for v in g) ** 2 / len(g) for g in groups) - 3 * (n + 1)
    return h / (1 - ties / (n ** 3 - n))


def test_kruskal_wallis_worked_and_brute_force(spark):
    groups = [[2.9, 3.0, 2.5, 2.6, 3.2], [3.8, 2.7, 4.0, 2.4], [2.8, 3.4, 3.7, 2.2, 2.0]]
    rng = random.Random(7)
    tied = [[rng.randint(0, 6) for _ in range(rng.randint(3, 12))] for _ in range(4)]
    rows = [("w", i, v) for i, g in enumerate(groups) for v in g] + \
        [("t", i, float(v)) for i, g in enumerate(tied) for v in g]
    out = {r.k: r for r in S.kruskal_wallis(spark.createDataFrame(rows, "k string, s int, v double"),
                                            ["k"], "s", "v").collect()}
    assert out["w"].h == pytest.approx(0.771429, abs=1e-6) and out["w"].p == pytest.approx(0.679965, abs=1e-6)
    assert out["t"].h == pytest.approx(brute_force_kruskal(tied), rel=1e-9)
    assert out["t"].df == 3


def test_chi_square_worked_value_and_empty_cells(spark):
    cells = [("g", "r1", "a", 762), ("g", "r1", "b", 327), ("g", "r1", "c", 468), ("g", "r2", "a", 484),
             ("g", "r2", "b", 239), ("g", "r2", "c", 477), ("h", "r1", "a", 10), ("h", "r2", "b", 10)]
    out = {r.k: r for r in S.chi_square_independence(
        spark.createDataFrame(cells, "k string, r string, c string, n long"), ["k"], "r", "c").collect()}
    assert out["g"].statistic == pytest.approx(30.070149, abs=1e-6)
    assert out["g"].p == pytest.approx(2.953589e-07, rel=1e-6) and out["g"].df == 2
    assert out["h"].statistic == pytest.approx(20.0) and out["h"].min_expected == pytest.approx(5.0)


def brute_force_fisher(table):
    rows, cols = [sum(r) for r in table], [sum(c) for c in zip(*table)]
    n = sum(rows)

    def prob(t):
        num = sum(math.lgamma(v + 1) for v in rows + cols) - math.lgamma(n + 1)
        return math.exp(num - sum(math.lgamma(v + 1) for r in t for v in r))

    observed = prob(table)
    total = 0.0
    cells = [range(min(r, c) + 1) for r in rows[:-1] for c in cols[:-1]]
    for free in itertools.product(*cells):
        t = [list(free[i * (len(cols) - 1):(i + 1) * (len(cols) - 1)]) for i in range(len(rows) - 1)]
        t = [r + [rows[i] - sum(r)] for i, r in enumerate(t)]
        last = [cols[j] - sum(t[i][j] for i in range(len(t))) for j in range(len(cols))]
        t.append(last)
        if any(v < 0 for r in t for v in r):
            continue
        p = prob(t)
        if p <= observed * (1 + 1e-7):
            total += p
    return total


def test_simulated_fisher_is_near_the_exact_p(spark):
    assert brute_force_fisher([[3, 1], [1, 3]]) == pytest.approx(0.485714, abs=1e-6)
    assert brute_force_fisher([[3, 1, 0], [1, 2, 4]]) == pytest.approx(0.103030, abs=1e-6)
    rng = random.Random(3)
    tables = [[[3, 1], [1, 3]], [[3, 1, 0], [1, 2, 4]], [[5, 0, 0]]]
    tables += [[[rng.randint(0, 4) + (i == j) for i in range(3)] for j in range(3)] for _ in range(4)]
    cells = [(k, f"r{i}", f"c{j}", n) for k, t in enumerate(tables) for i, r in enumerate(t) for j, n in enumerate(r)]
    counts = spark.createDataFrame(cells, "k int, r string, c string, n long")
    found = {r.k: r for r in S.fisher_simulated(counts, ["k"], "r", "c").collect()}
    assert (found[2].p, found[2].std_error) == (1.0, 0.0)
    for k, table in enumerate(tables):
        assert found[k].n == sum(map(sum, table)) and found[k].n_draws == 1_000_000
        if k != 2:
            assert found[k].p == pytest.approx(brute_force_fisher(table), abs=0.003)
    again = S.fisher_simulated(counts.orderBy(F.desc("n")).repartition(5), ["k"], "r", "c").collect()
    assert {r.k: r for r in again} == found


def test_simulated_fisher_on_a_large_table(spark):
    """Two by two with many subjects, where the exact p is a sum over one cell."""
    a, b, c, d = 5200, 4800, 5050, 4950
    rows, col, n = (a + b, c + d), a + c, a + b + c + d
    log = [math.lgamma(col + 1) - math.lgamma(x + 1) - math.lgamma(col - x + 1) + math.lgamma(n - col + 1)
           - math.lgamma(rows[0] - x + 1) - math.lgamma(n - col - rows[0] + x + 1)
           - math.lgamma(n + 1) + math.lgamma(rows[0] + 1) + math.lgamma(rows[1] + 1) for x in range(rows[0] + 1) if x <= col and n - col - rows[0] + x >= 0]
    first = max(0, rows[0] - (n - col))
    exact = sum(math.exp(v) for v in log if v <= log[a - first] + 1e-7)
    counts = spark.createDataFrame([("x", "u", a), ("x", "v", b), ("y", "u", c), ("y", "v", d)], "r string, c string, n long")
    assert S.fisher_simulated(counts.withColumn("k", F.lit(1)), ["k"], "r", "c").first().p == pytest.approx(exact, abs=0.003)


def test_benjamini_hochberg(spark):
    df = spark.createDataFrame([("f", 0.01), ("f", 0.04), ("f", 0.03), ("g", 0.03), ("h", None)],
                               "fam string, p double")
    out = sorted((r.fam, r.p, r.p_adj) for r in S.benjamini_hochberg(df, ["fam"]).collect()
                 if r.p is not None)
    assert [round(x[2], 9) for x in out] == [0.03, 0.04, 0.04, 0.03]
    one = S.benjamini_hochberg(df.filter("fam = 'g'"), ["fam"], family_size=2).first()
    assert one.p_adj == pytest.approx(0.06)
    assert all(r.p <= r.p_adj <= 1 for r in S.benjamini_hochberg(df, ["fam"]).collect() if r.p is not None)


def test_tail_functions():
    assert D.t_upper(0.0, 7.3) == pytest.approx(0.5)
    assert D.chi2_upper(0.771429, 2) == pytest.approx(math.exp(-0.771429 / 2), rel=1e-12)
    assert D.normal_upper(1.959963984540054) == pytest.approx(0.025, rel=1e-12)


def test_equal_p_values_get_equal_adjusted_values(spark):
    df = spark.createDataFrame([("a", 0.03), ("b", 0.03), ("c", 0.2), ("d", None)], "test string, p double")
    adjusted = {r.test: r.p_adj for r in S.benjamini_hochberg(df, []).collect()}
    assert adjusted["a"] == adjusted["b"] == pytest.approx(0.045)
    assert adjusted["c"] == pytest.approx(0.2) and adjusted["d"] is None


def test_effects_keep_rows_without_a_control_or_without_variance(spark):
    rows = [("PHQ", "App", v) for v in (1, 2, 4)] + [("UCLA", "App", v) for v in (1, 3, 4)] + [("UCLA", "WL", 2)] * 3
    change = spark.createDataFrame(rows, "outcome string, arm string, delta int")
    assert {(r.outcome, r.statistic, r.p) for r in welch_vs_control(change, "WL").collect()} == {("PHQ", None, None), ("UCLA", None, None)}
    assert {(r.outcome, r.statistic, r.p) for r in rank_sum_effects(change, "WL").collect()} == {("PHQ", None, None), ("UCLA", None, None)}
