"""Regression models against direct fits on subject-level rows. All values are made up for the tests or read from the smallest tables."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from trialworks.operators.estimation import VisitPattern, fit_counted_logistic, fit_random_intercept
from trialworks.plans import cleaning, models
from trialworks.plans.study import StudyInputs


def direct_deviance(long: pd.DataFrame, subject_sd: float, residual_sd: float):
    """Restricted deviance and GLS means from every subject's own covariance matrix."""
    cells = sorted(set(zip(long.arm, long.wave)))
    left, right, total, logs = np.zeros((len(cells),) * 2), np.zeros(len(cells)), 0.0, 0.0
    for _, s in long.groupby("email"):
        x = np.array([[c == own for c in cells] for own in zip(s.arm, s.wave)], float)
        v = residual_sd ** 2 * np.eye(len(s)) + subject_sd ** 2
        inverse, y = np.linalg.inv(v), s.score.to_numpy(float)
        left, right = left + x.T @ inverse @ x, right + x.T @ inverse @ y
        total, logs = total + y @ inverse @ y, logs + np.linalg.slogdet(v)[1]
    means = np.linalg.solve(left, right)
    return total - right @ means + logs + np.linalg.slogdet(left)[1], dict(zip(cells, means)), np.linalg.inv(left), cells


def test_repeated_measures_match_subject_level_likelihood(spark, smallest):
    got = models.repeated_measures_effects(spark, smallest).toPandas()
    assert len(got) == 18
    long = cleaning.assessments_long(spark, smallest).toPandas()
    for outcome, rows in got.groupby("outcome"):
        own, r = long[long.outcome == outcome], rows.iloc[0]
        deviance, means, covariance, cells = direct_deviance(own, r.subject_sd, r.residual_sd)
        for a, b in ((1.02, 1), (0.98, 1), (1, 1.02), (1, 0.98)):
            assert direct_deviance(own, r.subject_sd * a, r.residual_sd * b)[0] > deviance
        for r in rows.itertuples():
            contrast = np.array([((c[0] == r.arm) - (c[0] == "WL")) * ((c[1] == r.wave) - (c[1] == 0)) for c in cells], float)
            assert r.n == len(own)
            assert r.estimate == pytest.approx(contrast @ [means[c] for c in cells], rel=1e-3, abs=1e-6)
            assert r.std_error == pytest.approx(math.sqrt(contrast @ covariance @ contrast), rel=1e-3)
            assert r.p == pytest.approx(math.erfc(abs(r.estimate / r.std_error) / math.sqrt(2)), abs=1e-3)


def test_a_group_without_a_visit_has_no_change():
    fit = fit_random_intercept([VisitPattern("a", (0, 1), 3, (3.0, 9.0), 40.0, 60.0), VisitPattern("b", (0,), 2, (5.0,), 13.0, 13.0)])
    assert fit.change("b", 0, 1) is None and fit.change("a", 0, 1)[0] == pytest.approx(2)


def test_subjects_without_variation_have_no_standard_deviations():
    fit = fit_random_intercept([VisitPattern("a", (0, 1), 4, (8.0, 8.0), 32.0, 64.0)])
    assert fit.subject_sd is None and fit.residual_sd is None


def test_attrition_matches_a_gradient_of_zero(spark, smallest):
    got = models.attrition_predictors(spark, smallest).toPandas()
    assert list(got.term) == ["intercept", "App", "GCBT", "phq", "gad", "ucla"]
    inputs = StudyInputs(spark, smallest)
    best = cleaning.best_per_wave(inputs).join(inputs.arm_of_subject(), "email").toPandas()
    base = best[best.wave == 0]
    y = ~base.email.isin(best[best.wave == 3].email).to_numpy()
    x = np.column_stack([np.ones(len(base)), base.arm == "App", base.arm == "GCBT", base.phq, base.gad, base.ucla]).astype(float)
    p = 1 / (1 + np.exp(-x @ got.estimate.to_numpy()))
    assert (got.n == len(base)).all() and (got.n_dropped == y.sum()).all()
    assert np.abs(x.T @ (y - p)).max() < 1e-5 * len(base)
    assert got.std_error.to_numpy() == pytest.approx(np.sqrt(np.diag(np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x))), rel=1e-6)


def test_separated_or_redundant_data_have_no_maximum():
    x = np.array([[1, a, b] for a, b in itertools.product((0, 1), range(4))], float)
    rows = np.full(8, 5.0)
    mixed = np.array([1, 2, 2, 3, 2, 2, 3, 4.0])
    assert fit_counted_logistic(x, rows, mixed) is not None
    for events in (np.zeros(8), rows, np.where(x[:, 2] > 1, 5.0, 0), np.where(x[:, 1] > 0, 5.0, mixed)):
        assert fit_counted_logistic(x, rows, events) is None
    assert fit_counted_logistic(np.column_stack([x, x[:, 1] + x[:, 2]]), rows, mixed) is None
    assert fit_counted_logistic(np.empty((0, 3)), np.empty(0), np.empty(0)) is None
