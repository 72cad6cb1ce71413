"""Models fitted from sums and counts that Spark gathers in one pass, so the fit does not grow with the subjects."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np


def two_sided_normal_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


@dataclass(frozen=True)
class VisitPattern:
    """Subjects of one group who were seen at the same visits.

    ``sums`` has their summed value at each of these ``visits``, ``squares`` the sum of all squared values and
    ``squared_totals`` the sum over subjects of each one's squared total."""

    group: str
    visits: tuple[int, ...]
    subjects: int
    sums: tuple[float, ...]
    squares: float
    squared_totals: float


@dataclass(frozen=True)
class RandomInterceptFit:
    """Means by (group, visit) with their covariance by group, and the two standard deviations."""

    means: Mapping[tuple[str, int], float]
    covariances: Mapping[tuple[str, int, int], float]
    subject_sd: float | None
    residual_sd: float | None

    def change(self, group: str, start: int, end: int) -> tuple[float, float | None] | None:
        """A group's mean change between two visits and its variance; None if either was never seen."""
        if (group, start) not in self.means or (group, end) not in self.means:
            return None
        variance = None if self.residual_sd is None else sum(
            sign * self.covariances[group, a, b] for sign, a, b in ((1, start, start), (1, end, end), (-2, start, end)))
        return self.means[group, end] - self.means[group, start], variance


def fit_random_intercept(patterns: Sequence[VisitPattern]) -> RandomInterceptFit:
    """A mean for every group and visit, a random intercept per subject and independent errors, by restricted maximum likelihood.

    Given the ratio of the two variances, the means and the error variance follow from generalized least squares, so the
    likelihood is searched over that ratio alone. Without values to spare, or where the model fits them exactly, the
    standard deviations are None."""
    groups = {g: sorted({v for p in patterns if p.group == g for v in p.visits}) for g in sorted({p.group for p in patterns})}
    values = sum(p.subjects * len(p.visits) for p in patterns)
    spare = values - sum(map(len, groups.values()))

    def solve(ratio: float):
        """Deviance, error variance, means and unscaled covariances at a ratio of subject to error variance."""
        total = sum(p.squares - ratio / (1 + ratio * len(p.visits)) * p.squared_totals for p in patterns)
        logs = sum(p.subjects * math.log1p(ratio * len(p.visits)) for p in patterns)
        means, inverses = {}, {}
        for group, visits in groups.items():
            left, right = np.zeros((len(visits), len(visits))), np.zeros(len(visits))
            for p in (p for p in patterns if p.group == group):
                at, k = [visits.index(v) for v in p.visits], len(p.visits)
                shrink = ratio / (1 + ratio * k)
                left[np.ix_(at, at)] += p.subjects * (np.eye(k) - shrink)
                right[at] += np.array(p.sums) - shrink * sum(p.sums)
            inverses[group] = np.linalg.inv(left)
            means[group] = inverses[group] @ right
            total -= right @ means[group]
            logs += np.linalg.slogdet(left)[1]
        error = max(total, 0.0) / spare if spare > 0 else 0.0
        return (spare * math.log(error) + logs if error > 0 else -math.inf), error, means, inverses

    # share = ratio / (1 + ratio) covers every ratio; the best grid point is refined by golden section.
    grid = np.linspace(0, 1, 201)[:-1]
    ratio_of = lambda share: share / (1 - share)
    best = int(np.argmin([solve(ratio_of(s))[0] for s in grid]))
    low, high = grid[max(0, best - 1)], min(grid[best] + grid[1], 1 - 1e-9)
    golden = (math.sqrt(5) - 1) / 2
    while high - low > 1e-10:
        a, b = high - golden * (high - low), low + golden * (high - low)
        low, high = (low, b) if solve(ratio_of(a))[0] <= solve(ratio_of(b))[0] else (a, high)
    ratio = min((0.0, ratio_of((low + high) / 2)), key=lambda r: solve(r)[0])
    _, error, means, inverses = solve(ratio)
    sound = spare > 0 and error > 1e-12 * max(1.0, sum(p.squares for p in patterns) / values)
    return RandomInterceptFit(
        {(g, v): float(means[g][i]) for g, visits in groups.items() for i, v in enumerate(visits)},
        {(g, v, w): float(error * inverses[g][i, j]) for g, visits in groups.items() for i, v in enumerate(visits) for j, w in enumerate(visits)},
        math.sqrt(ratio * error) if sound else None, math.sqrt(error) if sound else None)


def fit_counted_logistic(features: np.ndarray, rows: np.ndarray, events: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors of a logistic regression by maximum likelihood, from counted feature patterns.

    Pattern i stands for ``rows[i]`` rows, of which ``events[i]`` had the event. None where no unique finite maximum
    exists: features that determine each other, or data that a combination of features separates. There the
    coefficients grow by as much in each step and never settle."""
    if not len(features) or not 0 < events.sum() < rows.sum():
        return None
    spread = np.sqrt(np.average(features ** 2, axis=0, weights=rows))
    if (spread == 0).any():
        return None
    x = features / spread
    if np.linalg.matrix_rank((x * rows[:, None]).T @ x / rows.sum(), tol=1e-10) < x.shape[1]:
        return None

    def log_likelihood(b: np.ndarray) -> float:
        eta = x @ b
        return float(events @ eta - rows @ np.logaddexp(0, eta))

    beta, reached = np.zeros(x.shape[1]), -rows.sum() * math.log(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        information = (x * (rows * p * (1 - p))[:, None]).T @ x
        try:
            step = np.linalg.solve(information, x.T @ (events - rows * p))
        except np.linalg.LinAlgError:
            return None
        if not np.isfinite(step).all():
            return None
        if np.abs(step).max() < 1e-9 * (1 + np.abs(beta).max()):
            return beta / spread, np.sqrt(np.diag(np.linalg.inv(information))) / spread
        size = 1.0
        while (new := log_likelihood(beta + size * step)) < reached - 1e-9 * abs(reached) and size > 1e-6:
            size /= 2
        beta, reached = beta + size * step, new
    return None
