"""Hard negatives against a brute-force version. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialworks.llm import hard_negatives as module
from trialworks.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, v array<double>, label int, row int, id string"


def _brute_force(rows: list[tuple], every: int) -> list[tuple]:
    sound = [(i, np.floor(256 * np.array(v)).astype(int), l) for i, v, l in rows
             if i is not None and v and l is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, x, l in sound:
        if a % every:
            continue
        scores = sorted((-int(x @ y), i, m) for i, y, m in sound if len(x) == len(y) and i != a)
        for p, i, _ in [s for s in scores if s[2] == l][:5]:
            near = [s for s in scores if s[2] != l and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(a, i, rank, n, -p, -q) for rank, (q, n, _) in enumerate(near, 1)]
    return sorted(out)


def _vectors() -> list[tuple]:
    """Clusters with equal and opposite vectors, labels of one to many rows, and odd rows."""
    pick = np.random.default_rng(4)
    centres = pick.standard_normal((6, 20))
    rows = [(i, (centres[i % 6] + pick.standard_normal(20)).round(1).tolist(), int(pick.integers(0, 4))) for i in range(200)]
    rows += [(i, rows[i - 200][1], (i // 7) % 5) for i in range(200, 260)]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [0.0] * 20, [1.0, 2.0], [1.0, 1.5], [1.0, 1.9], [-1.0, -2.0]]
    return rows + [(260 + i, v, i % 2) for i, v in enumerate(odd)] + [(270, rows[0][1], None), (280, rows[0][1], 9)]


@pytest.mark.parametrize("anchors, vectors", [(4096, 8192), (7, 40)])
def test_hard_negatives_match_brute_force(table, monkeypatch, anchors, vectors):
    monkeypatch.setattr(module, "ANCHORS", anchors)
    monkeypatch.setattr(module, "VECTORS", vectors)
    rows = _vectors()
    found = hard_negatives(table([(*r, 1, "x") for r in rows], SCHEMA), "v", "vec_id", "label", F.col("vec_id") % 3 == 0)
    want = _brute_force(rows, 3)
    assert sorted(map(tuple, found.collect())) == want
    assert len(want) > 300


def test_a_scan_drops_most_vectors_before_their_last_columns(monkeypatch):
    pick = np.random.default_rng(5)
    vectors = np.floor(256 * pick.standard_normal((3000, 64)) * np.geomspace(3, 0.01, 64))
    block = module.Block(np.arange(3000), np.arange(3000), np.zeros(3000, int), vectors)
    anchor = module.Anchor(9, 0, vectors[9], [(-np.inf, np.inf)], True, 5)
    read = []
    monkeypatch.setattr(module.np, "ix_", lambda dims, rows, f=np.ix_: (read.append((len(dims), len(rows))), f(dims, rows))[1])
    anchor.scan(block)
    best = np.argsort(-(vectors @ vectors[9]), kind="stable")
    assert anchor.found[0][1].tolist() == best[best != 9][:5].tolist()
    assert sum(d * n for d, n in read) < 0.4 * vectors.size


def test_no_rows_have_no_hard_negatives(table):
    assert hard_negatives(table([], SCHEMA), "v", "vec_id", "label", F.lit(True)).collect() == []
    assert hard_negatives(table([(1, None, 1, 1, "x"), (None, [1.0], 1, 1, "x")], SCHEMA), "v", "vec_id", "label", F.lit(True)).collect() == []
