"""Every catalog query runs to completion on the tables of odd rows (nulls, copies, repeated keys)."""

import pytest

from trialworks.catalog import QUERIES


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_runs_on_odd_rows(spark, odd, name):
    df = QUERIES[name](spark, odd)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
