import pytest

from trialworks.catalog import QUERIES
from trialworks.compare import compare
from trialworks.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert compare(QUERIES[name](spark, odd), REFERENCE_SQL[name], odd) == []


@pytest.mark.parametrize("name", ["clean_assessments", "pre_post_change", "adverse_effect_frequency",
                                  "quarantine_invalid_submissions"])
def test_query_matches_reference_sql_on_smallest_scale(spark, smallest, name):
    assert compare(QUERIES[name](spark, smallest), REFERENCE_SQL[name], smallest) == []
