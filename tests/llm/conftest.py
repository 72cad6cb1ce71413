import pytest


@pytest.fixture
def table(spark):
    """Make a DataFrame from rows and a schema, over several partitions."""
    def make(rows, schema):
        return spark.createDataFrame(rows, schema).repartition(3)
    return make
