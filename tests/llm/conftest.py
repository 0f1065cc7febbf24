import pytest


@pytest.fixture(scope="session")
def table(spark):
    """A DataFrame of rows in several partitions; schema as DDL."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
