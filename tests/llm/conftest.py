import pytest

from tests.llm.rows import COLUMNS, odd_documents


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_documents(), COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)
