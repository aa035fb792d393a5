import pytest

from tests.support import session_with


@pytest.fixture(scope="session")
def spark(spark):
    return session_with(spark, {"spark.sql.shuffle.partitions": "3"})
