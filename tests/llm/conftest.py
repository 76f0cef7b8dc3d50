"""SparkSession fixtures for the text operator tests."""

import pytest
from pyspark.sql import SparkSession

from erapanel.runtime.limits import BROADCAST_ROW_LIMIT


@pytest.fixture(scope="session")
def unbroadcast(spark: SparkSession) -> SparkSession:
    """Return a session with a very low broadcast limit, forcing shuffle joins as on a large corpus."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROW_LIMIT.setting, 3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session
