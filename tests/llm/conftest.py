import pytest

from plantfeed.llm.joins import BROADCAST_SETTING
from plantfeed.session import overriding


@pytest.fixture(params=[1 << 20, -1], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    """Run a test twice: with broadcast joins enabled for small tables, and with them disabled."""
    with (
        overriding(spark, BROADCAST_SETTING, request.param),
        overriding(spark, "spark.sql.autoBroadcastJoinThreshold", request.param),
    ):
        yield


@pytest.fixture(scope="session")
def finely_split(spark):
    """Return a session that shuffles even tiny tables into many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
