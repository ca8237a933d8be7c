"""Tests that a salted join shuffles each large payload once per salt bucket."""

from tests.running import task_limits
from tests.test_traffic import shuffled
from tickfold.operators.skew import salted_join


def test_payloads_are_shuffled_only_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    payloads = session.range(100).selectExpr(
        "id AS key", "transform(sequence(1, 1000), n -> xxhash64(id, n)) AS load"
    )
    requests = session.range(131).selectExpr("id", "greatest(id - 30, 0) AS key")
    with task_limits(session, requestsPerLane=10):
        joined = salted_join(requests, payloads, ["key"], ["id"], "left")
    assert shuffled(joined) < 1.5 * 100 * 1000 * 8
    assert (
        joined.sort("id").collect()
        == requests.join(payloads, "key", "left").sort("id").collect()
    )
