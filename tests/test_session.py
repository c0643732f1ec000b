"""Tests for session configuration and concurrent actions."""

from functools import partial

import pytest

from shelfwork.concurrency import run_in_parallel, once
from shelfwork.session import configure_session

SKEW_FACTOR = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"


def test_configure_session_preserves_user_settings(spark):
    session = spark.newSession()
    session.conf.set(SKEW_FACTOR, "9.0")
    configure_session(session)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert session.conf.get(SKEW_FACTOR) == "9.0"


def test_once_caches_results_and_exceptions_across_concurrent_calls(spark):
    calls = []

    class Steps:
        @once
        def invert(self, number):
            calls.append(number)
            return 1 / number

    steps = Steps()
    assert run_in_parallel(spark, *[partial(steps.invert, 4)] * 3) == [0.25] * 3
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, *[partial(steps.invert, 0)] * 3)
    assert calls == [4, 0]
