"""Tests for the session helpers, which must leave the caller's Spark session unchanged."""

import pytest

from tests.settings import scoped_settings
from tidebook.session import default_settings, run_concurrently

CHOSEN = "spark.sql.files.maxPartitionBytes"
OPEN = "spark.sql.files.minPartitionNum"


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    with scoped_settings(spark, {CHOSEN: "1000"}):
        with pytest.raises(InterruptedError), default_settings(
            spark, {CHOSEN: "2", OPEN: "2"}
        ):
            assert (spark.conf.get(CHOSEN), spark.conf.get(OPEN)) == ("1000", "2")
            raise InterruptedError
        assert (spark.conf.get(CHOSEN), spark.conf.get(OPEN, None)) == ("1000", None)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [9, 1, 5, 3, 7]
    ) == [9, 1, 5, 3, 7]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
