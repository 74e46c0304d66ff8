"""Tests for reading SparkSession configuration."""

import pytest

from sparkroster.session import get_broadcast_threshold


@pytest.mark.parametrize(
    ("setting", "expected"),
    [("-1", -1), ("512b", 512), ("64k", 2**16), ("10MB", 10 * 2**20)],
)
def test_broadcast_threshold_is_converted_to_bytes(spark, setting, expected):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(session) == expected
