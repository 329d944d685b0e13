"""Session settings for large runs."""

from __future__ import annotations

import pytest

from ledgerflow import settings


def test_partitions_follow_the_shuffle_size():
    assert settings.shuffle_partitions(0) == 200
    assert settings.shuffle_partitions(100 * 1024**4) == 819200
    assert settings.shuffle_partitions(1, minimum=1) == 1
    with pytest.raises(ValueError):
        settings.shuffle_partitions(-1)


def test_launch_settings_win(spark):
    before = {k: spark.conf.get(k, None) for k in settings.scale_settings(1).keys()}
    try:
        applied = settings.apply(spark, shuffle_bytes=10 * 1024**4)
        # The test session is launched with 8 shuffle partitions and UTC.
        assert "spark.sql.shuffle.partitions" not in applied
        assert "spark.sql.session.timeZone" not in applied
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert applied["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "81920"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
