"""Streams that go on with a new checkpoint folder neither lose rows nor add them twice."""

import pytest

from tagscope.sources.batch_log import BatchLog


def test_counts_of_two_streams_are_not_mixed(spark, tmp_path):
    first, second = (BatchLog(spark, str(tmp_path / "counts"), name) for name in ("first", "second"))
    assert first.append_alone(0, spark.range(1)) and not first.append_alone(0, spark.range(1))
    with pytest.raises(RuntimeError):
        second.append_alone(0, spark.range(2))
