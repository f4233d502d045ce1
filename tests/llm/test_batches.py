"""Tests that `small_batches` preserves the caller's session configuration."""

import pytest

from buycast.llm.batches import BATCH_BYTES_CONF, small_batches


def test_small_batches_restores_conf_on_error(spark):
    session = spark.newSession()
    with pytest.raises(InterruptedError), small_batches(session):
        assert int(session.conf.get(BATCH_BYTES_CONF).removesuffix("b")) < 2**21
        raise InterruptedError
    assert session.conf.get(BATCH_BYTES_CONF, None) is None


def test_small_batches_does_not_override_existing_conf(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "12345")
    with small_batches(session):
        assert session.conf.get(BATCH_BYTES_CONF) == "12345"
    assert session.conf.get(BATCH_BYTES_CONF) == "12345"
