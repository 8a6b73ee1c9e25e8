"""Tests for session settings and concurrent actions."""

from __future__ import annotations

import time

import pytest

from postweir.session import ObjectStore, run_concurrently, temporary_settings


def test_temporary_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.postweir.unset": "yes"}
    original_values = [spark.conf.get(key, None) for key in overrides]
    with pytest.raises(ZeroDivisionError), temporary_settings(spark, overrides):
        assert [spark.conf.get(key) for key in overrides] == ["3", "yes"]
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == original_values


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def run_slow_action():
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_action)
    assert completed


def test_object_store_sets_hadoop_conf_and_hides_secret_in_repr(spark):
    # These are dummy credentials.
    store = ObjectStore("https://store.example", "name", "hidden")
    store.connect(spark)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    actual = [
        hadoop_conf.get(f"fs.s3a.{key}")
        for key in ("endpoint", "access.key", "secret.key")
    ]
    assert actual == ["https://store.example", "name", "hidden"]
    assert "hidden" not in repr(store)
