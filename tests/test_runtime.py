"""Tests for scratch paths, concurrent steps and retries."""

import time
from types import SimpleNamespace

import pytest

from candleworks.runtime import (
    CHECKPOINT_SETTING,
    call_with_retries,
    new_scratch_path,
    run_concurrently,
)


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: conf.get(CHECKPOINT_SETTING)
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(session).startswith("hdfs:///shared/candleworks-")
    assert new_scratch_path(session) != new_scratch_path(session)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(make_fake_cluster_session({}))


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    finished = []

    def run_slow_step():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError) as exc_info:
        run_concurrently(spark, lambda: 1 / 0, run_slow_step, lambda: {}["missing"])
    assert finished and "KeyError" in exc_info.value.__notes__[0]


def test_retries_stop_after_first_success():
    divisors = iter([0, 0, 4, 2])
    assert (
        call_with_retries(lambda: 1 / next(divisors), attempts=5, pause_seconds=0)
        == 0.25
    )
