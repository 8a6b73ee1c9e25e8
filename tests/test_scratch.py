"""Tests that iterative jobs delete only the scratch tables they no longer need."""

from __future__ import annotations

import pytest

from postweir.sources.files import exists
from postweir.sources.scratch import IterationCheckpoints, materialize, scratch_scope


@pytest.mark.parametrize("keep", [1, 3])
def test_only_latest_checkpoints_are_retained(spark, keep):
    with scratch_scope(spark):
        state_df = initial_df = materialize(spark.range(1))
        checkpoints = IterationCheckpoints(spark, keep)
        paths = []
        for _ in range(4):
            with checkpoints.step():
                state_df = materialize(state_df.selectExpr("id + 1 AS id"))
            paths.append(state_df.inputFiles()[0])
        assert [exists(spark, path) for path in paths] == [False] * (4 - keep) + [
            True
        ] * keep
        assert (initial_df.first().id, state_df.first().id) == (0, 4)
    assert not any(exists(spark, path) for path in paths)


def test_failed_step_preserves_previous_checkpoint(spark):
    checkpoints = IterationCheckpoints(spark)
    with checkpoints.step():
        state_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), checkpoints.step():
        raise ZeroDivisionError
    assert state_df.count() == 3
