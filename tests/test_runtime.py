"""Tests for the shared checkpoint directory and the helpers that run Spark actions concurrently."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from reelrank import runtime


def test_materialize_checkpoints_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = runtime.materialize(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 5
    )
    assert Path(runtime.new_scratch_path(spark, "job")).parent == checkpoint_dir


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_locked_cached_property_computes_once_under_concurrent_access(spark):
    class SlowCounter:
        calls = 0

        @runtime.locked_cached_property
        def value(self):
            self.calls += 1
            time.sleep(0.2)
            return self.calls

    counter = SlowCounter()
    assert runtime.run_concurrently(spark, *[lambda: counter.value] * 4) == (1, 1, 1, 1)


def test_background_failure_propagates_and_skips_later_actions(spark):
    completed = []
    with pytest.raises(ZeroDivisionError), runtime.one_behind(spark) as submit:
        submit(lambda: completed.append("first"))
        submit(lambda: 1 / 0)
        submit(lambda: completed.append("third"))
    assert completed == ["first"]
