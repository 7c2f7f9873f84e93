"""Tests that scratch tables use the shared checkpoint directory and runs delete only their own."""

from types import SimpleNamespace

import pytest

from reviewdesk.session import held_setting, run_concurrently
from reviewdesk.sources.files import glob_paths
from reviewdesk.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    RollingCheckpoint,
    materialize,
    materialize_step,
    scratch_path,
    scratch_scope,
)


def session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    def list_scratch_dirs():
        return glob_paths(spark, f"{spark.conf.get(CHECKPOINT_DIR_KEY)}/*/scoped-*")

    unscoped_df = materialize(spark.range(3), "scoped")
    dirs_before = list_scratch_dirs()
    with scratch_scope(spark):
        run_concurrently(spark, *[lambda: materialize(spark.range(1), "scoped")] * 2)
        assert len(list_scratch_dirs()) == len(dirs_before) + 2
    assert list_scratch_dirs() == dirs_before
    assert unscoped_df.count() == 3


def test_materialize_step_keeps_result_and_deletes_intermediates(spark):
    with materialize_step(spark, "step-result") as store:
        result_df = store(materialize(spark.range(3), "step-helper").distinct())
    (remaining_dir,) = glob_paths(
        spark, f"{spark.conf.get(CHECKPOINT_DIR_KEY)}/*/step-*"
    )
    assert "step-result" in remaining_dir and result_df.count() == 3


def test_rolling_checkpoint_keeps_only_latest_result_and_preserves_input(spark):
    checkpoint = RollingCheckpoint(spark)
    df = input_df = materialize(spark.range(1), "start")
    for _ in range(3):
        with checkpoint.step("running") as store:
            df = store(df.selectExpr("id + 1 AS id"))
        assert (
            len(glob_paths(spark, f"{spark.conf.get(CHECKPOINT_DIR_KEY)}/*/running-*"))
            == 1
        )
    assert df.first().id == 3 and input_df.count() == 1


def test_held_setting_is_restored_when_contexts_exit_out_of_order(spark):
    key = "spark.sql.files.openCostInBytes"
    first = held_setting(spark, key, "1")
    second = held_setting(spark, key, "2")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "2"
    assert spark.conf.get(key, None) is None


def test_only_local_session_falls_back_to_temp_dir():
    assert scratch_path(session_without_checkpoint_dir("local[2]"), "x").startswith(
        "file://"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_path(session_without_checkpoint_dir("yarn"), "x")
