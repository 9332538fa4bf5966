"""Tests for SparkSession setup and the location of checkpoints and scratch tables."""

import tempfile
from pathlib import Path
from unittest.mock import Mock

import pytest

from fuelmart.session import (
    CHECKPOINT_SETTING,
    build_session,
    checkpoint,
    new_scratch_path,
    get_shared_folder,
)
from tests.builders import get_file_mtimes


def mock_session_without_shared_folder(master: str) -> Mock:
    session = Mock(conf={})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_build_session_preserves_active_session_config(spark):
    conf_before = spark.conf.getAll
    assert build_session().conf.getAll == conf_before


def test_checkpoints_and_scratch_paths_use_shared_folder(spark):
    shared_folder = spark.conf.get(CHECKPOINT_SETTING)
    n_files_before = len(get_file_mtimes(shared_folder))
    assert checkpoint(spark.range(3)).count() == 3
    assert len(get_file_mtimes(shared_folder)) > n_files_before
    assert new_scratch_path(spark, "x").startswith(shared_folder)
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_session_without_shared_folder(master))


def test_local_mode_falls_back_to_temp_folder(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = mock_session_without_shared_folder("local[8]")
    get_shared_folder(session)
    (checkpoint_dir,) = session.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).parent == tmp_path
