"""Tests for versioned tables and the workspace directory."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from pricewright.queries import models
from pricewright.sources.versioned import VersionedTable, read_output
from pricewright.sources.workspace import (
    CHECKPOINT_SETTING,
    get_checkpoint_dir,
    stored_briefly,
    get_workspace_root,
)


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def test_table_can_be_overwritten_from_its_own_data(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    previous_df = table.write(spark.range(2))
    table.write(table.read().selectExpr("id + 10 AS id"))
    assert (collect_ids(previous_df), collect_ids(read_output(spark, tmp_path))) == (
        [0, 1],
        [10, 11],
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path, failing_commit):
    table = VersionedTable(spark, tmp_path / "numbers")
    table.write(spark.range(2))
    with failing_commit("numbers"):
        table.write(spark.range(5))
    assert collect_ids(table.read()) == [0, 1]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_ids(table.read()) == [0, 1]


def test_mixing_overwrite_and_append_raises(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.write(spark.range(1))
    with pytest.raises(ValueError, match="both replaced and appended"):
        table.append(spark.range(1), 0)


def test_conflicting_commit_of_same_version_raises(spark, tmp_path):
    def commit_conflicting_version(_):
        VersionedTable(spark, tmp_path).write(spark.range(1))
        return {}

    with pytest.raises(FileExistsError):
        VersionedTable(spark, tmp_path).publish(commit_conflicting_version)


def test_cleanup_only_removes_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, tmp_path / "earlier run").write(spark.range(1))
    table_dir = shutil.copytree(tmp_path / "earlier run", tmp_path / "numbers")
    for size in range(6):
        VersionedTable(spark, table_dir).write(spark.range(size))
    table = VersionedTable(spark, table_dir)
    assert table.numbers() == [0, 4, 5, 6] and len(list(table_dir.glob("v*"))) == 4
    assert spark.read.parquet(*table.data_paths()).count() == 5


def test_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path, failing_commit):
    table = VersionedTable(spark, tmp_path)
    for batch_id in [0, 1, 2, 3, 4, 0, 5, 6]:
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
        if batch_id == 3:
            with failing_commit("segments"):
                table.compact(least_batches=2)
        table.compact(least_batches=2)
    spark.range(9).write.parquet(str(tmp_path / "v000006-stopped"))
    assert collect_ids(table.read()) == list(range(7)) and len(table.data_paths()) == 4
    assert not list(tmp_path.glob("v00000[0-3]-*"))


def test_queries_clean_up_staging_tables(spark, awkward_dir):
    models.baseline_errors(spark, awkward_dir).collect()
    assert not list(Path(get_workspace_root(spark)).glob("stage-*"))


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        VersionedTable(spark, tmp_path).read()


def test_cluster_requires_explicit_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_staging_tables_use_checkpoint_dir_and_are_removed(spark):
    with stored_briefly(spark, spark.range(3)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert file.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
    assert spark.conf.get(CHECKPOINT_SETTING, None) in (None, get_checkpoint_dir(spark))
    assert not file.parent.exists()
