"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing here lives on an executor's own disk, so losing an executor loses no finished step.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CHECKPOINT_ENV_VAR = "PRICEWRIGHT_LOCAL_CHECKPOINT_DIR"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    The setting is optional only in local mode, which falls back to the environment variable
    named by `CHECKPOINT_ENV_VAR`, then to a subdirectory of the Spark warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        sc.setCheckpointDir(
            configured_dir or os.environ.get(CHECKPOINT_ENV_VAR, default_dir)
        )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_workspace_root(spark: SparkSession) -> str:
    """Return this library's subdirectory of the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/pricewright"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the workspace root."""
    return f"{get_workspace_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`. Use for aggregates that several downstream steps read in full."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet table and read it back.

    Use for large tables, since downstream steps benefit from column pruning.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_briefly(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` in a temporary Parquet table, read back with `spark` and deleted on exit."""
    root, name = new_work_folder(spark, "stage").rsplit("/", 1)
    try:
        rows.write.parquet(f"{root}/{name}")
        yield spark.read.schema(rows.schema).parquet(f"{root}/{name}")
    finally:
        Folder(spark, root).remove_own(name)


def summarize_staged(
    rows: DataFrame, summarize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stage expensive `rows` for a multi-pass summary, keeping only its small, checkpointed result."""
    with stored_briefly(rows.sparkSession, rows) as staged_df:
        return checkpointed(summarize_fn(staged_df))
