"""Utilities for tuning query plans and moving small results in and out of Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SPLITS_PER_CORE = 3


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Predicate pushdown inlines a projected expression everywhere the filter references it.
    Catalyst cannot do this with a generator's output, so the generator acts as a barrier.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(F.struct(*fields))))


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a stored table by its unique key if its partitions use at most half the cores.

    Spark sizes tasks by bytes read, which yields too few tasks for expensive per-row work.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key) if 2 * df.rdd.getNumPartitions() <= n_cores else df
    )


@contextmanager
def in_short_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily read files in several splits per core, unless `minPartitionNum` is already set.

    Spark targets one split per core and usually gets a few more. The extra tasks form a second
    wave that takes as long as the first while the remaining cores sit idle.
    """
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(
        _MIN_PARTITIONS_SETTING,
        _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_SETTING)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def run_in_parallel(
    spark: SparkSession, *tasks: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent callables concurrently so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(at_once or len(tasks) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation in the plan, which needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output: str = "sort_position",
    start: int = 1,
) -> DataFrame:
    """Add row numbers in the given order. The window is unpartitioned, so `df` must be small."""
    return df.withColumn(
        output, row_number().over(Window.orderBy(*order_by)) + (start - 1)
    )
