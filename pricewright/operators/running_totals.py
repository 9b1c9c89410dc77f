"""Running totals over groups of any size, used for exact ranks, quantiles and positions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from pricewright.limits import TASK_ROWS
from pricewright.sources.workspace import checkpointed


def running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add `<measure>_before` (sum over preceding rows) and `<measure>_total` (sum over the group).

    `order_col` must be unique within a group, as it is after counting by value.

    A plain window would sort each group in one task. Instead, the data is range-partitioned into
    about `TASK_ROWS` rows per partition. Each partition is summed independently, then offset by
    the totals of preceding partitions. The input is evaluated once, eagerly.
    """
    input_cols = df.columns
    slice_keys = [*keys, "_slice"]
    df = checkpointed(df.withColumn("_slice", lit(0)))
    n_partitions = math.ceil(df.count() / TASK_ROWS.of(df.sparkSession))
    if n_partitions <= 1:
        return _window_running_totals(df, slice_keys, order_col, measures).drop(
            "_slice"
        )

    # Range boundaries are sampled, so checkpoint to give both uses below the same partitions.
    repartitioned = df.repartitionByRange(n_partitions, *keys, order_col)
    sliced = checkpointed(repartitioned.withColumn("_slice", spark_partition_id()))
    slice_totals = sliced.groupBy(slice_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    # Wrap the keys in a struct to make the join null-safe.
    join_key_expr = f"struct({', '.join(slice_keys)}) AS _piece"
    offsets = _window_running_totals(slice_totals, keys, "_slice", measures).selectExpr(
        join_key_expr, "struct(*) AS _offsets"
    )
    return (
        _window_running_totals(
            sliced.selectExpr("*", join_key_expr), ["_piece"], order_col, measures
        )
        .join(offsets, "_piece")
        .selectExpr(
            *input_cols,
            *(
                f"_offsets.{name}_before + {name}_before AS {name}_before"
                for name in measures
            ),
            *(f"_offsets.{name}_total" for name in measures),
        )
    )


def _window_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute `running_totals` with a plain window, for groups known to fit in one task."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window_prefix = (
        f"{partition_clause} ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    preceding_window = f"OVER ({window_prefix} 1 PRECEDING)"
    full_window = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    return df.selectExpr(
        "*",
        *(
            f"coalesce(sum({name}) {preceding_window}, 0) AS {name}_before"
            for name in measures
        ),
        *(f"sum({name}) {full_window} AS {name}_total" for name in measures),
    )
