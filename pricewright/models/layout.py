"""Deterministic partitioning of training data for reproducible MLlib fits."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

_ROWS_PER_PARTITION = 250_000


def repartition_deterministically(
    df: DataFrame,
    n_rows: int,
    key_cols: Sequence[str] = ("row_id",),
    least_partitions: int = 2,
) -> DataFrame:
    """Repartition and sort within partitions by `key_cols`, which must form a unique key.

    MLlib samples per partition, so the fitted model would otherwise depend on the physical layout
    of the input.
    """
    n_partitions = max(least_partitions, math.ceil(n_rows / _ROWS_PER_PARTITION))
    return df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
