"""Pass texts to Python UDFs in batches sized by bytes rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Small enough that the arrays derived from one batch fit in the CPU cache.
BATCH_BYTES = 2**19
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession, n_bytes: int = 4 * BATCH_BYTES) -> None:
    """Limit Arrow batches to `n_bytes`, unless the session already configures a limit.

    By default a batch of texts can reach 64 MB, and each task holds several copies off-heap.
    """
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, n_bytes)


def sanitize_utf8(text: Column | str) -> Column:
    """Return the text as valid UTF-8: null becomes empty, and invalid bytes become U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def slice_by_size(
    sizes: np.ndarray | list[int], limit: int = BATCH_BYTES
) -> list[slice]:
    """Split items into contiguous slices, each smaller than `limit` excluding its first item."""
    offsets = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *offsets.tolist(), len(sizes)])
    ]


def slice_text_batches(texts: pa.Array) -> list[slice]:
    """Split texts into contiguous slices of about `BATCH_BYTES` each."""
    return slice_by_size(pc.binary_length(texts).to_numpy())


def map_texts(
    text: Column | str,
    make_mapper: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Apply an Arrow UDF to whole texts in batches of about `BATCH_BYTES`.

    `make_mapper` runs once per task and returns the function that maps a batch to its results.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for texts in batches:
            for batch_slice in slice_text_batches(texts):
                yield mapper(texts[batch_slice])

    return arrow_udf(map_batches, result_type)(sanitize_utf8(text))


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Group a flat array of values into lists of the given lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)
