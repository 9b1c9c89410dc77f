"""Shared streaming infrastructure: checkpointing, exactly-once writes and running aggregates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.conf import RuntimeConfig
from pyspark.sql.streaming import StreamingQuery

from pricewright.operators.frames import in_short_tasks
from pricewright.sources.versioned import VersionedTable
from pricewright.sources.workspace import stored_briefly

# Deduplication state outgrows the heap, so use RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress metrics costs an extra lookup for every new ID.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that write micro-batches to tables versioned by batch ID.

    On restart, Spark replays the incomplete batch, and tables that already committed it skip it.
    The checkpoint is stored in the output directory, since neither is usable without the other.
    """

    # Checkpoint name, so that different jobs can share an output directory.
    name: str
    # Deduplication key. There is no watermark to expire state, because duplicates must be
    # detected however late they arrive.
    id_column: str | None = None

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = str(output_dir)
        self._growing: list[VersionedTable] = []

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        """Filter and project the stream before any data is shuffled or staged."""
        return stream_df

    def stage(
        self, batch_df: DataFrame, batch_id: int
    ) -> AbstractContextManager[DataFrame]:
        """Materialize the batch so that `handle` can reuse it without recomputation."""
        return stored_briefly(self.spark, batch_df)

    def table(self, name: str) -> VersionedTable:
        """Return the output table with the given name."""
        return VersionedTable(self.spark, f"{self.output_dir}/{name}")

    def growing_table(self, name: str) -> VersionedTable:
        """Return an append-only output table and register it for periodic compaction."""
        self._growing.append(self.table(name))
        return self._growing[-1]

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), or else `availableNow`.

        The number of state store partitions is fixed on the first start and defaults to the
        session's shuffle partitions. Each partition adds overhead to every batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.stage(batch_df, batch_id) as staged_df:
                self.handle(staged_df, batch_id)
            for table in self._growing:
                table.compact()

        stream_df = self.narrow(stream_df)
        if self.id_column:
            stream_df = _deduplicate_stream(stream_df, self.id_column)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        conf = stream_df.sparkSession.conf
        settings = {
            name: conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        checkpoint_dir = f"{self.output_dir}/checkpoints/{self.name}"
        # A streaming query copies the session configuration when it starts.
        with _override_conf(conf, settings), in_short_tasks(stream_df.sparkSession):
            return writer.option("checkpointLocation", checkpoint_dir).start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, state_partitions=state_partitions).awaitTermination()


def _deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate the stream on `id_column` with a single stateful operator.

    Streaming deduplication has no partial aggregation, so all duplicates of a hot key would go to
    one task. To limit skew, each Arrow batch is deduplicated statelessly before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


@contextmanager
def _override_conf(conf: RuntimeConfig, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def merge_running_aggregates(
    table: VersionedTable,
    batch_id: int,
    batch_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    derived: Sequence[str] = (),
) -> DataFrame:
    """Idempotently merge a batch into a table of running aggregates and return the result.

    `measures` maps each column to its aggregate function: sum, min or max. `derived` lists SQL
    expressions over the measures, such as means, that are stored alongside them for readers.
    """
    if table.has(batch_id):
        return table.read_versions([batch_id])
    df = batch_df.select(*keys, *measures)
    if batch_id > 0:
        df = df.unionByName(
            table.read_versions([batch_id - 1]).select(*keys, *measures)
        )
    aggregated_df = df.groupBy(*keys).agg(
        *(expr(f"{agg_fn}({name}) AS {name}") for name, agg_fn in measures.items())
    )
    return table.write(aggregated_df.selectExpr("*", *derived), batch_id)
