"""Building blocks for exactly-once micro-batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowmint.session import default_settings
from rowmint.sinks.stores import TransactionalTable

# Compact a table once reads have to merge more than this many batches of changes.
MAX_PENDING_CHANGES = 20

# State is never evicted, so it must be stored on disk rather than on the executor heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with the RocksDB state store, unless the session configures another provider."""
    with default_settings(spark, _STATE_STORE_CONFIG):
        return writer.start()


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Pass each non-empty micro-batch and its ID to `process_batch`, which must skip IDs it has already completed.

    Each batch is fully materialized once, as upstream stateful operators require, however `process_batch` uses it.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint
    )


class MergeOnReadTable:
    """A table whose upsert cost scales with the size of the changes rather than the size of the table.

    Changes are appended, and `merge` deduplicates them by key at read time. The table is periodically
    compacted to drop superseded rows.
    """

    def __init__(
        self, table: TransactionalTable, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._ledger = table
        self._merge = merge

    def upsert(self, label: str, changes_df: DataFrame) -> None:
        """Upsert `changes_df`, which must have one row per key. A label that was already applied is skipped."""
        self._ledger.append(label, changes_df)
        if self._ledger.count_parts() > MAX_PENDING_CHANGES:
            self._ledger.replace(f"{label}-merged", self.read())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = self._ledger.read()
        return df if self._ledger.count_parts() <= 1 else self._merge(df)
