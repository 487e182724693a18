"""Streaming jobs that write output files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowmint.functions.draws import DEFAULT_SEED
from rowmint.jobs.requests import RequestDesk
from rowmint.operators.columns import ColumnSpec, with_generated
from rowmint.operators.shaping import flatten_newlines
from rowmint.sinks.stores import TransactionalTable
from rowmint.sinks.tables import RECEIPT_SCHEMA, IdempotentCommit, write_by_location
from rowmint.sources.catalog import Catalog
from rowmint.sources.tables import CELL_COLUMNS
from rowmint.streaming.batches import for_each_batch

DELIVERED_COLUMNS = ["row_id", "output_loc", "made_at", *CELL_COLUMNS]


def serve_request_stream(
    requests_df: DataFrame, processor: RequestDesk, checkpoint: str
) -> DataStreamWriter:
    """Deduplicate a stream by `request_id` and process each request exactly once, however late it arrives."""
    deduplicated_df = requests_df.dropDuplicates(["request_id"])
    return for_each_batch(
        deduplicated_df,
        checkpoint,
        lambda batch_df, batch_id: processor.serve_new(batch_df, f"batch-{batch_id}"),
    )


def deliver_row_stream(
    staged_df: DataFrame, root: str, checkpoint: str, output_format: str = "json"
) -> DataStreamWriter:
    """Deduplicate a stream of staged rows by `row_id`, flatten newlines and write each to its folder under `root`."""
    receipts = TransactionalTable(
        staged_df.sparkSession, f"{checkpoint}/receipts", RECEIPT_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit = IdempotentCommit(receipts, f"batch-{batch_id}")
        write_by_location(
            batch_df,
            root,
            output_format,
            location="output_loc",
            key="row_id",
            columns=DELIVERED_COLUMNS,
            once=commit,
        )

    deduplicated_df = staged_df.select(*DELIVERED_COLUMNS).dropDuplicates(["row_id"])
    return for_each_batch(
        flatten_newlines(deduplicated_df, CELL_COLUMNS),
        f"{checkpoint}/stream",
        write_batch,
    )


def write_generated_feed(
    events_df: DataFrame,
    columns_by_key: Mapping[str, Sequence[ColumnSpec]],
    catalog: Catalog,
    folder: str,
    checkpoint: str,
    seed: int = DEFAULT_SEED,
) -> DataStreamWriter:
    """Append a stream to a Parquet folder, adding columns generated from their key in `columns_by_key`.

    Values are deterministic per key, so a user keeps the same name across batches and restarts without any state.
    """
    for key, columns in columns_by_key.items():
        events_df = with_generated(events_df, columns, catalog, key, seed=seed)
    return events_df.writeStream.format("parquet").options(
        path=folder, checkpointLocation=checkpoint
    )
