"""Streaming jobs, replayed over the stored tables in several micro-batches with a restart in between."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmint.jobs.requests import RequestDesk
from rowmint.operators.columns import ColumnSpec
from rowmint.queries.inputs import read_repartitioned_table, load_raw_specs_and_catalog
from rowmint.queries.sinks import CELL_CHAR_COUNT_EXPR, NULL_CELL_COUNT_EXPR
from rowmint.sources.catalog import read_catalog, read_catalog_metadata
from rowmint.sources.folders import read_folder
from rowmint.sources.tables import SCHEMAS, read_table
from rowmint.storage import new_scratch_dir
from rowmint.streaming import deliveries
from rowmint.streaming.replay import replay
from rowmint.streaming.tables import CurrentSpecs, FolderTotals

FEED_COLUMNS = {
    "user_id": [ColumnSpec("name", "name"), ColumnSpec("email", "email")],
    "event_id": [ColumnSpec("user_agent", "user_agent"), ColumnSpec("ipv4", "ipv4")],
}


def stream_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the job request stream and return the status table."""
    scratch_dir = new_scratch_dir(spark, "request-stream")
    processor = RequestDesk(
        *load_raw_specs_and_catalog(spark, data_dir),
        f"{scratch_dir}/files",
        f"{scratch_dir}/state",
    )
    replay(
        read_table(spark, data_dir, "job_requests"),
        lambda requests_df: deliveries.serve_request_stream(
            requests_df, processor, f"{scratch_dir}/checkpoint"
        ),
    )
    return processor.statuses().select("request_id", "status", "rows_written")


def stream_spec_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stream of upload and delete events and return the current specs."""
    specs = CurrentSpecs(
        spark,
        new_scratch_dir(spark, "spec-stream"),
        read_catalog_metadata(spark, data_dir),
    )
    specs.start_from(read_repartitioned_table(spark, data_dir, "spec_files"))
    replay(read_table(spark, data_dir, "spec_uploads"), specs.follow)
    return specs.read()


def stream_generated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event stream as a test feed, enriched with synthetic per-user and per-event columns."""
    scratch_dir = new_scratch_dir(spark, "event-stream")
    catalog = read_catalog(spark, data_dir)
    feed_dir = f"{scratch_dir}/feed"
    checkpoint_dir = f"{scratch_dir}/checkpoint"
    replay(
        read_table(spark, data_dir, "events"),
        lambda events_df: deliveries.write_generated_feed(
            events_df, FEED_COLUMNS, catalog, feed_dir, checkpoint_dir
        ),
    )
    generated_fields = (
        f"{column.name} STRING"
        for columns in FEED_COLUMNS.values()
        for column in columns
    )
    return spark.read.schema(", ".join([SCHEMAS["events"], *generated_fields])).parquet(
        feed_dir
    )


def stream_deliver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver staged rows as they arrive, then aggregate the JSON output by folder and day."""
    scratch_dir = new_scratch_dir(spark, "row-stream")
    replay(
        read_table(spark, data_dir, "staged_rows"),
        lambda staged_df: deliveries.deliver_row_stream(
            staged_df, f"{scratch_dir}/files", f"{scratch_dir}/checkpoint"
        ),
    )
    return (
        read_folder(spark, f"{scratch_dir}/files", "json", deliveries.DELIVERED_COLUMNS)
        .groupBy(
            "output_loc", F.expr("date(CAST(made_at AS TIMESTAMP_NTZ)) AS made_on")
        )
        .agg(
            F.count("*").alias("rows_written"),
            F.expr(f"sum({NULL_CELL_COUNT_EXPR}) AS null_cells"),
            F.expr(f"sum({CELL_CHAR_COUNT_EXPR}) AS total_chars"),
        )
    )


def stream_folder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per folder, updated incrementally from the stream of delivered files."""
    totals = FolderTotals(spark, new_scratch_dir(spark, "file-stream"))
    replay(read_repartitioned_table(spark, data_dir, "folder_files"), totals.follow)
    return totals.read()
