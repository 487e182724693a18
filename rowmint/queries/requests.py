"""Queries that plan and process the request backlog."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from rowmint.audits.records import reconcile
from rowmint.functions.locations import extract_bucket, folder_of, is_remote
from rowmint.jobs.requests import (
    RequestDesk,
    fetch_specs,
    process_requests,
    upload_specs,
)
from rowmint.plans import requests as plans
from rowmint.queries.inputs import read_repartitioned_table, load_raw_specs_and_catalog
from rowmint.sinks.stores import store
from rowmint.sources.catalog import read_catalog_metadata
from rowmint.sources.specs import parse_specs
from rowmint.sources.tables import read_table
from rowmint.storage import new_scratch_dir, write_text

# During the simulated outage, uploads fail for buckets whose names sort before this value.
FIRST_WRITABLE_BUCKET = "m"


def resolve_request_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's locations and parse them into buckets and keys."""
    return plans.resolve_locations(read_table(spark, data_dir, "job_requests"))


def plan_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected output volume per folder as a dry run."""
    raw_specs = read_repartitioned_table(spark, data_dir, "spec_files")
    catalog = read_catalog_metadata(spark, data_dir)
    spec_orders = plans.build_spec_orders(parse_specs(raw_specs, catalog))
    return plans.aggregate_folder_load(
        plans.plan_requests(read_table(spark, data_dir, "job_requests"), spec_orders)
    )


def find_unsupported_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the methods that fail spec validation and count the requests each one affects."""
    catalog = read_catalog_metadata(spark, data_dir)
    parsed_specs = parse_specs(
        read_repartitioned_table(spark, data_dir, "spec_files"), catalog
    )
    return plans.unsupported_methods(
        parsed_specs, read_table(spark, data_dir, "job_requests"), catalog
    )


def run_hosted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process hosted requests, whose spec and output locations must both be in the object store."""
    statuses = _serve_caller_requests(spark, data_dir, plans.IS_HOSTED)
    return statuses.select(
        "request_id", "status", "failure", "output_format", "rows_written"
    )


def run_console_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process console requests, which allow local paths and have a default output folder."""
    statuses = _serve_caller_requests(spark, data_dir, f"NOT {plans.IS_HOSTED}")
    return statuses.select("request_id", "folder", "status", "failure", "rows_written")


def resume_stopped_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: interrupt backlog processing, restart it, and reconcile each request's output.

    The interruption covers the worst case: one batch is committed, one is written but not committed, and one
    has not started.
    """
    requests = read_table(spark, data_dir, "job_requests")
    scratch_dir = new_scratch_dir(spark, "backlog")
    specs, catalog = load_raw_specs_and_catalog(spark, data_dir)

    def create_processor() -> RequestDesk:
        return RequestDesk(
            specs, catalog, f"{scratch_dir}/files", f"{scratch_dir}/state"
        )

    def interrupt_second_batch(batch_index: int) -> None:
        if batch_index == 1:
            raise InterruptedError

    with suppress(InterruptedError):
        create_processor().serve_backlog(
            requests, instalments=3, on_delivered=interrupt_second_batch
        )
    restarted_processor = create_processor()
    restarted_processor.serve_backlog(requests)
    return restarted_processor.reconcile()


def retry_failed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outage: process hosted requests while some buckets are unwritable, then retry only failed uploads.

    A scratch directory simulates the object store. During the outage, the affected buckets map to paths under a
    regular file, so every upload to them is attempted and fails with a file system error.
    """
    requests = read_table(spark, data_dir, "job_requests").filter(plans.IS_HOSTED)
    scratch_dir = new_scratch_dir(spark, "outage")
    store_root = f"{scratch_dir}/store"
    state_dir = f"{scratch_dir}/state"
    raw_specs, catalog = load_raw_specs_and_catalog(spark, data_dir)
    upload_specs(raw_specs.filter(is_remote("config_file")), store_root)
    specs = store(fetch_specs(requests, store_root), f"{scratch_dir}/fetched")

    def outage_folder_expr(location: str) -> str:
        return f"concat(IF({extract_bucket(location)} < '{FIRST_WRITABLE_BUCKET}', '_closed/', ''), {folder_of(location)})"

    write_text(f"{store_root}/_closed", "")
    RequestDesk(
        specs, catalog, store_root, state_dir, folder_for=outage_folder_expr
    ).serve_backlog(requests)
    processor = RequestDesk(specs, catalog, store_root, state_dir)
    initial_statuses = processor.statuses().withColumnRenamed("status", "first_status")
    processor.retry_failed_writes()
    return initial_statuses.join(processor.reconcile(), "request_id").selectExpr(
        "request_id",
        "first_status",
        "IF(failure != 'write', 'request', failure) AS first_failure",
        "status AS final_status",
        "files_found",
        "rows_asked",
        "reduced",
        "IF(rows_asked IS NULL, NULL, rows_found) AS rows_found",
    )


def reconcile_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile request records with the output folders to find missing, corrupt and orphaned files."""
    return reconcile(
        read_table(spark, data_dir, "request_records"),
        read_repartitioned_table(spark, data_dir, "folder_files"),
    )


def _serve_caller_requests(
    spark: SparkSession, data_dir: str, is_caller: str
) -> DataFrame:
    requests = read_table(spark, data_dir, "job_requests").filter(is_caller)
    return process_requests(
        requests,
        *load_raw_specs_and_catalog(spark, data_dir),
        new_scratch_dir(spark, "deliveries"),
    )
