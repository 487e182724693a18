"""Deliver a table to a folder as CSV, JSON or XML files.

A delivery has two phases. Tasks first write to a hidden staging folder and report their files. The files are
committed to the destination only after all tasks succeed, so a failed run publishes nothing, and several runs
can write to the same folder concurrently.
"""

import math
import uuid
from collections.abc import Callable
from contextlib import suppress
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowmint import storage
from rowmint.functions.layouts import (
    CRLF,
    DEFAULT_FORMAT,
    validate_format,
    flattened,
    is_one_line,
)
from rowmint.functions.locations import folder_of
from rowmint.functions.sql import identifier, literal
from rowmint.sinks.documents import QUARANTINE_DIR, commit_staged_files, stage_files
from rowmint.sinks.records import rename_columns_by_position, render_records
from rowmint.sinks.stores import TransactionalTable

# JSON arrays and XML documents are not splittable on read, so files roll over at about this size.
MAX_FILE_BYTES = 128 * 2**20

RECEIPT_SCHEMA = "staged STRING, target STRING, rows BIGINT, run_id STRING"

# The writer quotes fields that start with the comment character, so use one that no field starts with.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": CRLF,
    "comment": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Delivery(NamedTuple):
    """Summary of one run's output. Files are named `<UUID>.<format>`, with `run_id` as the first four UUID groups.

    Those groups contain 74 random bits, so the prefix is unique to the run.
    """

    run_id: str
    files: int
    rows: int


class IdempotentCommit(NamedTuple):
    """Settings for exactly-once delivery: files are recorded in `ledger` under `label` before they are moved."""

    ledger: TransactionalTable
    label: str


def write_table(
    table: DataFrame,
    folder: str,
    output_format: str = DEFAULT_FORMAT,
    *,
    single_file: bool = False,
    multiline: bool = False,
    quarantine: bool = False,
) -> Delivery:
    """Append the table to a local or object-store folder, preserving existing files.

    The format is case-insensitive. Each partition becomes one or more self-contained files; with `single_file`,
    one task writes the whole table to one file. CSV flattens line breaks to keep one line per row, unless
    `multiline` is set, which quotes line breaks and uses LF line endings. XML fails on invalid characters, unless
    `quarantine` is set, which writes the affected rows as JSON lines to the `_quarantine` subfolder.
    """
    spark = table.sparkSession
    table = table.coalesce(1) if single_file else table
    if (
        validate_format(output_format) == "csv"
        and not multiline
        and all(map(is_one_line, table.columns))
    ):
        return _write_csv(table, folder, output_format)

    records_df, envelope = render_records(
        table, output_format, multiline=multiline, quarantine=quarantine
    )
    stage = partial(
        stage_files,
        records_df,
        frame=envelope,
        max_bytes=math.inf if single_file else MAX_FILE_BYTES,
    )
    delivery = deliver(spark, stage, folder, output_format)
    if delivery.files:
        return delivery
    file_name = (
        f"{delivery.run_id}{str(uuid.uuid4())[len(delivery.run_id) :]}.{output_format}"
    )
    storage.write_text(
        f"{storage.qualify_uri(spark, folder)}/{file_name}",
        envelope.head + envelope.tail,
    )
    return delivery._replace(files=1)


def write_by_location(
    table: DataFrame,
    root: str,
    output_format: str,
    *,
    location: str,
    key: str,
    columns: list[str],
    once: IdempotentCommit | None = None,
    drop_copies: bool = False,
) -> Delivery:
    """Append each row's `columns` to the folder under `root` that corresponds to its `location`.

    Rows are range-partitioned by location and then by their unique `key`. Small locations get one file each, while
    a skewed location is split across as many tasks as it needs. This also co-locates duplicate rows, so
    deduplicating with `drop_copies` needs no additional shuffle.
    """
    partitioned_df = table.repartitionByRange(identifier(location), identifier(key))
    partitioned_df = (
        partitioned_df.distinct() if drop_copies else partitioned_df
    ).sortWithinPartitions(identifier(location))
    # The leading slash stops a location from colliding with `QUARANTINE_DIR`. Its folder is resolved once per file.
    routed_df = partitioned_df.selectExpr(
        *map(identifier, columns), f"concat('/', {identifier(location)})"
    )
    records_df, envelope = render_records(routed_df, output_format, path_is_last=True)

    def stage(staging_dir: str) -> DataFrame:
        staged_df = stage_files(records_df, staging_dir, envelope, MAX_FILE_BYTES)
        return staged_df.withColumn("folder", F.expr(folder_of("substring(folder, 2)")))

    return deliver(table.sparkSession, stage, root, output_format, once)


def deliver(
    spark: SparkSession,
    stage: Callable[[str], DataFrame],
    root: str,
    extension: str,
    once: IdempotentCommit | None = None,
) -> Delivery:
    """Call `stage` to write files to a staging folder, as `stage_files` does, then commit them under `root`."""
    root = storage.qualify_uri(spark, root)
    run_id = str(uuid.uuid4()).rpartition("-")[0]
    staging_dir = f"{root}/_staging-{uuid.uuid4().hex}"
    ledger, label = once or IdempotentCommit(
        TransactionalTable(spark, f"{staging_dir}/receipts", RECEIPT_SCHEMA), run_id
    )
    if not ledger.has(label):
        extension_expr = f"IF(folder = '{QUARANTINE_DIR}', 'jsonl', '{extension}')"
        file_id_args = f"spark_partition_id(), monotonically_increasing_id() % {16**6}"
        file_name_expr = (
            f"printf('{run_id}-%06x%06x.%s', {file_id_args}, {extension_expr})"
        )
        target_expr = f"concat_ws('/', {literal(root)}, nullif(folder, ''), {file_name_expr}) AS target"
        try:
            ledger.replace(
                label,
                stage(staging_dir).selectExpr(
                    "staged", target_expr, "rows", f"'{run_id}' AS run_id"
                ),
            )
        except Exception:
            with suppress(OSError):
                storage.delete_temp_path(staging_dir)
            raise
    committed_df = commit_staged_files(ledger.read(label))
    file_count_expr = (
        f"count_if(NOT startswith(target, {literal(f'{root}/{QUARANTINE_DIR}/')}))"
    )
    totals = committed_df.selectExpr(
        f"coalesce(max(run_id), '{run_id}')", file_count_expr, "coalesce(sum(rows), 0)"
    ).first()
    storage.delete_temp_path(staging_dir)
    return Delivery(*totals)


def _write_csv(table: DataFrame, folder: str, extension: str) -> Delivery:
    """Write CSV with Spark's native writer, which supports this layout and keeps the rows in the JVM."""
    spark = table.sparkSession
    observation = Observation()
    positional_df, cell_exprs = rename_columns_by_position(table, table.columns)
    output_df = (
        positional_df.observe(observation, F.count("*").alias("rows"))
        .selectExpr(*map(flattened, cell_exprs.values()))
        .toDF(*cell_exprs)
    )
    empty_value = '""' if len(cell_exprs) == 1 else ""

    def stage(staging_dir: str) -> DataFrame:
        output_df.write.options(
            **_CSV_OPTIONS, nullValue=empty_value, emptyValue=empty_value
        ).csv(f"{staging_dir}/csv")
        files_df = spark.read.format("binaryFile").load(
            storage.unglobbed(f"{staging_dir}/csv")
        )
        return files_df.selectExpr("'' AS folder", "path AS staged", "0L AS rows")

    return deliver(spark, stage, folder, extension)._replace(
        rows=observation.get.get("rows", 0)
    )
