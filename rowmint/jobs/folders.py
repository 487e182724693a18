"""Maintenance jobs for the output of earlier runs. `files_df` contains rows of folder_files.

Load and conversion jobs write their results to the `accepted` partition of their folder, and record
corrupt files in the `quarantine` partition in the same pass. Source files are never modified.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint import storage
from rowmint.functions import layouts
from rowmint.functions.draws import DEFAULT_SEED
from rowmint.functions.locations import folder_of
from rowmint.functions.sql import pushdown_barrier
from rowmint.operators.cells import generate_cells
from rowmint.plans.files import join_files_with_specs, join_file_metadata_with_specs
from rowmint.plans.specs import output_columns_expr, last_column_by_name_expr
from rowmint.sinks.documents import write_named_files
from rowmint.sinks.stores import (
    TransactionalTable,
    store,
    store_cells,
    store_with_quarantine,
)
from rowmint.sources.catalog import Catalog
from rowmint.sources.files import explode_file_cells, group_cells_into_rows, parse_files

COMPACTED_SCHEMA = (
    "output_loc STRING, schema_id STRING, column_names ARRAY<STRING>, file_id BIGINT, intact BOOLEAN, "
    "row_no BIGINT, cells ARRAY<STRING>"
)

_FILE_ID_COLUMNS = ("file_id", "output_loc", "file_name")
_IS_BROKEN_OR_HAS_ROWS = "NOT intact OR row_count > 0"


def load_cells(files_df: DataFrame, folder: str) -> DataFrame:
    """Parse the files, write the result to a new `folder`, and return one row per cell of the intact files."""
    parsed_df = parse_files(files_df.select(*_FILE_ID_COLUMNS, "content"))
    return explode_file_cells(
        store_with_quarantine(parsed_df, folder, "NOT intact").filter(
            "shelf = 'accepted'"
        ),
        "file_id",
    )


def convert_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Convert each intact file that has rows to both CSV and JSON, under `files` in a new `folder`.

    Returns one row per new file: `file_id`, `output_loc`, `file_name`, `output_format` and `content`.
    """
    json_keys = f"transform(column_names, name -> {layouts.to_json_string('name')})"
    flattened_rows = (
        f"transform(rows, row -> transform(row, cell -> {layouts.flattened('cell')}))"
    )
    json_fields = f"zip_with(keys, row, (key, cell) -> concat(key, ': ', {layouts.to_json_string('cell')}))"
    json_objects = (
        f"transform(rows, row -> concat('{{', array_join({json_fields}, ', '), '}}'))"
    )
    json_expr = f"concat('[', array_join({json_objects}, ', '), ']')"
    csv_expr = f"array_join(transform(array_prepend(rows, column_names), row -> {layouts.csv_line('row')}), '')"

    converted_df = (
        group_cells_into_rows(
            parse_files(files_df.select(*_FILE_ID_COLUMNS, "content")).filter(
                _IS_BROKEN_OR_HAS_ROWS
            )
        )
        .selectExpr(
            "* EXCEPT (rows)", pushdown_barrier(keys=json_keys, rows=flattened_rows)
        )
        .selectExpr(
            *_FILE_ID_COLUMNS, "row_count", f"{csv_expr} AS csv", f"{json_expr} AS json"
        )
    )
    accepted_df = store_with_quarantine(
        converted_df, f"{folder}/list", "row_count IS NULL"
    ).filter("shelf = 'accepted'")
    new_files_df = accepted_df.unpivot(
        [*_FILE_ID_COLUMNS, "row_count"], ["csv", "json"], "output_format", "content"
    )
    path_expr = f"concat({folder_of('output_loc')}, '/', file_id, '.', output_format)"
    fragments_df = new_files_df.selectExpr(
        f"{path_expr} AS path", "content AS text", "row_count AS rows"
    )
    write_named_files(
        fragments_df, storage.qualify_uri(files_df.sparkSession, f"{folder}/files")
    ).count()
    return new_files_df.drop("row_count")


def compact_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in `folder` with the rows of all intact files, and return it with `COMPACTED_SCHEMA`.

    Each corrupt file is recorded in the same table as one row with `intact` set to false. Rows are sorted by
    folder and schema to enable data skipping with Parquet statistics. Files are range-partitioned by folder
    and ID, which spreads a large folder across multiple tasks.
    """
    partitioned_df = files_df.select(*_FILE_ID_COLUMNS, "content").repartitionByRange(
        "output_loc", "file_id"
    )
    rows_df = (
        group_cells_into_rows(
            parse_files(partitioned_df).filter(_IS_BROKEN_OR_HAS_ROWS)
        )
        .withColumn(
            "column_names", F.expr(layouts.normalize_column_names("column_names"))
        )
        .withColumn("schema_id", F.expr("sha2(to_json(column_names), 256)"))
        .sortWithinPartitions("output_loc", "schema_id", "file_id")
        .selectExpr("*", "posexplode_outer(rows) AS (place, cells)")
        .selectExpr(
            "output_loc",
            "schema_id",
            "column_names",
            "file_id",
            "intact",
            "place + 1L AS row_no",
            "cells",
        )
    )
    table = TransactionalTable(files_df.sparkSession, folder, COMPACTED_SCHEMA)
    table.replace(uuid.uuid4().hex, rows_df)
    return table.read()


def summarize_compaction(compacted_df: DataFrame) -> DataFrame:
    """Return summary statistics for each folder and schema in a compacted table."""
    return (
        compacted_df.filter("intact")
        .groupBy("output_loc", "column_names")
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.expr("count_if(row_no = 1) AS file_count"),
            F.count("*").alias("row_count"),
            F.expr("sum(size(cells) - size(array_compact(cells))) AS null_cells"),
            F.expr("sum(length(array_join(cells, ''))) AS total_chars"),
        )
        .selectExpr("first_file_id", "* EXCEPT (first_file_id)")
    )


def backfill_rows(
    files_df: DataFrame,
    specs_df: DataFrame,
    catalog: Catalog,
    folder: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate the rows that intact files need to meet their spec, write the cells to a new `folder` and return them."""
    incomplete_df = join_file_metadata_with_specs(files_df, specs_df).filter(
        "intact AND row_count < spec_rows"
    )
    columns_df = incomplete_df.selectExpr(
        "file_id",
        "locale",
        "row_count + 1 AS first_row",
        "spec_rows AS last_row",
        f"inline({output_columns_expr()})",
    )
    return store_cells(
        generate_cells(
            columns_df.drop("options_text", "null_percent"), catalog, "file_id", seed
        ),
        folder,
    )


def backfill_columns(
    files_df: DataFrame,
    specs_df: DataFrame,
    catalog: Catalog,
    folder: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate the spec columns missing from each file, and write the backfilled files' cells to a new `folder`.

    Returns all cells of those files. `added` flags the generated cells, and only those have a `method_name`.
    """
    missing_names = (
        f"array_except(spec_names, {layouts.normalize_column_names('column_names')})"
    )
    missing_columns = f"transform({missing_names}, name -> {last_column_by_name_expr('name', 'spec_names')})"
    incomplete_df = store(
        join_files_with_specs(files_df, specs_df)
        .selectExpr(
            "file_id",
            "locale",
            "row_count",
            "column_names",
            "cells",
            pushdown_barrier(lacking=missing_columns),
        )
        .filter("row_count > 0 AND size(lacking) > 0"),
        storage.new_scratch_dir(files_df.sparkSession, "narrow"),
    )
    columns_df = incomplete_df.selectExpr(
        "file_id",
        "locale",
        "1 AS first_row",
        "row_count AS last_row",
        "inline(lacking)",
    )
    generated_df = generate_cells(
        columns_df.drop("options_text", "null_percent"), catalog, "file_id", seed
    )
    backfilled_df = generated_df.unionByName(
        explode_file_cells(incomplete_df, "file_id"), allowMissingColumns=True
    )
    return store_cells(
        backfilled_df.selectExpr(
            "* EXCEPT (col_no)", "method_name IS NOT NULL AS added"
        ),
        folder,
    )
