"""Export very large tables, with support for resuming after an interruption at any point."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple

import pyarrow as pa
from pyspark.sql import DataFrame

from rowmint import storage
from rowmint.errors import SpecError
from rowmint.functions.draws import DEFAULT_SEED
from rowmint.functions.layouts import DEFAULT_FORMAT, validate_format
from rowmint.functions.sql import identifier
from rowmint.operators.columns import ColumnSpec, read_options, with_generated
from rowmint.session import estimate_task_count
from rowmint.sinks.documents import write_named_files
from rowmint.sinks.records import render_records
from rowmint.sources.catalog import Catalog

MIN_FILES = 8


def export_with_resume(
    table: DataFrame,
    key: str,
    columns: Sequence[ColumnSpec],
    catalog: Catalog,
    folder: str,
    output_format: str = DEFAULT_FORMAT,
    *,
    seed: int = DEFAULT_SEED,
    max_files: int | None = None,
) -> int:
    """Export one row with generated columns per key in `table`. Return the number of files this call wrote.

    The first call records the file count in the folder's `_export.json` manifest, and keys are hash-partitioned
    across the files. A file appears under its final name only when complete, so the folder listing tracks
    progress. Each call writes the missing files, or the first `max_files` of them. Only keys are
    shuffled, and values are generated afterwards.
    """
    spark = table.sparkSession
    folder = storage.qualify_uri(spark, folder)
    file_format = validate_format(output_format)
    read_options(spark, columns, catalog)
    num_rows, checksum = table.selectExpr(
        "count(*)", f"bit_xor(xxhash64({identifier(key)}))"
    ).first()
    column_defs = [list(astuple(column)) for column in columns]
    params = {
        "key": key,
        "rows": num_rows,
        "checksum": checksum,
        "seed": seed,
        "format": file_format,
        "columns": column_defs,
    }
    initial_manifest = {
        "name": str(uuid.uuid4()),
        "files": max(
            MIN_FILES, estimate_task_count(spark, num_rows * (len(columns) + 1))
        ),
        "asked": params,
    }
    manifest = json.loads(
        storage.read_or_create_text(
            f"{folder}/_export.json", json.dumps(initial_manifest)
        )
    )
    if manifest["asked"] != params:
        raise SpecError(
            f"{folder} holds an export of other rows, columns or seed: {manifest['asked']}"
        )

    prefix = f"{manifest['name']}-"
    suffix = f".{file_format}"
    existing_files = set(storage.file_names(folder))
    missing_indices = [
        i
        for i in range(manifest["files"])
        if f"{prefix}{i}{suffix}" not in existing_files
    ][:max_files]
    if not missing_indices:
        return 0

    task_assignments = pa.table(
        {
            "__file_no": missing_indices,
            "__task_no": pa.array(range(len(missing_indices)), pa.int32()),
        }
    )
    keys_df = (
        table.selectExpr(
            identifier(key),
            f"pmod(xxhash64({identifier(key)}), {manifest['files']}) AS __file_no",
        )
        .join(spark.createDataFrame(task_assignments), "__file_no")
        .repartitionById(len(missing_indices), "__task_no")
        .sortWithinPartitions("__file_no", identifier(key))
    )
    file_name_expr = f"concat('{prefix}', __file_no, '{suffix}')"
    generated_df = with_generated(
        keys_df, columns, catalog, key, seed=seed, flatten=True
    ).selectExpr(
        identifier(key),
        *(identifier(column.name) for column in columns),
        file_name_expr,
    )
    records_df, framing = render_records(generated_df, file_format, path_is_last=True)
    return write_named_files(records_df, folder, framing).count()
