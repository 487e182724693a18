"""Generate and export realistic synthetic tables from JSON specs with Spark."""

from rowmint.errors import PackError, RowmintError, SpecError, TooFewValuesError
from rowmint.jobs.export import (
    JobResult,
    TableSpec,
    export_parquet,
    export_table,
    generate_table,
    handle_event,
    parse_spec,
    run_job,
)
from rowmint.operators.columns import ColumnSpec, numbered_rows, with_generated
from rowmint.operators.foreign_keys import ForeignKey, with_foreign_keys
from rowmint.operators.masking import fill_missing, mask_columns
from rowmint.operators.shaping import flatten_newlines, inject_nulls, limit_cells
from rowmint.operators.unique import unique_values
from rowmint.operators.vocabulary import Vocabularies, with_drawn
from rowmint.session import build_session
from rowmint.sinks.tables import write_by_location, write_table
from rowmint.sources.catalog import Catalog, read_catalog
from rowmint.sources.folders import read_folder
from rowmint.sources.open_catalog import extended, parse_pack, starter_catalog

__all__ = [
    "Catalog",
    "ColumnSpec",
    "ForeignKey",
    "JobResult",
    "PackError",
    "RowmintError",
    "SpecError",
    "TableSpec",
    "TooFewValuesError",
    "Vocabularies",
    "build_session",
    "export_parquet",
    "export_table",
    "extended",
    "fill_missing",
    "flatten_newlines",
    "generate_table",
    "handle_event",
    "inject_nulls",
    "limit_cells",
    "mask_columns",
    "numbered_rows",
    "parse_pack",
    "parse_spec",
    "read_catalog",
    "read_folder",
    "run_job",
    "starter_catalog",
    "unique_values",
    "with_drawn",
    "with_foreign_keys",
    "with_generated",
    "write_by_location",
    "write_table",
]
