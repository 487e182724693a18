"""Queries that validate, inspect and run the stored specs."""

from pyspark.sql import DataFrame, SparkSession

from rowmint.jobs import spec_tables
from rowmint.plans import specs as plans
from rowmint.plans.sizing import estimate_column_sizes
from rowmint.queries.inputs import (
    load_valid_specs_and_catalog,
    load_specs_and_catalog_metadata,
    read_repartitioned_table,
)
from rowmint.sources.catalog import read_catalog, read_catalog_metadata
from rowmint.sources.open_catalog import with_starter_packs
from rowmint.sources.tables import read_table
from rowmint.storage import new_scratch_dir


def validate_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spec's first validation failure or, if it is valid, its settings with defaults applied."""
    raw_specs = read_repartitioned_table(spark, data_dir, "spec_files")
    catalog = read_catalog_metadata(spark, data_dir)
    return spec_tables.validate_stored_specs(
        raw_specs, catalog, new_scratch_dir(spark, "validated-specs")
    )


def bind_spec_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column definitions of all valid specs."""
    return plans.bind_columns(*load_specs_and_catalog_metadata(spark, data_dir))


def parse_column_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the options of all spec columns into typed literals."""
    return plans.explode_options(*load_specs_and_catalog_metadata(spark, data_dir))


def budget_spec_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each spec's allowed row count under the cell budget."""
    specs, _ = load_specs_and_catalog_metadata(spark, data_dir)
    return plans.apply_cell_budget(specs)


def size_spec_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value length bounds for each spec column."""
    return estimate_column_sizes(*load_valid_specs_and_catalog(spark, data_dir))


def sink_spec_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column name as serialized in CSV, JSON and XML."""
    specs, _ = load_specs_and_catalog_metadata(spark, data_dir)
    return plans.format_column_names(specs)


def generate_spec_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the table cells for every valid spec."""
    cells = spec_tables.generate_spec_cells(
        *load_valid_specs_and_catalog(spark, data_dir)
    )
    return cells.select("spec_id", "row_no", "column_name", "method_name", "value")


def generate_spec_tables_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate cells using column options and null percentages, skipping specs where these cannot be applied."""
    cells = spec_tables.generate_spec_cells_with_options(
        *load_valid_specs_and_catalog(spark, data_dir),
        new_scratch_dir(spark, "bound-specs")
    )
    return cells.select("spec_id", "row_no", "col_no", "method_name", "value")


def gen_open_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate full tables for specs supported by the stored and starter packs combined, and report why others fail."""
    catalog = with_starter_packs(read_catalog(spark, data_dir))
    raw_specs = read_repartitioned_table(spark, data_dir, "spec_files")
    return spec_tables.generate_full_tables(
        raw_specs, catalog, new_scratch_dir(spark, "open-specs")
    )


def refresh_changed_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge upload events into the stored specs and regenerate tables for new or changed specs."""
    raw_specs, upload_events = (
        read_table(spark, data_dir, name) for name in ("spec_files", "spec_uploads")
    )
    return spec_tables.refresh_specs(
        raw_specs,
        upload_events,
        read_catalog(spark, data_dir),
        new_scratch_dir(spark, "refresh"),
    )
