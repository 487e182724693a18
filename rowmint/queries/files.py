"""Queries that read, audit and backfill the output files of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from rowmint.audits import against_specs, deliveries
from rowmint.jobs import folders
from rowmint.queries.inputs import (
    load_valid_specs_and_catalog,
    load_specs_and_catalog_metadata,
    read_repartitioned_table,
)
from rowmint.sources.tables import read_table
from rowmint.storage import new_scratch_dir

_NEW_CELL_COLUMNS = ("file_id", "row_no", "column_name", "method_name", "value")


def read_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all delivered files, skipping corrupt files."""
    return folders.load_cells(
        _read_folder_files(spark, data_dir), new_scratch_dir(spark, "decoded-files")
    )


def convert_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert delivered files to both CSV and JSON, skipping corrupt files and files with no rows."""
    converted = folders.convert_files(
        _read_folder_files(spark, data_dir), new_scratch_dir(spark, "converted")
    )
    return converted.select("file_id", "output_format", "content")


def compact_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small files into one table and summarize it by folder and schema."""
    compacted = folders.compact_files(
        read_table(spark, data_dir, "folder_files"), new_scratch_dir(spark, "compacted")
    )
    return folders.summarize_compaction(compacted)


def top_up_short_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rows for files with fewer than their current spec requests, and return the new cells."""
    scratch_dir = new_scratch_dir(spark, "top-up")
    return folders.backfill_rows(
        _read_folder_files(spark, data_dir),
        *load_valid_specs_and_catalog(spark, data_dir),
        scratch_dir
    ).select(*_NEW_CELL_COLUMNS)


def backfill_spec_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill columns added to each file's spec since it was written, and return the new cells."""
    scratch_dir = new_scratch_dir(spark, "backfill")
    backfilled = folders.backfill_columns(
        _read_folder_files(spark, data_dir),
        *load_valid_specs_and_catalog(spark, data_dir),
        scratch_dir
    )
    return backfilled.filter("added").select(*_NEW_CELL_COLUMNS)


def audit_files_against_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's integrity and validate its format, row count and columns against its spec."""
    specs, _ = load_specs_and_catalog_metadata(spark, data_dir)
    return against_specs.check_files(_read_folder_files(spark, data_dir), specs)


def audit_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each spec column's observed null rate with its declared null percentage."""
    specs, _ = load_specs_and_catalog_metadata(spark, data_dir)
    return against_specs.null_rates(_read_folder_files(spark, data_dir), specs)


def audit_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered values that do not match their generator method's expected format."""
    return against_specs.audit_value_formats(
        _read_folder_files(spark, data_dir),
        *load_specs_and_catalog_metadata(spark, data_dir)
    )


def audit_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the check digits of every delivered credit card number, IBAN, EAN and ISBN."""
    return against_specs.check_digits(
        _read_folder_files(spark, data_dir),
        *load_specs_and_catalog_metadata(spark, data_dir)
    )


def audit_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether delivered word frequencies match their vocabulary weights."""
    return against_specs.word_frequencies(
        _read_folder_files(spark, data_dir),
        *load_valid_specs_and_catalog(spark, data_dir)
    )


def profile_delivered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, value lengths and collisions by folder and column."""
    return deliveries.profile_columns(_read_folder_files(spark, data_dir))


def find_repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file in the same folder."""
    return deliveries.find_duplicate_files(_read_folder_files(spark, data_dir))


def _read_folder_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned_table(spark, data_dir, "folder_files")
