"""Queries that transform and profile the rows staged for delivery."""

from pyspark.sql import DataFrame, SparkSession

from rowmint.audits import sketches
from rowmint.audits.nulls import compute_null_correlations
from rowmint.functions.draws import DEFAULT_SEED
from rowmint.operators import shaping
from rowmint.operators.lookalike import (
    compute_folder_distributions,
    sample_synthetic_rows,
)
from rowmint.operators.masking import fill_missing, mask_columns
from rowmint.queries.inputs import read_distinct_staged_rows, read_repartitioned_table
from rowmint.sources.catalog import read_catalog
from rowmint.sources.tables import CELL_COLUMNS, read_table

NULL_PERCENTS = {
    "customer_name": "",
    "address": "0",
    "phone_number": "12.5",
    "date_of_birth": "10",
    "email_id": "30",
    "website": "80",
    "notes": "100",
}


def flatten_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each staged cell value to a single line."""
    return shaping.flatten_newlines(
        read_table(spark, data_dir, "staged_rows").select("row_id", *CELL_COLUMNS)
    )


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject nulls into the deduplicated staged rows at the per-column rates in `NULL_PERCENTS`."""
    return shaping.inject_nulls(
        read_distinct_staged_rows(spark, data_dir, *CELL_COLUMNS),
        NULL_PERCENTS,
        "row_id",
    )


def limit_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit the staged rows to fit the cell budget."""
    return shaping.limit_cells(read_table(spark, data_dir, "staged_rows"), "row_id")


def mask_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically mask names, phone numbers and emails to produce a shareable copy of the staged rows.

    Uses the default seed for reproducibility. To mask real data, pass a secret seed to `mask_columns`.
    """
    methods_by_column = {
        "customer_name": "name",
        "phone_number": "phone_number",
        "email_id": "email",
    }
    df = read_distinct_staged_rows(spark, data_dir, "output_loc", *methods_by_column)
    return mask_columns(
        df, methods_by_column, read_catalog(spark, data_dir), DEFAULT_SEED
    )


def fill_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing contact details with values generated in each staged row's locale."""
    methods_by_column = {
        "phone_number": "phone_number",
        "email_id": "email",
        "website": "url",
    }
    df = read_distinct_staged_rows(spark, data_dir, "locale", *methods_by_column)
    return fill_missing(
        df, methods_by_column, read_catalog(spark, data_dir), "row_id", "locale"
    )


def generate_lookalike_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthesize rows matching each folder's row count, locale and birth year distributions, and missing email rate."""
    catalog = read_catalog(spark, data_dir)
    return sample_synthetic_rows(
        compute_folder_distributions(
            read_table(spark, data_dir, "staged_rows"), catalog
        ),
        catalog,
    )


def audit_null_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise null correlations between cell columns for each folder."""
    return compute_null_correlations(
        read_table(spark, data_dir, "staged_rows"), "row_id", "output_loc", CELL_COLUMNS
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each cell column, per folder and overall."""
    return sketches.estimate_distinct_counts(
        read_table(spark, data_dir, "staged_rows"), "output_loc", CELL_COLUMNS
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value length quantiles per folder and column."""
    return sketches.estimate_length_quantiles(
        read_table(spark, data_dir, "staged_rows"), "output_loc", CELL_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words and email domains per column."""
    columns = ("customer_name", "address", "email_id", "notes")
    return sketches.find_frequent_tokens(
        read_repartitioned_table(spark, data_dir, "staged_rows"), columns
    )
