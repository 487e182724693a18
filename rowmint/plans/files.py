"""Join delivered files with the specs that produced them. `specs_df` always holds valid, parsed specs.

A single spec can account for a large share of all files. Both sides of the join come directly from a shuffle on
the path, which is the plan shape that adaptive query execution (AQE) needs to split a skewed partition. When a
file summary is enough, it is computed before the join. Otherwise files are parsed after the join, so their raw
text is shuffled once and their parsed cells are never shuffled.
"""

from pyspark.sql import DataFrame

from rowmint.functions.layouts import normalize_column_names, normalize_column_name
from rowmint.plans.specs import last_column_by_name_expr, granted_rows_expr
from rowmint.sources.files import explode_file_columns, parse_files


def select_file_specs(specs_df: DataFrame) -> DataFrame:
    """Select the spec fields that files are compared against.

    `spec_names` holds the column names with spaces replaced by underscores.
    """
    return specs_df.selectExpr(
        "config_file",
        "spec_id",
        "locale",
        "lower(output_format) AS spec_format",
        f"{granted_rows_expr()} AS spec_rows",
        f"{normalize_column_names('columns.column_name')} AS spec_names",
        "columns",
    )


def join_file_metadata_with_specs(
    files_df: DataFrame, specs_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Parse files, drop their cells and join them with `select_file_specs`. No file content is shuffled."""
    return (
        parse_files(files_df)
        .drop("cells")
        .join(select_file_specs(specs_df), "config_file", how)
    )


def join_files_with_specs(
    files_df: DataFrame, specs_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join files with `select_file_specs`, then parse them."""
    return parse_files(files_df.join(select_file_specs(specs_df), "config_file", how))


def explode_columns_with_specs(
    joined_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Apply `explode_file_columns` to the output of `join_files_with_specs`, adding each column's `spec_column`."""
    return explode_file_columns(
        joined_df, *passthrough_columns, spec_column=spec_column_expr("name")
    )


def add_true_methods(columns: DataFrame, specs_df: DataFrame) -> DataFrame:
    """Add the spec's `true_method` to file column summaries by `config_file` and `column_name`; NULL if unmatched."""
    method_expr = f"{spec_column_expr('column_name')}.method_name AS true_method"
    return columns.join(select_file_specs(specs_df), "config_file", "left").selectExpr(
        *columns.columns, method_expr
    )


def spec_column_expr(name: str) -> str:
    """Return an expression over `select_file_specs` for the last spec column matching the normalized `name`, or NULL."""
    return last_column_by_name_expr(normalize_column_name(name), "spec_names")
