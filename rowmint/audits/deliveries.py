"""Profile delivered files independently of their specs. `files_df` contains rows of folder_files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.functions.layouts import normalize_column_names
from rowmint.sinks.stores import store
from rowmint.sources.files import explode_file_cells, parse_files
from rowmint.storage import new_scratch_dir

# Salting spreads a group of identical files over at most this many tasks.
NUM_SALT_BUCKETS = 256


def profile_columns(files_df: DataFrame) -> DataFrame:
    """Compute null counts, lengths, distinct counts and the mode per folder and column name, across all runs."""
    parsed_df = parse_files(files_df).withColumn(
        "column_names", F.expr(normalize_column_names("column_names"))
    )
    is_first_cell = "row_no = 1 AND col_no = array_position(column_names, column_name)"
    value_counts_df = (
        explode_file_cells(parsed_df, "output_loc", "column_names")
        .groupBy("output_loc", "column_name", "value")
        .agg(F.count("*").alias("cells"), F.expr(f"count_if({is_first_cell}) AS files"))
    )
    return (
        value_counts_df.groupBy("output_loc", "column_name")
        .agg(
            F.sum("files").alias("file_count"),
            F.sum("cells").alias("cells"),
            F.expr("sum(IF(value IS NULL, cells, 0)) AS null_cells"),
            F.count("value").alias("distinct_values"),
            F.expr("min(length(value)) AS min_length"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min(IF(value IS NULL, NULL, struct(-cells AS rank, value))) AS top"
            ),
        )
        .selectExpr(
            "* EXCEPT (top)",
            "top.value AS top_value",
            "coalesce(-top.rank, 0) AS top_count",
        )
    )


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file in the same folder, in any format, and pair each with its original.

    Files are compared by the SHA-256 digest of their decoded content, which avoids shuffling content and pairwise
    comparisons. Digests are salted to handle skew: the earliest file is found per salt bucket, then across buckets,
    and the result is joined back on digest and salt.
    """
    content_expr = f"""named_struct('folder', output_loc, 'names', {normalize_column_names("column_names")}, 'rows', row_count,
        'cells', transform(cells, cell -> coalesce(cell, '')))"""
    digests_df = store(
        parse_files(files_df)
        .filter("intact AND row_count > 0")
        .selectExpr(
            f"unhex(sha2(to_json({content_expr}), 256)) AS digest",
            f"pmod(hash(file_id), {NUM_SALT_BUCKETS}) AS salt",
            "file_id",
            "written_at",
            "row_count",
        ),
        new_scratch_dir(files_df.sparkSession, "digests"),
    )
    originals_df = (
        digests_df.groupBy("digest", "salt")
        .agg(
            F.expr("min(struct(written_at, file_id)) AS earliest"),
            F.count("*").alias("files"),
        )
        .selectExpr(
            "digest",
            "salt",
            "(min(earliest) OVER (PARTITION BY digest)).file_id AS original_file_id",
            "sum(files) OVER (PARTITION BY digest) AS files",
        )
        .filter("files > 1")
    )
    duplicates_df = digests_df.join(originals_df, ["digest", "salt"]).filter(
        "file_id != original_file_id"
    )
    return duplicates_df.select("file_id", "original_file_id", "row_count")


def compute_daily_totals(files_df: DataFrame) -> DataFrame:
    """Count files, corrupt files and rows in intact files per folder and day. Supports streaming DataFrames."""
    return (
        parse_files(files_df)
        .groupBy("output_loc", F.expr("date(written_at) AS written_on"))
        .agg(
            F.count("*").alias("file_count"),
            F.expr("count_if(NOT intact) AS broken_files"),
            F.expr("coalesce(sum(row_count), 0) AS row_count"),
            F.max("written_at").alias("last_written_at"),
        )
    )
