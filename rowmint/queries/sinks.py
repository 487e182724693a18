"""Queries that write source tables in each output format and read the results back."""

from contextlib import nullcontext, suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmint.errors import SpecError
from rowmint.functions.layouts import CRLF, FORMATS, csv_header
from rowmint.functions.locations import folder_of
from rowmint.operators.shaping import flatten_newlines
from rowmint.queries.inputs import read_repartitioned_table
from rowmint.sinks.tables import write_by_location, write_table
from rowmint.sources.folders import read_folder
from rowmint.sources.tables import CELL_COLUMNS, read_table
from rowmint.storage import new_scratch_dir

COLUMN_HEADERS = [
    "Row ID",
    "Customer Name",
    "Address",
    "Phone Number",
    "Date of Birth",
    "Email ID",
    "Website",
    "Notes",
]

NULL_CELL_COUNT_EXPR = " + ".join(f"int({name} IS NULL)" for name in CELL_COLUMNS)
CELL_CHAR_COUNT_EXPR = f"length(concat_ws('', {', '.join(CELL_COLUMNS)}))"


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rows as CSV and return the raw data lines, excluding headers."""
    output_dir = new_scratch_dir(spark, "csv")
    write_table(_read_rows_with_headers(spark, data_dir), output_dir, "csv")
    lines = spark.read.text(output_dir, lineSep=CRLF).filter(
        F.col("value") != csv_header(COLUMN_HEADERS)
    )
    return lines.selectExpr(
        "bigint(substring_index(value, ',', 1)) AS row_id", "value AS line"
    )


def sink_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rows as JSON arrays and read them back."""
    return _round_trip(_read_rows_with_headers(spark, data_dir), "json")


def sink_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rows as XML and read them back. Rows with invalid XML characters are quarantined."""
    return _round_trip(_read_rows_with_headers(spark, data_dir), "xml")


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt five appends to one folder and count rows by format and date. The YAML write is rejected."""
    output_dir = new_scratch_dir(spark, "runs")
    rows = read_repartitioned_table(spark, data_dir, "staged_rows").selectExpr(
        "row_id", "date(made_at) AS made_on"
    )
    for output_format in ("csv", "JSON", "Xml", "yaml", "CSV"):
        with suppress(SpecError) if output_format == "yaml" else nullcontext():
            write_table(rows, output_dir, output_format)
    format_dfs = (
        read_folder(spark, output_dir, fmt, rows.columns).selectExpr("*", f"'{fmt}'")
        for fmt in FORMATS
    )
    return (
        reduce(DataFrame.union, format_dfs)
        .toDF(*rows.columns, "output_format")
        .groupBy("output_format", "made_on")
        .agg(
            F.count("*").alias("rows_found"),
            F.expr("count(DISTINCT row_id) AS distinct_ids"),
        )
    )


def sink_multiline_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write document text as CSV and JSON, preserving line breaks, and read both back."""
    output_dir = new_scratch_dir(spark, "texts")
    texts = read_repartitioned_table(spark, data_dir, "documents").select("text")

    def round_trip_texts(output_format: str) -> DataFrame:
        write_table(texts, output_dir, output_format, multiline=True)
        reloaded = read_folder(
            spark, output_dir, output_format, texts.columns, multiline=True
        )
        return reloaded.selectExpr(f"'{output_format}' AS output_format", "text")

    return round_trip_texts("csv").union(round_trip_texts("json"))


def deliver_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged rows, write them as CSV by output location, and summarize the new files per folder."""
    output_root = new_scratch_dir(spark, "deliveries")
    columns = list(CELL_COLUMNS)
    rows = read_table(spark, data_dir, "staged_rows").select(
        "row_id", "output_loc", *columns
    )
    run = write_by_location(
        rows,
        output_root,
        "csv",
        location="output_loc",
        key="row_id",
        columns=columns,
        drop_copies=True,
    )
    file_stats = (
        read_folder(
            spark, output_root, "csv", columns, run_id=run.run_id, with_path=True
        )
        .groupBy("file_path")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"sum({NULL_CELL_COUNT_EXPR}) AS empty"),
            F.expr(f"sum({CELL_CHAR_COUNT_EXPR}) AS chars"),
        )
    )
    folder_stats = file_stats.groupBy(
        F.expr("split_part(file_path, '/', -2) AS folder")
    ).agg(
        F.sum("rows").alias("rows_written"),
        F.sum("empty").alias("empty_cells"),
        F.sum("chars").alias("total_chars"),
    )
    locations = (
        rows.select("output_loc")
        .distinct()
        .withColumn("folder", F.expr(folder_of("output_loc")))
    )
    return locations.join(folder_stats, "folder").drop("folder")


def _read_rows_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_repartitioned_table(spark, data_dir, "staged_rows").select(
        "row_id", *CELL_COLUMNS
    )
    return flatten_newlines(rows).toDF(*COLUMN_HEADERS)


def _round_trip(rows: DataFrame, output_format: str) -> DataFrame:
    output_dir = new_scratch_dir(rows.sparkSession, output_format)
    write_table(rows, output_dir, output_format, quarantine=True)
    reloaded = read_folder(
        rows.sparkSession, output_dir, output_format, COLUMN_HEADERS
    ).toDF("row_id", *CELL_COLUMNS)
    return reloaded.withColumn("row_id", F.expr("bigint(row_id)"))
