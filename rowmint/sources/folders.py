"""Readers for delivered output files."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from rowmint import storage
from rowmint.functions.decoding import unescape_xml
from rowmint.functions.layouts import (
    XML_ENVELOPE,
    validate_format,
    is_one_line,
    has_tag_collision,
    xml_start_tag,
)
from rowmint.functions.sql import literal
from rowmint.storage import get_file_sizes, read_tail, read_contents

_FILE_PATH_COLUMN = "_metadata.file_path"
_BATCH_BYTES = 2**20


def read_folder(
    spark: SparkSession,
    folder: str,
    output_format: str,
    columns: list[str],
    *,
    run_id: str = "",
    multiline: bool = False,
    with_path: bool = False,
) -> DataFrame:
    """Recursively read a folder's files of the given format, using `columns` as an all-string schema.

    If `run_id` is set, only that run's files are read. `with_path` adds a `file_path` column. A truncated JSON or
    XML file raises an error.
    """
    file_format = validate_format(output_format)
    folder = storage.qualify_uri(spark, folder)
    extension_glob = "".join(f"[{letter}{letter.upper()}]" for letter in file_format)
    reader = spark.read.option("path", storage.unglobbed(folder))
    reader = reader.options(
        recursiveFileLookup=True,
        pathGlobFilter=f"{run_id}*.{extension_glob}",
        mode="FAILFAST",
    )
    positional_columns = [f"c{index}" for index in range(len(columns))]
    if not storage.exists(folder):
        df = spark.createDataFrame([], _strings([*positional_columns, "file_path"]))
    elif file_format == "csv":
        df = _read_csv_rows(reader, columns, multiline)
    elif file_format == "json":
        df = reader.load(
            format="json", schema=_strings(columns), multiLine=True
        ).select("*", _FILE_PATH_COLUMN)
    else:
        df = _read_xml_rows(reader, columns).union(
            _check_xml_not_truncated(
                reader, _strings([*positional_columns, "file_path"])
            )
        )
    df = df.toDF(*positional_columns, "file_path")
    return (
        df.toDF(*columns, "file_path")
        if with_path
        else df.drop("file_path").toDF(*columns)
    )


def fetch_files(
    paths_df: DataFrame,
    root: str,
    suffixes: Sequence[str] = ("",),
    with_content: bool = True,
) -> DataFrame:
    """Return one row per file found at `<root>/<path><suffix>`, for each input `path` and each of `suffixes`.

    The result has the input columns plus `file_name` and `content`. Tasks look up each path directly, which avoids
    listing potentially large folders. Files are read in batches of up to 1 MiB; a larger file gets its own batch.
    """
    root = storage.qualify_uri(paths_df.sparkSession, root)

    def chunk_files_by_size(paths: list[str]) -> Iterator[list[tuple[int, str]]]:
        chunk, chunk_bytes = [], 0
        for row_index, path in enumerate(paths):
            for uri, size in get_file_sizes(
                [f"{root}/{path}{suffix}" for suffix in suffixes]
            ):
                if chunk and with_content and chunk_bytes + size > _BATCH_BYTES:
                    yield chunk
                    chunk, chunk_bytes = [], 0
                chunk.append((row_index, uri))
                chunk_bytes += size
        if chunk:
            yield chunk

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_files_by_size(batch["path"].to_pylist()):
                names = pa.array([uri.rpartition("/")[2] for _, uri in chunk])
                contents = (
                    read_contents([uri for _, uri in chunk])
                    if with_content
                    else pa.repeat(b"", len(chunk))
                )
                rows = batch.take([row_index for row_index, _ in chunk])
                yield rows.append_column("file_name", names).append_column(
                    "content", contents
                )

    files_df = paths_df.mapInArrow(
        fetch_partition, f"{paths_df.schema.toDDL()}, file_name STRING, content BINARY"
    )
    return files_df.withColumn("content", files_df["content"].cast("string"))


def get_case_variants(file_format: str) -> list[str]:
    """Return every uppercase/lowercase combination of a format name."""
    return [
        "".join(letters) for letters in product(*zip(file_format, file_format.upper()))
    ]


def _read_csv_rows(
    reader: DataFrameReader, columns: list[str], multiline: bool
) -> DataFrame:
    """Read CSV files, validating each header against `columns` unless Spark cannot represent the names."""
    validate_header = len(
        {name.lower() for name in columns if is_one_line(name)}
    ) == len(columns)
    schema = _strings(columns if validate_header else map(str, range(len(columns))))
    # Reading line by line would skip a row whose only cell is blank.
    reader = reader.options(
        header=True,
        escape='"',
        enforceSchema=not validate_header,
        multiLine=len(columns) == 1,
    )
    # By default the reader treats U+0000 before a quote as an escape character.
    reader = reader.option("charToEscapeQuoteEscaping", '"')
    if multiline:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.load(format="csv", schema=schema).select("*", _FILE_PATH_COLUMN)


def _read_xml_rows(reader: DataFrameReader, columns: list[str]) -> DataFrame:
    """Read XML files as text split on `<item>`, because Spark's XML reader drops whitespace-only values.

    This also makes large files splittable across tasks. Tags must exactly match those this library's writers emit.
    """
    items_df = reader.load(format="text", lineSep="<item>").filter(
        "contains(value, '</item>')"
    )
    # After adding an end tag to null cells, every second token is a start tag followed by its cell's text.
    tokens_expr = """split(replace(value, ' type="null"/><', ' type="null"/></><'), '<') AS pieces"""

    def build_cell_expr(index: int, name: str) -> str:
        token = f"get(pieces, {2 * index + 1})"
        tag_prefix = f"substring({xml_start_tag(literal(name), has_tag_collision(name, columns))}, 2)"
        start_tag = f"""concat({tag_prefix}, ' type="str">')"""
        text = f"substring({token}, length({start_tag}) + 1)"
        return f"""CASE
            WHEN startswith({token}, {start_tag}) THEN IF(contains({token}, '&'), {unescape_xml(text)}, {text})
            WHEN {token} = concat({tag_prefix}, ' type="null"/>') THEN NULL
            ELSE raise_error(concat(file_path, {literal(f" has a row that lacks the column {name}")})) END"""

    cell_exprs = (
        f"{build_cell_expr(index, name)} AS c{index}"
        for index, name in enumerate(columns)
    )
    return items_df.selectExpr(_FILE_PATH_COLUMN, tokens_expr).selectExpr(
        *cell_exprs, "file_path"
    )


def _check_xml_not_truncated(reader: DataFrameReader, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that raises on evaluation if an XML file is missing its closing tag.

    Parsing the items alone would not detect a file truncated between two items.
    """
    footer = XML_ENVELOPE.tail.encode()

    def validate_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            if not read_tail(uri, 64).rstrip().endswith(footer):
                raise ValueError(f"{uri} is cut off")
        return iter(())

    return (
        reader.load(format="binaryFile")
        .select("path")
        .mapInArrow(validate_footers, schema)
    )


def _strings(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
