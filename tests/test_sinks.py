"""Tests for file sinks, using both standard library parsers and round-trip reads."""

import csv
import io
import json
import re
import uuid
from collections import Counter

import pytest
from py4j.protocol import Py4JError
from pyspark import TaskContext
from pyspark.errors import PySparkException

from rowmint import SpecError, read_folder, write_by_location, write_table
from rowmint.functions.locations import folder_of
from rowmint.queries import rows_sql
from rowmint.queries import sinks as queries
from rowmint.sinks import tables as table_sinks
from rowmint.sinks.records import has_invalid_xml_chars
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_delivered_files,
    count_delivered_rows,
    latest_scratch_dir,
    collect_rows,
    settings,
    snapshot_files,
    list_visible_files,
)
from tests.odd_tables import LOCATIONS, NAMES, TEXTS

FORMATS = ["csv", "json", "xml"]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.sink_append, rows_sql.ROWS_PER_FORMAT_AND_DAY),
        (queries.sink_multiline_text, rows_sql.TEXTS_PER_FORMAT),
        (queries.deliver_staged_rows, rows_sql.TOTALS_PER_FOLDER),
    ],
    ids=["append", "multiline", "by location"],
)
def test_matches_reference_sql(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables.folder), tables, statement)


@pytest.mark.parametrize(
    "layout, query, statement, written",
    [
        ("csv", queries.sink_csv, rows_sql.CSV_LINES, rows_sql.FLATTENED_ROWS),
        ("json", queries.sink_json, rows_sql.FLATTENED_ROWS, rows_sql.FLATTENED_ROWS),
        (
            "xml",
            queries.sink_xml,
            rows_sql.XML_WRITABLE_ROWS,
            rows_sql.XML_WRITABLE_ROWS,
        ),
    ],
    ids=FORMATS,
)
def test_staged_rows_round_trip_in_each_format(
    spark, tables, layout, query, statement, written
):
    assert_matches_sql(query(spark, tables.folder), tables, statement)
    output_dir = latest_scratch_dir(spark, layout)
    empty_value = None if layout == "csv" else ""
    rows = [
        (str(key), *(empty_value if cell == "" else cell for cell in cells))
        for key, *cells in tables.sql(written)[1]
    ]
    assert count_delivered_rows(output_dir) == Counter(rows)
    headers = [
        name.replace(" ", "_") if layout == "xml" else name
        for name in queries.COLUMN_HEADERS
    ]
    assert all(
        names == headers
        for names, rows in read_delivered_files(output_dir).values()
        if rows
    )
    if layout == "json":
        assert all(
            path.read_bytes().isascii() for path in list_visible_files(output_dir)
        )
    if layout == "xml":
        quarantined_count = sum(
            len(list(map(json.loads, path.open())))
            for path in (output_dir / "_quarantine").iterdir()
        )
        assert quarantined_count == len(tables.rows("staged_rows")) - len(rows) > 0


@pytest.mark.parametrize(
    "names", [["only"], ["#first", ' "b", '], ["", " "], NAMES], ids=len
)
def test_csv_output_is_byte_identical_to_stdlib_writer(spark, tmp_path, names):
    rows = [[text] * len(names) for text in TEXTS if not set(text or "") & set("\r\n")]
    df = spark.createDataFrame(
        rows, ", ".join(f"c{index} STRING" for index in range(len(names)))
    ).toDF(*names)
    write_table(df, str(tmp_path), single_file=True)
    expected = io.StringIO()
    csv.writer(expected).writerows([names, *rows])
    (path,) = list_visible_files(tmp_path)
    assert path.read_bytes().decode().split("\r\n") == expected.getvalue().split("\r\n")


@pytest.mark.parametrize("layout", FORMATS)
def test_single_column_of_edge_case_strings_round_trips(spark, tmp_path, layout):
    df = spark.createDataFrame([[text] for text in TEXTS], "v STRING")
    df = df.filter(f"NOT {has_invalid_xml_chars(['v'])}") if layout == "xml" else df
    write_table(df, str(tmp_path), layout)
    expected = collect_rows(df)
    if layout == "csv":
        expected = [
            [(text or "").replace("\n", " ").replace("\r", "") or None]
            for (text,) in expected
        ]
    assert_same_rows(read_folder(spark, str(tmp_path), layout, ["v"]), expected)


@pytest.mark.parametrize("layout", ["json", "xml"])
def test_free_text_column_names(spark, tmp_path, layout):
    names = [name for name in NAMES if name not in (" ", "\N{GRINNING FACE}")]
    write_table(
        spark.range(1).selectExpr(*["id"] * len(names)).toDF(*names),
        str(tmp_path),
        layout,
    )
    assert list(read_delivered_files(tmp_path).values()) == [
        (names, [["0"] * len(names)])
    ]


def test_runs_append_uniquely_named_files_without_overwriting(spark, tmp_path):
    output_dir = tmp_path / "new [1] 100% é"
    before = {}
    for output_format in ("csv", "JSON", "Xml", "csv"):
        result = write_table(spark.range(0, 30, 1, 3), f"{output_dir}/", output_format)
        after = snapshot_files(output_dir)
        assert before.items() <= after.items()
        assert (result.files, result.rows) == (len(after) - len(before), 30)
        for path in after.keys() - before.keys():
            assert (
                path.suffix == f".{output_format}" and uuid.UUID(path.stem).version == 4
            )
        assert (
            read_folder(
                spark, str(output_dir), output_format, ["id"], run_id=result.run_id
            ).count()
            == 30
        )
        before = after
    assert sorted(output_dir.iterdir()) == sorted(before)


@pytest.mark.parametrize(
    "layout, content", [("csv", b"id\r\n"), ("json", b"[]"), ("xml", b"<root></root>")]
)
def test_empty_table_writes_well_formed_file(spark, tmp_path, layout, content):
    write_table(spark.range(0), str(tmp_path), layout)
    (path,) = list_visible_files(tmp_path)
    assert path.read_bytes().endswith(content) and read_delivered_files(tmp_path) == {
        path: ([], [])
    }
    assert read_folder(spark, str(tmp_path), layout, ["id"]).count() == 0


def test_rejects_unknown_formats_and_duplicate_column_names(spark, tmp_path):
    with pytest.raises(SpecError):
        write_table(spark.range(1), str(tmp_path), "yaml")
    with pytest.raises(SpecError):
        write_table(spark.range(1).select("id", "id"), str(tmp_path))
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "layout, last",
    [*zip(FORMATS, ["raise_error('no')", "raise_error('no')", "chr(1)"])],
)
def test_no_files_are_committed_when_last_task_fails(spark, tmp_path, layout, last):
    df = spark.range(0, 2000, 1, 20).selectExpr(f"IF(id = 1999, {last}, 'fine') AS v")
    with pytest.raises((PySparkException, Py4JError)):
        write_table(df, str(tmp_path), layout)
    assert list_visible_files(tmp_path) == []


def test_large_partitions_are_split_into_well_formed_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_sinks, "MAX_FILE_BYTES", 200_000)
    assert write_table(spark.range(0, 50_000, 1, 1), str(tmp_path), "json").files > 2
    assert count_delivered_rows(tmp_path) == Counter(
        (str(row_id),) for row_id in range(50_000)
    )


def test_each_location_maps_to_unique_folder_under_root(spark):
    locations = [*LOCATIONS, "x" * 200, "x" * 201, "at-x/and-y"]
    df = spark.createDataFrame(
        [[location] for location in locations], "location STRING"
    )
    folders = {
        folder for (folder,) in collect_rows(df.selectExpr(folder_of("location")))
    }
    assert len(folders) == len(locations)
    assert all(re.fullmatch("at-[-A-Za-z0-9]{33,90}", folder) for folder in folders)


def test_only_skewed_location_is_split_into_many_files(spark, tmp_path):
    location_expr = "IF(id % 2 = 0, 'large', string(id % 40)) AS place"
    df = spark.range(900_000).selectExpr("id", location_expr, "sha(string(id)) AS v")
    small_partition_config = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    }
    with settings(spark, small_partition_config):
        result = write_by_location(
            df, str(tmp_path), "csv", location="place", key="id", columns=["v"]
        )
    file_counts = Counter(
        path.parent.name[:-33] for path in list_visible_files(tmp_path)
    )
    assert result.rows == 900_000 and file_counts.pop("at-large") >= 3
    assert len(file_counts) == 20 and max(file_counts.values()) <= 2


@pytest.mark.parametrize("layout", FORMATS)
def test_retried_tasks_write_each_row_exactly_once(spark, tmp_path, layout):
    def fail_on_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 4 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            yield batch

    df = spark.range(0, 100_000, 1, 2).mapInArrow(fail_on_first_attempt, "id BIGINT")
    assert write_table(df, str(tmp_path), layout)[1:] == (2, 100_000)
    assert count_delivered_rows(tmp_path) == Counter(
        (str(row_id),) for row_id in range(100_000)
    )


@pytest.mark.parametrize("layout", ["csv", "xml"])
def test_read_fails_on_schema_mismatch(spark, tmp_path, layout):
    write_table(spark.range(3).selectExpr("id AS a", "id AS b"), str(tmp_path), layout)
    with pytest.raises((PySparkException, Py4JError)):
        read_folder(spark, str(tmp_path), layout, ["b", "a"]).collect()


@pytest.mark.parametrize("layout", ["csv", "xml"])
def test_single_large_file_is_read_in_multiple_partitions(spark, tmp_path, layout):
    df = spark.range(3000).selectExpr(
        "string(id) AS item", "repeat('é', id % 7 + 1) AS b"
    )
    write_table(df, str(tmp_path), layout, single_file=True)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2003"}):
        actual_df = read_folder(spark, str(tmp_path), layout, df.columns)
        assert actual_df.rdd.getNumPartitions() > 10
        assert_same_rows(actual_df, collect_rows(df))


def test_run_id_filter_ignores_unrelated_file_with_same_prefix(spark, tmp_path):
    result = write_table(spark.range(3), str(tmp_path))
    (tmp_path / f"{result.run_id[:8]}{str(uuid.uuid4())[8:]}.csv").write_text(
        "id\r\n9\r\n"
    )
    assert (
        read_folder(spark, str(tmp_path), "csv", ["id"], run_id=result.run_id).count()
        == 3
    )


@pytest.mark.parametrize("lost", ["ot>", "</root>", "</id></item></root>"])
def test_read_fails_on_truncated_xml(spark, tmp_path, lost):
    write_table(spark.range(3), str(tmp_path), "xml", single_file=True)
    (path,) = list_visible_files(tmp_path)
    path.write_text(path.read_text().removesuffix(lost))
    with pytest.raises((PySparkException, Py4JError), match="cut off"):
        read_folder(spark, str(tmp_path), "xml", ["id"]).count()


def test_csv_headers_stay_distinct_after_replacing_line_breaks(spark, tmp_path):
    write_table(
        spark.range(1).selectExpr("id", "id", "id").toDF("a\nb", "a b", "c\nd"),
        str(tmp_path),
    )
    assert [names for names, _ in read_delivered_files(tmp_path).values()] == [
        ["a b_", "a b", "c d"]
    ]
