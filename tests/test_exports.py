"""Tests for the export job, its CLI, and resumable exports."""

import datetime
import json
import math
import re
from collections import Counter
from dataclasses import replace

import pytest
from py4j.protocol import Py4JError
from pyarrow import fs
from pyspark.errors import PySparkException

from rowmint import (
    ColumnSpec,
    SpecError,
    TableSpec,
    export_parquet,
    export_table,
    extended,
    generate_table,
    handle_event,
    parse_spec,
    run_job,
    storage,
    with_generated,
)
from rowmint.cli import main
from rowmint.jobs.resumable import export_with_resume
from rowmint.queries import exports as queries
from rowmint.queries.inputs import load_vocabularies
from tests.helpers import (
    assert_distribution,
    assert_uniform,
    assert_count_near_expected,
    assert_same_rows,
    collect_columns,
    read_delivered_files,
    count_delivered_rows,
    latest_scratch_dir,
    collect_rows,
    snapshot_files,
    list_visible_files,
)
from tests.odd_tables import NAMES, make_spec_json

CONTACT_COLUMN_NAMES = [column["column_name"] for column in queries.CONTACT_COLUMNS]
RECORD_COLUMNS = [
    ColumnSpec("name", "name"),
    ColumnSpec("email", "email"),
    ColumnSpec("record_key", "uuid4"),
]


@pytest.fixture
def contact_spec(tmp_path):
    path = tmp_path / "_contacts.JSON"
    path.write_text(
        json.dumps(
            {
                "num_rows": 16_667,
                "output_format": "Json",
                "columns": queries.CONTACT_COLUMNS,
            }
        )
    )
    return str(path)


def test_exported_contacts(spark, stored):
    columns = collect_columns(queries.export_spec_table(spark, stored.folder))
    row_count = len(stored.rows("orders"))
    for definition, values in zip(
        queries.CONTACT_COLUMNS, columns.values(), strict=True
    ):
        assert len(values) == row_count and (None in values) == (
            "null_percent" in definition
        )
        assert_count_near_expected(
            values.count(None),
            row_count,
            float(definition.get("null_percent", 0)) / 100,
        )
        if definition["faker_method"] != "date":
            for value in filter(None, values[:1500]):
                assert "\n" not in value and stored.chance(
                    "en_US", definition["faker_method"], value
                )
    years = (
        datetime.datetime.strptime(day, "%d-%m-%Y").year
        for day in filter(None, columns["date_of_birth"])
    )
    assert_uniform(years, range(1970, 2000))
    assert all(
        names == CONTACT_COLUMN_NAMES
        for names, _ in read_delivered_files(
            latest_scratch_dir(spark, "export") / "files"
        ).values()
    )


def test_all_formats_match_generated_table(spark, stored):
    (checksum,) = (
        queries.gen_from_spec(spark, stored.folder)
        .selectExpr("bit_xor(xxhash64(*))")
        .first()
    )
    row_count = len(stored.rows("customer"))
    expected = [
        (output_format, 200, row_count, row_count, checksum)
        for output_format in ("csv", "json", "xml")
    ]
    assert_same_rows(queries.run_job(spark, stored.folder), expected)


def test_wide_export(spark, odd):
    report_df = queries.export_wide_table(spark, odd.folder)
    columns = list(
        zip(*count_delivered_rows(latest_scratch_dir(spark, "export") / "files"))
    )
    methods = sorted(odd.methods) * 4
    expected = [
        (
            col_no,
            f"Field {col_no}",
            method,
            len(odd.rows("customer")),
            min(values),
            max(values),
        )
        for col_no, (method, values) in enumerate(zip(methods, columns), 1)
    ]
    assert len(set(columns)) == 200
    assert_same_rows(report_df, expected)
    for method, values in zip(methods, columns):
        assert all(odd.is_method_value("en_US", method, value) for value in values)


@pytest.mark.parametrize("output_format", ["csv", "JSON", "xml"])
def test_exported_rows_match_generated_table(spark, catalog, tmp_path, output_format):
    columns = (
        ColumnSpec("a", "address", null_percent=20),
        ColumnSpec(
            "b",
            "date",
            "pattern='%A, %j \"%y\"', end_datetime=datetime.date(1980, 1, 1)",
        ),
        ColumnSpec("c", "email", "domain='qa.test'"),
        ColumnSpec("d", "url", "schemes=['ftp', 'sftp']"),
        ColumnSpec("e", "bothify", "text='<#?&>'"),
        *(ColumnSpec(method, method) for method in ("text", "iban", "uuid4", "job")),
    )
    table_spec = TableSpec(5001, columns, "ja_JP", output_format)
    assert export_table(spark, table_spec, catalog, str(tmp_path)).rows == 5001
    assert count_delivered_rows(tmp_path) == Counter(
        collect_rows(generate_table(spark, table_spec, catalog, partitions=3))
    )


def test_json_serialization_is_independent_of_column_count(spark, catalog, tmp_path):
    contents = []
    for width in (24, 25):
        columns = tuple(ColumnSpec(f"c{index}", "last_name") for index in range(width))
        export_table(
            spark,
            TableSpec(1, columns, "ja_JP", "json"),
            catalog,
            str(tmp_path / str(width)),
        )
        contents += [
            path.read_text() for path in list_visible_files(tmp_path / str(width))
        ]
    assert contents[1].startswith(contents[0].removesuffix("}]"))


def test_line_breaks_are_replaced_with_spaces(spark, catalog):
    catalog = extended(catalog, builders={"verse": lambda cell: r"'a\r\nb'"})
    columns = (
        ColumnSpec("a", "address"),
        ColumnSpec("b", "verse"),
        ColumnSpec("c", "lexify", "text='a\nb'"),
    )
    for address, *other_values in collect_rows(
        generate_table(spark, TableSpec(20, columns), catalog)
    ):
        assert "\n" not in address and other_values == ["a b", "a b"]


def test_allows_arbitrary_column_names_and_keeps_last_duplicate(spark, catalog):
    spec_json = make_spec_json([*((name, "month") for name in NAMES), ("id", "year")])
    df = generate_table(spark, parse_spec(spark, spec_json, catalog), catalog)
    assert df.columns == NAMES
    assert [len(value) for value in df.first()] == [
        4 if name == "id" else 2 for name in NAMES
    ]


def test_compat_mode_writes_single_file_with_row_limit_and_default_options(
    spark, catalog, contact_spec, tmp_path
):
    result = run_job(
        spark, contact_spec, str(tmp_path / "out"), catalog=catalog, compat=True
    )
    ((path, (names, rows)),) = read_delivered_files(tmp_path / "out").items()
    assert (result.status, result.rows, len(rows), names, path.suffix) == (
        200,
        14_286,
        14_286,
        CONTACT_COLUMN_NAMES,
        ".Json",
    )
    assert (result.rows_asked, result.reduced) == (16_667, True)
    assert all(None not in row and datetime.date.fromisoformat(row[3]) for row in rows)


@pytest.mark.parametrize(
    "name, body, reason",
    [
        ("spec.txt", make_spec_json([("a", "name")]), ".json"),
        ("other.json", None, "other.json"),
        ("spec.json", "{", "JSON"),
        ("spec.json", make_spec_json([("a", "name")], num_rows=0), "num_rows"),
        ("spec.json", make_spec_json([("a", "name")], locale="xx_YY"), "locale"),
        ("spec.json", make_spec_json([("a", "boolean")]), "not string"),
        (
            "spec.json",
            make_spec_json([("a", "name", ("null_percent", "x"))]),
            "null_percent",
        ),
        (
            "spec.json",
            make_spec_json(
                [("a", "date", ("faker_method_param", "pattern=open('f')"))]
            ),
            "unreadable",
        ),
        ("spec.json", make_spec_json([("a", "failing")]), "out of ink"),
    ],
)
def test_failed_job_reports_error_and_publishes_nothing(
    spark, catalog, tmp_path, name, body, reason
):
    if body is not None:
        (tmp_path / name).write_text(body)
    catalog = extended(
        catalog, builders={"failing": lambda cell: "string(raise_error('out of ink'))"}
    )
    result = run_job(
        spark, str(tmp_path / name), str(tmp_path / "out"), catalog=catalog
    )
    assert (result.status, result.rows) == (500, 0) and reason in result.error
    assert list_visible_files(tmp_path / "out") == []


@pytest.mark.parametrize(
    "path, folder",
    [(None, None), ("s3://b/a.json", "out"), ("s3://b/a.txt", "s3://b/out")],
)
def test_handle_event_requires_json_spec_and_s3_output_path(
    spark, catalog, path, folder
):
    assert (
        handle_event(spark, {"config_file": path, "output_loc": folder}, catalog).status
        == 500
    )


@pytest.mark.parametrize("output_format", ["csv", "json"])
def test_handle_event_reads_from_and_writes_to_s3(
    spark, catalog, tmp_path, monkeypatch, output_format
):
    # Mock the S3 bucket with a local directory for both Hadoop and Arrow.
    bucket = f"bucket-{output_format}"
    bucket_dir = tmp_path / f"bucket-{output_format}"
    (bucket_dir / "work").mkdir(parents=True)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.s3a.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    hadoop_conf.unset("mapreduce.outputcommitter.factory.scheme.s3a")
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{bucket}.link./work", (bucket_dir / "work").as_uri()
    )
    cache_entry = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), bucket
    monkeypatch.setitem(storage._filesystem_cache, f"s3://{bucket}/", cache_entry)

    (bucket_dir / "work/spec.json").write_text(
        make_spec_json([("a", "year")], 100_001, output_format=output_format)
    )
    event = {
        "config_file": f"s3://{bucket}/work/spec.json",
        "output_loc": f"s3://{bucket}/work/out/",
    }
    result = handle_event(spark, event, catalog)
    assert (result.error, result.status, result.rows, result.reduced) == (
        None,
        200,
        50_000,
        True,
    )
    assert [
        len(rows) for _, rows in read_delivered_files(bucket_dir / "work/out").values()
    ] == [50_000]


def test_typed_export(spark, stored):
    df = queries.export_typed_table(spark, stored.folder)
    types = [
        "string",
        "string",
        "int",
        "decimal(8,6)",
        "boolean",
        "date",
        "timestamp_ntz",
        "array<string>",
    ]
    assert df.dtypes == [
        (column["column_name"], dtype)
        for column, dtype in zip(queries.TYPED_COLUMNS, types)
    ]
    assert all(
        path.parent.name.startswith("state=")
        for path in list_visible_files(latest_scratch_dir(spark, "typed-table"))
    )

    columns = collect_columns(df)
    row_count = len(stored.rows("orders"))
    assert len(columns["name"]) == row_count and all(
        stored.chance("en_US", "name", name) for name in columns["name"][:300]
    )
    assert_distribution(columns["state"], stored.pack("en_US", "state").shares)
    assert_uniform((quantity // 100 for quantity in columns["quantity"]), range(100))
    assert_uniform(
        (math.floor(degrees) for degrees in columns["latitude"]), range(-90, 90)
    )
    assert_uniform(columns["active"], [False, True])
    assert_uniform(
        (day.year for day in filter(None, columns["born_on"])), range(1910, 2025)
    )
    assert_uniform(
        (timestamp.year for timestamp in columns["seen_at"]), range(1970, 2025)
    )
    assert_uniform((timestamp.hour for timestamp in columns["seen_at"]), range(24))
    assert_count_near_expected(columns["born_on"].count(None), row_count, 0.1)
    assert_count_near_expected(columns["tags"].count(None), row_count, 0.3)
    for words in zip(*filter(None, columns["tags"]), strict=True):
        assert_distribution(words, stored.pack("en_US", "word").shares)


def test_failed_typed_export_publishes_nothing(spark, catalog, tmp_path):
    with pytest.raises(SpecError, match="profile"):
        export_parquet(
            spark, make_spec_json([("a", "profile")]), catalog, str(tmp_path / "out")
        )
    failing_builders = {
        "failing": lambda cell: f"IF({cell.below(0, 9000)} = 0, raise_error('out of ink'), '')"
    }
    catalog = extended(catalog, builders=failing_builders)
    with pytest.raises((PySparkException, Py4JError)):
        export_parquet(
            spark,
            make_spec_json([("a", "boolean"), ("b", "failing")], 90_000),
            catalog,
            str(tmp_path / "out"),
            "a",
        )
    assert list_visible_files(tmp_path) == []


def test_added_locales_use_their_own_vocabularies_and_formats(spark, odd):
    rows = queries.export_added_locales(spark, odd.folder).collect()
    numeric_formats = {
        "zh_CN": (86, 6),
        "ru_RU": (7, 6),
        "hi_IN": (91, 6),
        "ko_KR": (82, 5),
        "it_IT": (39, 5),
        "de_AT": (43, 4),
    }
    formats = {
        locale: (calling_code, "[0-9]" * digits)
        for locale, (calling_code, digits) in numeric_formats.items()
    }
    formats["pl_PL"] = (48, "[0-9]{2}-[0-9]{3}")
    assert Counter(row.locale for row in rows) == dict.fromkeys(
        formats, len(odd.rows("customer"))
    )

    suffix_weights = {"{city}#?": 1, " a b ": 2, "$1\\": 3}
    for row in rows:
        first, last, city, street = (
            f"{row.locale}{kind}(?:{'|'.join(map(re.escape, suffix_weights))})"
            for kind in ("first_name", "last_name", "city", "street_name")
        )
        calling_code, postcode = formats[row.locale]
        assert re.fullmatch(
            last + first if row.locale in ("zh_CN", "ko_KR") else f"{first} {last}",
            row.name,
        )
        assert re.fullmatch(postcode, row.postcode) and re.match(
            rf"\+{calling_code} .*[0-9]{{3}}", row.phone_number
        )
        assert all(
            re.search(pattern, row.address) for pattern in (street, city, postcode)
        )
    assert_uniform(
        (row.city.removeprefix(f"{row.locale}city") for row in rows), suffix_weights
    )
    assert_count_near_expected(
        sum(row.city in row.address for row in rows), len(rows), 14 / 36
    )


def test_rejects_locale_with_missing_vocabularies(spark, catalog, odd, tmp_path):
    vocabularies = load_vocabularies(spark, odd.folder)
    (tmp_path / "spec.json").write_text(make_spec_json([("a", "city")], locale="nl_NL"))
    result = run_job(
        spark,
        f"{tmp_path}/spec.json",
        f"{tmp_path}/out",
        catalog=catalog,
        vocabularies=vocabularies,
    )
    assert (
        result.status == 500
        and "nl_NL" in result.error
        and not (tmp_path / "out").exists()
    )

    nullable_spec = TableSpec(
        500,
        (ColumnSpec("a", "city", null_percent=50), ColumnSpec("A", "year")),
        "pl_PL",
    )
    cities = [
        city
        for city, _ in generate_table(
            spark, nullable_spec, catalog, vocabularies=vocabularies
        ).collect()
    ]
    assert len(cities) == 500 and 150 < cities.count(None) < 350


def test_cli_export_needs_only_spec_and_output_dir(
    spark, contact_spec, tmp_path, capsys
):
    assert main(["export", contact_spec, str(tmp_path / "first")]) == 0
    report = json.loads(capsys.readouterr().out)
    assert (report["status"], report["rows"]) == (200, 16_667)
    main(
        ["export", contact_spec, str(tmp_path / "same"), "--seed", str(report["seed"])]
    )
    main(["export", contact_spec, str(tmp_path / "fresh")])
    assert (
        count_delivered_rows(tmp_path / "same")
        == count_delivered_rows(tmp_path / "first")
        != count_delivered_rows(tmp_path / "fresh")
    )
    assert main(["export", "spec.yaml"]) == 1


def test_resumed_export_matches_uninterrupted_run(spark, tables, catalog):
    keys_df = spark.createDataFrame(
        [[row["o_orderkey"]] for row in tables.rows("orders")], "key BIGINT"
    )
    expected = collect_rows(with_generated(keys_df, RECORD_COLUMNS, catalog, "key"))
    assert_same_rows(queries.resume_large_export(spark, tables.folder), expected)


def test_resume_after_failure_preserves_completed_files(spark, catalog, tmp_path):
    def run_export(catalog, **kwargs):
        return export_with_resume(
            spark.range(5000),
            "id",
            RECORD_COLUMNS,
            catalog,
            str(tmp_path),
            "json",
            **kwargs,
        )

    assert run_export(catalog, max_files=3) == 3
    partial_snapshot = snapshot_files(tmp_path)
    with pytest.raises((PySparkException, Py4JError)):
        run_export(
            extended(
                catalog,
                builders={
                    "uuid4": lambda cell: "IF(id > 4000, raise_error('lost'), 'unfinished')"
                },
            )
        )
    assert snapshot_files(tmp_path) == partial_snapshot

    assert run_export(catalog) == 5
    final_snapshot = snapshot_files(tmp_path)
    assert partial_snapshot.items() <= final_snapshot.items()
    assert run_export(catalog) == 0 and snapshot_files(tmp_path) == final_snapshot
    expected_df = with_generated(spark.range(5000), RECORD_COLUMNS, catalog, "id")
    assert count_delivered_rows(tmp_path) == Counter(
        (str(key), *values) for key, *values in collect_rows(expected_df)
    )


def test_resume_rejects_changed_settings(spark, catalog, tmp_path):
    export_with_resume(
        spark.range(9), "id", RECORD_COLUMNS, catalog, str(tmp_path), max_files=0
    )
    with pytest.raises(SpecError):
        export_with_resume(
            spark.range(9), "id", RECORD_COLUMNS, catalog, str(tmp_path), seed=1
        )
    with pytest.raises(SpecError):
        export_with_resume(
            spark.range(9),
            "id",
            [replace(RECORD_COLUMNS[0], method="city")],
            catalog,
            str(tmp_path),
        )
    with pytest.raises(SpecError):
        export_with_resume(
            spark.range(1, 10), "id", RECORD_COLUMNS, catalog, str(tmp_path)
        )
