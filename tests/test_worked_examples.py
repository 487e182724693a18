"""Tests that compare query output on a small synthetic dataset with hand-computed results."""

import shutil
from datetime import date, datetime

import pytest

from rowmint.queries import requests, sinks, staged, streams
from rowmint.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows
from tests.odd_tables import PACK_TABLES, make_spec_json

FIRST, SECOND, THIRD = (datetime(2024, 3, day, 23, 59) for day in (1, 2, 3))
NAMES = make_spec_json([("a", "name"), ("b", "city")], 4)
CODES = make_spec_json([("a", "year")], 200_000, output_format="XML")
TEXTS = ['"\x00"', "two\r\nlines", " padded, "]

TABLES = {
    "spec_files": [
        (1, "s3://b/names.json", SECOND, NAMES),
        (2, "codes.json", SECOND, CODES),
        (
            3,
            "s3://b/bad.json",
            SECOND,
            make_spec_json([("a", "boolean"), ("b", "nope"), ("c", "nope")]),
        ),
    ],
    "spec_uploads": [
        (1, "s3://b/names.json", FIRST, False, "older than the stored one"),
        (2, "codes.json", THIRD, True, None),
        (4, "s3://b/bad.json", THIRD, False, CODES),
        (3, "s3://b/bad.json", THIRD, False, "loses the tie"),
        (5, "new.json", FIRST, False, "{"),
    ],
    "job_requests": [
        *[(1, FIRST, "LAMBDA", "s3://b/names.json", "s3://c/out/x")] * 2,
        (2, FIRST, "MAIN", "codes.json", "s3://c/out/x"),
        (3, FIRST, "LAMBDA", "codes.json", "s3://c/out/x"),
        (4, FIRST, "MAIN", "s3://b/names.json", None),
        (5, FIRST, "MAIN", "s3://b/bad.json", "s3://c"),
    ],
    "staged_rows": [
        *[(1, "a", None, FIRST, "Al", "x\r\ny", "1", "2", "3", "4", '"\x00"')] * 2,
        (2, "a", None, SECOND, None, None, "1", "2", "3", "4", ""),
        (3, "b", None, SECOND, *[None] * 7),
    ],
    "documents": list(enumerate(TEXTS)),
}

EXPECTED = {
    requests.resolve_request_locations: [
        (1, True, "b", "names.json", "c", "out/x"),
        (2, True, None, None, "c", "out/x"),
        (3, False, None, None, "c", "out/x"),
        (4, True, "b", "names.json", None, None),
        (5, False, "b", "bad.json", "c", None),
    ],
    requests.plan_folder_load: [
        ("s3://c/out/x", 2, 50_004, 50_008, 2, 2),
        (".", 1, 4, 8, 1, 1),
    ],
    requests.find_unsupported_methods: [
        ("boolean", "not_string", 1, 1, 1),
        ("nope", "unknown", 2, 1, 1),
    ],
    sinks.deliver_staged_rows: [("a", 2, 3, 16), ("b", 1, 7, 0)],
    sinks.sink_multiline_text: [
        (layout, text) for layout in ("csv", "json") for text in TEXTS
    ],
    streams.stream_deliver_rows: [
        ("a", date(2024, 3, 1), 1, 0, 12),
        ("a", date(2024, 3, 2), 1, 2, 4),
        ("b", date(2024, 3, 2), 1, 7, 0),
    ],
    streams.stream_spec_uploads: [
        ("s3://b/names.json", SECOND, None, NAMES, True),
        ("s3://b/bad.json", THIRD, 4, CODES, True),
        ("new.json", FIRST, 5, "{", False),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    for name in PACK_TABLES:
        shutil.copy(f"{data_dir}/{name}.parquet", folder)
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])


def test_null_independence_audit_detects_correlated_nulls(spark, folder):
    pair_stats = {
        tuple(row[:3]): tuple(row[3:])
        for row in staged.audit_null_independence(spark, folder).collect()
    }
    assert len(pair_stats) == 2 * 21
    assert pair_stats["a", "address", "customer_name"] == (2, 1, 1, 1, pytest.approx(1))
    assert pair_stats["a", "customer_name", "notes"] == (2, 1, 0, 0, None)
