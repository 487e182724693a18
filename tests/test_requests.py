"""Tests for request planning and processing."""

import json
import uuid
from collections import Counter

import pytest

from rowmint import extended
from rowmint.cli import main
from rowmint.functions.locations import folder_of
from rowmint.jobs.requests import RequestDesk, process_requests
from rowmint.queries import requests as queries
from rowmint.queries import requests_sql
from rowmint.queries.inputs import load_raw_specs_and_catalog
from rowmint.sources.tables import read_table
from tests.brute_force import parse_file, underscored
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_delivered_files,
    snapshot_files,
    list_visible_files,
)
from tests.odd_tables import make_spec_json

SINGLE_COLUMN_SPEC = make_spec_json([("a", "name")])


def make_request_desk(spark, catalog, base_dir, body=SINGLE_COLUMN_SPEC):
    specs = spark.createDataFrame(
        [("s3://b/a.json", body)], "config_file STRING, body STRING"
    )
    return RequestDesk(specs, catalog, str(base_dir / "files"), str(base_dir / "state"))


def create_requests_df(spark, locations):
    rows = [
        (request_id, ["LAMBDA", "MAIN"][request_id % 2], "s3://b/a.json", location)
        for request_id, location in enumerate(locations)
    ]
    return spark.createDataFrame(
        rows,
        "request_id BIGINT, called_from STRING, config_file STRING, output_loc STRING",
    )


def stop(instalment):
    raise InterruptedError


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.resolve_request_locations, requests_sql.REQUEST_LOCATIONS),
        (queries.plan_folder_load, requests_sql.FOLDER_LOAD),
        (queries.find_unsupported_methods, requests_sql.UNSUPPORTED_METHODS),
        (queries.run_hosted_requests, requests_sql.HOSTED_OUTCOMES),
        (queries.run_console_requests, requests_sql.CONSOLE_OUTCOMES),
        (queries.resume_stopped_requests, requests_sql.FILES_PER_REQUEST),
        (queries.retry_failed_uploads, requests_sql.RETRIED_UPLOADS),
    ],
    ids=["locations", "load", "methods", "hosted", "console", "resume", "retry"],
)
def test_matches_reference_sql(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables.folder), tables, statement)


def test_each_valid_request_writes_one_file_matching_its_spec(spark, tables, tmp_path):
    requests = read_table(spark, tables.folder, "job_requests")
    statuses = process_requests(
        requests, *load_raw_specs_and_catalog(spark, tables.folder), str(tmp_path)
    )
    successes_by_file = {
        row.file_name: row for row in statuses.filter("status = 200").collect()
    }
    assert sorted(path.name for path in list_visible_files(tmp_path)) == sorted(
        successes_by_file
    )

    spec_paths = {
        row["request_id"]: row["config_file"] for row in tables.rows("job_requests")
    }
    content_counts, folder_pairs = Counter(), set()
    for path in list_visible_files(tmp_path):
        spec = tables.specs[
            tables.spec_ids[spec_paths[successes_by_file[path.name].request_id]]
        ]
        assert (
            uuid.UUID(path.stem).version == 4
            and path.suffix == f".{spec.output_format}"
        )
        content = path.read_bytes().decode()
        # The standard library parser implements an older edition of XML 1.0 that disallows name characters above U+FFFF.
        names, rows = parse_file(
            path.name, content.replace("\N{GRINNING FACE}", "grin")
        )
        names = [
            name.replace("grin", "\N{GRINNING FACE}") if name == "grin" else name
            for name in names
        ]
        assert (
            list(map(underscored, names))
            == list(map(underscored, spec.methods_by_name))
            and len(rows) == spec.rows
        )
        for row in rows[:3]:
            assert all(
                map(
                    tables.is_method_value,
                    [spec.locale] * len(row),
                    spec.methods_by_name.values(),
                    row,
                )
            )
        if spec.output_format.lower() == "json":
            assert content == json.dumps(json.loads(content))
        folder_pairs.add((successes_by_file[path.name].folder, path.parent))
        content_counts[content] += len(names) * len(rows) >= 9
    assert max(content_counts.values()) == 1
    assert (
        len(folder_pairs)
        == len(dict(folder_pairs))
        == len({parent for _, parent in folder_pairs})
    )


def test_separate_runs_append_new_files(spark, odd, tmp_path):
    requests = read_table(spark, odd.folder, "job_requests").filter("request_id = 0")
    process_requests(
        requests, *load_raw_specs_and_catalog(spark, odd.folder), str(tmp_path)
    )
    first_run_files = snapshot_files(tmp_path)
    process_requests(
        requests, *load_raw_specs_and_catalog(spark, odd.folder), str(tmp_path)
    )
    assert (
        len(first_run_files) == 1
        and len(snapshot_files(tmp_path)) == 2
        and first_run_files.items() <= snapshot_files(tmp_path).items()
    )


def test_delivery_is_exactly_once_across_restarts(spark, odd, tmp_path):
    output_dir = str(tmp_path / "files")
    state_dir = str(tmp_path / "state")
    processor = RequestDesk(
        *load_raw_specs_and_catalog(spark, odd.folder), output_dir, state_dir
    )

    def interrupt_second_batch(instalment):
        if instalment == 1:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        processor.serve_backlog(
            read_table(spark, odd.folder, "job_requests"), 3, interrupt_second_batch
        )
    files_before_restart = snapshot_files(output_dir)
    assert (
        0
        < processor.statuses().filter("status = 200").count()
        < len(files_before_restart)
    )

    assert main(["serve", odd.folder, output_dir, state_dir]) == 0
    files_after_restart = snapshot_files(output_dir)
    assert files_before_restart.items() < files_after_restart.items()
    assert (
        len(files_after_restart) == processor.statuses().filter("status = 200").count()
    )
    assert main(["serve", odd.folder, output_dir, state_dir]) == 0
    assert snapshot_files(output_dir) == files_after_restart
    statuses = processor.statuses().select("request_id", "status", "rows_written")
    assert_matches_sql(statuses, odd, requests_sql.REQUEST_STATUSES)


@pytest.mark.parametrize("as_batch", [False, True])
def test_write_failure_is_isolated_to_its_request(spark, catalog, tmp_path, as_batch):
    requests = create_requests_df(
        spark, ["s3://b/blocked", "s3://b/" + "語" * 2000, *["s3://b/fine"] * 18]
    )
    blocking_file = (
        tmp_path
        / "files"
        / spark.sql("SELECT " + folder_of("'s3://b/blocked'")).first()[0]
    )
    blocking_file.parent.mkdir()
    blocking_file.touch()
    processor = make_request_desk(spark, catalog, tmp_path)
    if as_batch:
        processor.serve_new(requests, "first")
    else:
        processor.serve_backlog(requests)

    statuses = processor.statuses().selectExpr(
        "request_id", "status", "failure", "rows_written", "error IS NULL"
    )
    assert_same_rows(
        statuses,
        [
            (0, 500, "write", 0, False),
            *((request_id, 200, None, 3, True) for request_id in range(1, 20)),
        ],
    )
    blocking_file.unlink()
    files_before_retry = snapshot_files(tmp_path / "files")
    assert len(files_before_retry) == 19 and not list(
        (tmp_path / "files").rglob("*.tmp")
    )

    processor.retry_failed_writes()
    assert_same_rows(
        processor.reconcile(), [(request_id, 200, 1, 3) for request_id in range(20)]
    )
    assert files_before_retry.items() < snapshot_files(tmp_path / "files").items()


def test_restart_uses_persisted_plan_without_regenerating_data(
    spark, catalog, tmp_path
):
    requests = create_requests_df(spark, ["s3://b/out"] * 4)
    with pytest.raises(InterruptedError):
        make_request_desk(
            spark, catalog, tmp_path, make_spec_json([("a", "uuid4")])
        ).serve_backlog(requests, on_delivered=stop)
    files_before_restart = snapshot_files(tmp_path / "files")

    failing_catalog = extended(
        catalog,
        builders={"uuid4": lambda cell: "string(raise_error('generated again'))"},
    )
    processor = make_request_desk(
        spark,
        failing_catalog,
        tmp_path,
        make_spec_json([("a", "uuid4")], 7, output_format="json"),
    )
    processor.serve_backlog(requests)
    assert (
        len(files_before_restart) == 4
        and snapshot_files(tmp_path / "files") == files_before_restart
    )
    assert_same_rows(
        processor.statuses().select("output_format", "rows_written"), [("csv", 3)] * 4
    )

    min(files_before_restart).with_suffix(".Json").write_text('[{"a": "planted"}]')
    assert_same_rows(
        processor.reconcile().select("files_found", "rows_found"),
        [(2, 4), *[(1, 3)] * 3],
    )


def test_csv_headers_differing_only_by_line_breaks_stay_distinct(
    spark, catalog, tmp_path
):
    body = make_spec_json(
        [(name, "year") for name in ("a\nb", "a b", "a\r\nb", "c\nd")]
    )
    make_request_desk(spark, catalog, tmp_path, body).serve_backlog(
        create_requests_df(spark, ["s3://b/out"])
    )
    ((names, _),) = read_delivered_files(tmp_path / "files").values()
    assert names == ["a b__", "a b", "a b____", "c d"]


def test_reconciles_request_records_with_output_files(spark, tables):
    records = sorted(
        tables.rows("request_records"),
        key=lambda row: (row["recorded_at"], row["record_id"]),
    )
    recorded_keys = {(row["output_loc"], row["file_name"]) for row in records}
    files = {(file["output_loc"], file["file_name"]): file for file in tables.files}
    requests_by_file = {file_key: [] for file_key in files}
    for request_id, latest in sorted(
        {row["request_id"]: row for row in records}.items()
    ):
        if latest["status"] == 200 and None not in (
            file_key := (latest["output_loc"], latest["file_name"])
        ):
            requests_by_file.setdefault(file_key, []).append(
                (request_id, latest["rows_written"])
            )

    expected = []
    for file_key, file_requests in requests_by_file.items():
        file, (request_id, recorded_count) = (
            files.get(file_key, {}),
            [*file_requests, (None, None)][0],
        )
        actual_count = None if file.get("rows") is None else len(file["rows"])
        conditions = [
            not file,
            file_key not in recorded_keys,
            not file_requests,
            actual_count is None,
            recorded_count not in (None, actual_count),
            True,
        ]
        status = ["lost", "unaccounted", "leftover", "broken", "rows", "ok"][
            conditions.index(True)
        ]
        expected.append(
            (
                *file_key,
                status,
                len(file_requests),
                request_id,
                file.get("file_id"),
                recorded_count,
                actual_count,
            )
        )
    assert len({row[2] for row in expected}) == 6
    assert_same_rows(queries.reconcile_folders(spark, tables.folder), expected)
