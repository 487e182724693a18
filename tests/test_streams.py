"""Tests that streaming jobs match batch results across micro-batches, restarts and replays."""

import shutil
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rowmint import with_generated
from rowmint.cli import main
from rowmint.queries import requests_sql, rows_sql, specs_sql
from rowmint.queries import streams as queries
from rowmint.sinks import tables as table_sinks
from rowmint.sinks.stores import TransactionalTable
from rowmint.sources.tables import read_table
from rowmint.streaming import batches
from rowmint.streaming.replay import replay
from rowmint.streaming.tables import FolderTotals
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    latest_scratch_dir,
    collect_rows,
    list_visible_files,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.stream_job_requests, requests_sql.REQUEST_STATUSES),
        (queries.stream_spec_uploads, specs_sql.CURRENT_SPECS),
        (queries.stream_deliver_rows, rows_sql.TOTALS_PER_FOLDER_AND_DAY),
    ],
    ids=["requests", "uploads", "rows"],
)
def test_query_matches_sql(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables.folder), tables, statement)


def test_generated_events_match_batch_output(spark, tables, catalog):
    expected_df = read_table(spark, tables.folder, "events")
    for key, columns in queries.FEED_COLUMNS.items():
        expected_df = with_generated(expected_df, columns, catalog, key)
    actual_df = queries.stream_generated_events(spark, tables.folder)
    assert_same_rows(actual_df, collect_rows(expected_df))
    assert actual_df.filter(
        "(user_id IS NULL) != (name IS NULL) OR user_agent IS NULL"
    ).isEmpty()
    assert (
        len(
            list_visible_files(
                latest_scratch_dir(spark, "event-stream") / "checkpoint/commits"
            )
        )
        == 3
    )


def expected_folder_totals(tables):
    files_by_folder_and_day = defaultdict(list)
    for file in tables.files:
        files_by_folder_and_day[file["output_loc"], file["written_at"].date()].append(
            file
        )
    return [
        (
            *key,
            len(files),
            sum(file["rows"] is None for file in files),
            sum(len(file["rows"] or []) for file in files),
            max(file["written_at"] for file in files),
        )
        for key, files in files_by_folder_and_day.items()
    ]


def test_folder_totals(spark, tables):
    assert_same_rows(
        queries.stream_folder_totals(spark, tables.folder),
        expected_folder_totals(tables),
    )


@pytest.mark.parametrize(
    "table", ["job_requests", "staged_rows", "spec_uploads", "folder_files"]
)
def test_cli_follow_processes_input_files_once(spark, odd, tmp_path, table):
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    input_dir.mkdir()
    shutil.copy(f"{odd.folder}/{table}.parquet", input_dir)
    command = ["follow", table, str(input_dir), odd.folder, str(job_dir), "--once"]
    assert main(command) == 0
    first_run_files = list_visible_files(job_dir)
    assert main(command) == 0 and list_visible_files(job_dir) == first_run_files
    assert any(path.suffix == ".parquet" for path in first_run_files)
    if table == "folder_files":
        assert_same_rows(
            FolderTotals(spark, str(job_dir)).read(), expected_folder_totals(odd)
        )


@pytest.fixture
def crash(monkeypatch):
    """Inject a failure before or after the second call to a function, then restart the failed stream."""
    failures = []

    def replay_with_restart(df, job):
        def run_with_restart(stream_df):
            try:
                batches.start(
                    stream_df.sparkSession, job(stream_df).trigger(availableNow=True)
                ).awaitTermination()
            except StreamingQueryException as error:
                failures.append(error)
            return job(stream_df)

        replay(df, run_with_restart)

    def inject_failure(target, attr_name, when):
        original, calls = getattr(target, attr_name), []

        def fail_on_second_call(*args):
            calls.append(args)
            result = None if (len(calls), when) == (2, "before") else original(*args)
            if len(calls) == 2:
                raise OSError("made-up crash")
            return result

        monkeypatch.setattr(target, attr_name, fail_on_second_call)
        monkeypatch.setattr(queries, "replay", replay_with_restart)

    yield inject_failure
    assert len(failures) == 1


def test_delivered_but_uncommitted_requests_are_not_redelivered(spark, odd, crash):
    crash(TransactionalTable, "append", "before")
    statuses_df = queries.stream_job_requests(spark, odd.folder)
    assert_matches_sql(statuses_df, odd, requests_sql.REQUEST_STATUSES)
    files = list_visible_files(latest_scratch_dir(spark, "request-stream") / "files")
    assert len(files) == statuses_df.filter("status = 200").count()


@pytest.mark.parametrize("step, when", [("publish", "before"), ("deliver", "after")])
def test_replayed_batch_delivers_rows_exactly_once(spark, odd, crash, step, when):
    crash(table_sinks, step, when)
    assert_matches_sql(
        queries.stream_deliver_rows(spark, odd.folder),
        odd,
        rows_sql.TOTALS_PER_FOLDER_AND_DAY,
    )


def test_replayed_batch_counts_files_exactly_once(spark, odd, crash):
    crash(TransactionalTable, "append", "after")
    assert_same_rows(
        queries.stream_folder_totals(spark, odd.folder), expected_folder_totals(odd)
    )


def test_spec_table_compaction_preserves_tombstones(spark, odd, crash, monkeypatch):
    crash(TransactionalTable, "append", "after")
    monkeypatch.setattr(batches, "MAX_PENDING_CHANGES", 1)
    specs_df = queries.stream_spec_uploads(spark, odd.folder)
    assert_matches_sql(specs_df, odd, specs_sql.CURRENT_SPECS)
    assert len({Path(file).parent for file in specs_df.inputFiles()}) == 1
