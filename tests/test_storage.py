"""Tests for storage URIs, scratch directories, file I/O and transactional tables."""

import errno
import time
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from rowmint import RowmintError, storage
from rowmint.sinks import stores
from rowmint.sinks.documents import write_named_files
from rowmint.sinks.stores import TransactionalTable
from rowmint.sources.folders import fetch_files
from tests.helpers import assert_same_rows, snapshot_files, list_visible_files


@pytest.mark.parametrize(
    "location, uri",
    [
        ("s3://bucket/a b/", "s3a://bucket/a b"),
        ("S3://bucket", "s3a://bucket"),
        ("hdfs://name:8020/out", "hdfs://name:8020/out"),
        ("/data/50% é/", "file:/data/50% é"),
        (".", f"file:{Path.cwd()}"),
    ],
)
def test_qualify_uri_returns_fully_qualified_uri(spark, location, uri):
    assert storage.qualify_uri(spark, location) == uri


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert storage.new_scratch_dir(spark, "test").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/test-"
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RowmintError, match="spark.checkpoint.dir"):
        storage.new_scratch_dir(cluster_session, "test")


def test_transactional_table_ignores_duplicate_and_uncommitted_writes(spark, tmp_path):
    table = TransactionalTable(spark, str(tmp_path), "id BIGINT")
    assert table.read().isEmpty()
    table.append("first", spark.range(2))
    table.append("first", spark.range(9))
    with pytest.raises((PySparkException, Py4JError)):
        table.replace(
            "second", spark.range(9).filter("id < 8 OR raise_error('lost') IS NULL")
        )
    table.append("second", spark.range(5, 6))
    assert_same_rows(table.read(), [[0], [1], [5]])

    table.replace("third", table.read().filter("id > 0"))
    assert_same_rows(
        TransactionalTable(spark, str(tmp_path), "id BIGINT").read(), [[1], [5]]
    )


def test_write_named_files_is_idempotent(spark, tmp_path):
    chunks_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "IF(id % 15000 = 0, concat('folder/', id), NULL) AS path",
        "string(id % 10) AS text",
        "1 AS rows",
    )
    manifest_df = write_named_files(chunks_df, f"file:{tmp_path}")
    assert_same_rows(manifest_df, [("folder/0", 15_000), ("folder/15000", 15_000)])
    initial_snapshot = snapshot_files(tmp_path)
    assert manifest_df.count() == 2 and snapshot_files(tmp_path) == initial_snapshot
    assert [path.read_text() for path in (tmp_path / "folder").iterdir()] == [
        "0123456789" * 1500
    ] * 2


def test_task_failure_between_batches_does_not_publish_partial_file(spark, tmp_path):
    text_expr = "IF(id < 295000, sha2(repeat(string(id), 300), 512), raise_error('lost')) AS text"
    chunks_df = spark.range(0, 300_000, 1, 1).selectExpr(
        "'file' AS path", text_expr, "1 AS rows"
    )
    with pytest.raises((PySparkException, Py4JError)):
        write_named_files(chunks_df, f"file:{tmp_path}").collect()
    # Wait for the Python worker, which keeps running briefly after its task fails.
    time.sleep(1)
    assert list_visible_files(tmp_path) == []


@pytest.fixture
def task_functions(spark, monkeypatch):
    """Capture the functions passed to `mapInArrow` so tests can inspect their batches."""
    dataframe_cls = type(spark.range(0))
    functions = []
    map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, function, schema):
        functions.append(function)
        return map_in_arrow(df, function, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return functions


def test_fetch_files_batches_up_to_one_megabyte_and_isolates_larger_files(
    spark, tmp_path, task_functions
):
    sizes = [3_000_000, 0, 10, 400_000, 400_000, 400_000, 2_000_000, 2_000_000, 5]
    contents = {
        letter: letter.encode() * size for letter, size in zip("abcdefghi", sizes)
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    requested_paths = pa.table({"path": ["missing", *contents]})
    files_df = fetch_files(spark.createDataFrame(requested_paths), str(tmp_path))
    assert_same_rows(
        files_df, [(name, name, content.decode()) for name, content in contents.items()]
    )

    (fetch,) = task_functions
    names_per_batch = [
        "".join(batch["file_name"].to_pylist())
        for batch in fetch(requested_paths.to_batches())
    ]
    assert names_per_batch == ["a", "bcde", "f", "g", "h", "i"]


def test_write_task_yields_manifest_batches_incrementally(
    spark, tmp_path, task_functions
):
    chunks_df = spark.range(0, 2500, 1, 1).selectExpr(
        "string(id) AS path", "string(id) AS text", "1 AS rows"
    )
    assert_same_rows(
        write_named_files(chunks_df, f"file:{tmp_path}"),
        [(str(number), 1) for number in range(2500)],
    )
    assert [path.read_text() for path in list_visible_files(tmp_path)] == sorted(
        map(str, range(2500))
    )

    write, _ = task_functions
    first_batch = next(write(chunks_df.toArrow().to_batches()))
    assert len(first_batch) == len(list(tmp_path.glob(".*.tmp"))) == 1000


def test_transactional_table_compacts_parts_without_listing_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "PARTS_PER_MERGE", 3)
    monkeypatch.setattr(stores, "REMEMBERED_LABELS", 2)
    monkeypatch.delattr(storage, "file_names")
    for batch_id in range(11):
        table = TransactionalTable(spark, str(tmp_path), "id BIGINT")
        table.append(f"batch-{batch_id}", spark.range(batch_id, batch_id + 1, 1, 1))
        table.compact()
    assert table.count_parts() == 3
    assert [table.has(f"batch-{batch_id}") for batch_id in (0, 5, 9, 10)] == [
        True,
        False,
        True,
        True,
    ]
    assert_same_rows(table.read(), [[batch_id] for batch_id in range(11)])


def test_local_checkpoint_dir_warns_on_cluster():
    cluster_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "file:/mnt"},
        sparkContext=SimpleNamespace(master="yarn"),
    )
    with pytest.warns(UserWarning, match="one mount"):
        storage.new_scratch_dir(cluster_session, "test")


def test_only_path_access_errors_are_permanent():
    assert storage.is_permanent_error(PermissionError(errno.EACCES, "denied"))
    assert storage.is_permanent_error(
        OSError("AWS Error ACCESS_DENIED during PutObject operation")
    )
    assert not storage.is_permanent_error(
        OSError(errno.ENOSPC, "full")
    ) and not storage.is_permanent_error(TimeoutError())
