"""Shared test assertions and helpers for reading results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.brute_force import parse_file


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def collect_columns(df):
    return df.toArrow().to_pydict()


def assert_same_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order. Floats are compared with a tolerance."""

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    def approx_row(row):
        return tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )

    actual = sort_rows(collect_rows(df))
    expected = sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == approx_row(expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(df, tables, statement):
    expected_columns, expected_rows = tables.sql(statement)
    assert df.columns == expected_columns
    assert_same_rows(df, expected_rows)


def assert_count_near_expected(count, trials, probability):
    assert (
        abs(count - trials * probability)
        <= 6 * math.sqrt(trials * probability * max(0, 1 - probability)) + 5
    )


def assert_distribution(values, probabilities):
    """Assert that only the listed outcomes occur, each near its expected count, and that a chi-square test passes."""
    counts = Counter(values)
    total = counts.total()
    assert set(counts) <= {outcome for outcome, prob in probabilities.items() if prob}
    for outcome, prob in probabilities.items():
        assert_count_near_expected(counts[outcome], total, prob)
    expected_counts = {
        outcome: total * prob
        for outcome, prob in probabilities.items()
        if total * prob >= 5
    }
    chi_square = sum(
        (counts[outcome] - expected) ** 2 / expected
        for outcome, expected in expected_counts.items()
    )
    assert (
        chi_square
        <= len(expected_counts) + 6 * math.sqrt(2 * len(expected_counts)) + 10
    )


def assert_uniform(values, outcomes):
    outcomes = Counter(outcomes)
    assert_distribution(
        values,
        {outcome: count / outcomes.total() for outcome, count in outcomes.items()},
    )


def list_visible_files(directory):
    directory = Path(directory)
    paths = (path for path in directory.rglob("*") if path.is_file())
    return sorted(
        path
        for path in paths
        if not any(part[0] in "._" for part in path.relative_to(directory).parts)
    )


def read_delivered_files(directory):
    """Return the column names and rows of each visible file under the directory, asserting all are well-formed."""
    files = {
        path: parse_file(path.name, path.read_bytes().decode())
        for path in list_visible_files(directory)
    }
    assert None not in files.values()
    return files


def count_delivered_rows(directory):
    return Counter(
        tuple(row)
        for _, rows in read_delivered_files(directory).values()
        for row in rows
    )


def snapshot_files(root):
    """Capture the inode, modification time and contents of each visible file, for detecting changes."""
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns, path.read_bytes())
        for path in list_visible_files(root)
    }


def latest_scratch_dir(spark, purpose):
    """Return the most recent scratch directory for `purpose` under the session's checkpoint directory."""
    scratch_dirs = Path(spark.conf.get("spark.checkpoint.dir")).glob(
        f"{purpose}-{'?' * 32}"
    )
    return max(scratch_dirs, key=lambda path: path.stat().st_mtime_ns)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changed):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
