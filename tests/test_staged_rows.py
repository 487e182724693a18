"""Tests for transforming and profiling staged rows."""

import datetime
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.errors import PySparkException

from rowmint import SpecError, extended, inject_nulls, limit_cells, mask_columns
from rowmint.audits import sketches
from rowmint.queries import rows_sql
from rowmint.queries import staged as queries
from rowmint.sources.catalog import Entries
from rowmint.sources.tables import CELL_COLUMNS
from tests.helpers import (
    assert_uniform,
    assert_matches_sql,
    assert_count_near_expected,
    assert_same_rows,
    collect_rows,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.flatten_newlines, rows_sql.FLATTENED_ROWS),
        (queries.limit_cells, rows_sql.ROWS_WITHIN_BUDGET),
        (queries.audit_null_independence, rows_sql.NULL_CORRELATIONS),
    ],
    ids=["flatten", "limit", "null correlations"],
)
def test_query_matches_sql(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables.folder), tables, statement)


@pytest.mark.parametrize(
    "max_cells, kept",
    [(12, [None, 1, 2, 2, 2, 3]), (11, [None, 1, 2, 2]), (3, [None]), (1, [])],
)
def test_limit_cells_can_truncate_between_duplicate_rows(spark, max_cells, kept):
    df = spark.createDataFrame(
        [(key, "x") for key in (3, 2, None, 2, 1, 2)], "key INT, cell STRING"
    )
    assert_same_rows(limit_cells(df, "key", max_cells), [(key, "x") for key in kept])


def test_nulls_are_injected_independently(spark, tables):
    rows = queries.inject_nulls(spark, tables.folder).collect()
    assert sorted(row.row_id for row in rows) == sorted(tables.staged)
    null_rates = {
        name: float(percent or 0) / 100
        for name, percent in queries.NULL_PERCENTS.items()
    }
    for row in rows:
        original = tables.staged[row.row_id]
        assert all(row[name] in (None, original[name]) for name in CELL_COLUMNS)
        assert (row.customer_name, row.address, row.notes) == (
            original["customer_name"],
            original["address"],
            None,
        )
    for col_a, col_b in combinations(CELL_COLUMNS, 2):
        non_null_ids = {
            key
            for key, row in tables.staged.items()
            if None not in (row[col_a], row[col_b])
        }
        pairs = [(row[col_a], row[col_b]) for row in rows if row.row_id in non_null_ids]
        assert_count_near_expected(
            sum(cell is None for cell, _ in pairs), len(pairs), null_rates[col_a]
        )
        assert_count_near_expected(
            pairs.count((None, None)), len(pairs), null_rates[col_a] * null_rates[col_b]
        )


@pytest.mark.parametrize(
    "percent", ["101", "-1", "x", "10%", " 5", float("nan"), True, 100.1]
)
def test_inject_nulls_rejects_invalid_percentages(spark, percent):
    with pytest.raises(SpecError):
        inject_nulls(spark.range(1), {"id": percent}, "id")


def test_masking_is_consistent_and_replaces_all_non_empty_values(spark, tables):
    methods = {
        "customer_name": "name",
        "phone_number": "phone_number",
        "email_id": "email",
    }
    rows = queries.mask_staged_rows(spark, tables.folder).collect()
    assert sorted(row.row_id for row in rows) == sorted(tables.staged)
    replacements = {}
    for row in rows:
        original = tables.staged[row.row_id]
        assert (row.output_loc, row.masked_cells) == (
            original["output_loc"],
            sum(bool(original[name]) for name in methods),
        )
        for name, method in methods.items():
            assert (
                replacements.setdefault((name, original[name]), row[name]) == row[name]
            )
            assert (row[name] != original[name]) == bool(original[name])
            assert not original[name] or tables.chance("en_US", method, row[name])


def test_masking_retries_or_fails_when_replacement_equals_original(spark, catalog):
    df = spark.createDataFrame([("a",), ("b",)], "v STRING")
    small_catalog = extended(
        catalog, {("en_US", "two"): Entries.of("ab"), ("en_US", "one"): Entries.of("a")}
    )
    for seed in range(3):
        assert collect_rows(
            mask_columns(df, {"v": "two"}, small_catalog, seed, attempts=12)
        ) == [("b", 1), ("a", 1)]
    with pytest.raises(PySparkException, match="too few values"):
        mask_columns(df, {"v": "one"}, small_catalog, seed=1).collect()


def resolve_locale(tables, row):
    return row["locale"] if row["locale"] in tables.locales else "en_US"


def test_only_missing_cells_are_filled(spark, tables):
    methods = {"phone_number": "phone_number", "email_id": "email", "website": "url"}
    rows = queries.fill_missing_cells(spark, tables.folder).collect()
    assert sorted(row.row_id for row in rows) == sorted(tables.staged)
    for row in rows:
        original = tables.staged[row.row_id]
        assert (row.locale, row.filled_cells) == (
            resolve_locale(tables, original),
            sum(not original[name] for name in methods),
        )
        for name, method in methods.items():
            assert (
                row[name] == original[name]
                if original[name]
                else tables.chance(row.locale, method, row[name])
            )


def parse_birth_year(text):
    match = re.fullmatch("([0-9]{2})-([0-9]{2})-([0-9]{4})", text or "")
    try:
        return match and datetime.date(*map(int, reversed(match.groups()))).year
    except ValueError:
        return None


def group_by_folder(rows):
    rows_by_folder = defaultdict(list)
    for row in rows:
        rows_by_folder[row["output_loc"]].append(row)
    return rows_by_folder


def test_lookalike_rows_match_source_distributions_per_folder(spark, tables):
    generated = group_by_folder(
        queries.generate_lookalike_rows(spark, tables.folder).collect()
    )
    source = group_by_folder(tables.staged.values())
    assert set(generated) == set(source)
    for folder, rows in generated.items():
        assert sorted(row.row_no for row in rows) == list(
            range(1, len(source[folder]) + 1)
        )
        assert_uniform(
            (row.locale for row in rows),
            (resolve_locale(tables, row) for row in source[folder]),
        )
        for get_feature in (
            lambda row: parse_birth_year(row["date_of_birth"]),
            lambda row: row["email_id"] is None,
        ):
            assert_uniform(map(get_feature, rows), map(get_feature, source[folder]))
        for row in rows:
            assert tables.chance(row.locale, "name", row.customer_name)
            assert row.email_id is None or tables.chance(
                row.locale, "email", row.email_id
            )
            assert row.date_of_birth is None or parse_birth_year(row.date_of_birth)


def non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def test_distinct_estimates(spark, tables):
    groups = {
        (False, folder): rows
        for folder, rows in group_by_folder(tables.rows("staged_rows")).items()
    }
    groups[True, ""] = tables.rows("staged_rows")
    rows = collect_rows(queries.approx_distinct_values(spark, tables.folder))
    assert sorted(row[:3] for row in rows) == sorted(
        (*group, name) for group in groups for name in CELL_COLUMNS
    )
    for is_total, folder, name, cell_count, estimate in rows:
        values = non_null_values(groups[is_total, folder], name)
        assert cell_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_high_cardinality_estimates_ignore_duplicates_and_partitioning(spark):
    unique_df = spark.range(0, 400_000, 1, 2).selectExpr(
        "string(id % 2) AS folder", "string(id) AS v"
    )
    estimates_df = sketches.estimate_distinct_counts(unique_df, "folder", ["v"]).select(
        "folder", "distinct_estimate"
    )
    assert dict(collect_rows(estimates_df)) == pytest.approx(
        {"0": 200_000, "1": 200_000, "": 400_000}, rel=0.05
    )
    union_estimates_df = sketches.estimate_distinct_counts(
        unique_df.union(unique_df).repartition(7), "folder", ["v"]
    )
    assert_same_rows(
        union_estimates_df.select(estimates_df.columns), collect_rows(estimates_df)
    )


def test_length_quantiles(spark, tables):
    rows_by_folder = group_by_folder(tables.rows("staged_rows"))
    rows = collect_rows(queries.approx_length_quantiles(spark, tables.folder))
    assert len(rows) == sum(
        bool(non_null_values(rows, name))
        for rows in rows_by_folder.values()
        for name in CELL_COLUMNS
    )
    for folder, name, cell_count, *estimates, max_size in rows:
        sizes = sorted(
            len(value.encode())
            for value in non_null_values(rows_by_folder[folder], name)
        )
        assert (cell_count, max_size, estimates) == (
            len(sizes),
            sizes[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(sizes, estimate) + 1
            max_rank = bisect_right(sizes, estimate)
            tolerance = 0.005 * cell_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * cell_count
                <= max_rank + tolerance
            )


def assert_frequent_tokens(result_rows, tokens):
    counts = Counter(tokens)
    total = counts.total()
    assert {token for token, count in counts.items() if count >= 0.005 * total} <= {
        row[1] for row in result_rows
    }
    for _, token, estimate, total_tokens in result_rows:
        assert total_tokens == total and counts[token] >= 0.004 * total
        assert abs(estimate - counts[token]) <= 0.001 * total


def test_frequent_tokens(spark, tables):
    rows = collect_rows(queries.approx_frequent_values(spark, tables.folder))
    for name in ("customer_name", "address", "email_id", "notes"):
        tokens = re.findall(
            "[^ \n\r@]+", " ".join(non_null_values(tables.rows("staged_rows"), name))
        )
        assert_frequent_tokens([row for row in rows if row[0] == name], tokens)


def test_frequent_tokens_are_detected_in_long_tail_distribution(spark):
    token_expr = "CASE WHEN id % 200 = 0 THEN 'half' WHEN id % 260 = 1 THEN 'less' ELSE string(id) END AS v"
    df = spark.range(0, 600_000, 1, 5).selectExpr(token_expr)
    assert_frequent_tokens(
        collect_rows(sketches.find_frequent_tokens(df, ["v"])),
        (value for (value,) in collect_rows(df)),
    )
