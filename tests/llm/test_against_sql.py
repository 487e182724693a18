"""Compare query results on the stored tables against DuckDB."""

import zlib

import pytest

from rowmint.llm import queries, queries_sql
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.quality_outliers, queries_sql.TEXT_STATISTICS),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_TEXTS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAYLOADS),
        (queries.lattice_scores, queries_sql.WORD_UNIGRAM_SCORES),
        (queries.near_duplicate_groups, queries_sql.SIMILARITY_COMPONENTS),
    ],
    ids=["quality", "lines", "archives", "scores", "similarity"],
)
def test_query_matches_sql(spark, stored, query, statement):
    held_out_ids = [
        row["doc_id"]
        for row in stored.rows("documents")
        if zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2
    ]
    expected_columns, expected_rows = stored.sql(
        f"SET VARIABLE held_out_ids = {held_out_ids}; {statement}"
    )
    result_df = query(spark, stored.folder)
    assert result_df.columns[: len(expected_columns)] == expected_columns
    assert_same_rows(result_df.select(*expected_columns), expected_rows)
