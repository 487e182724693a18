from random import Random

import pytest

from rowmint.llm.line_dedup import remove_repeated_runs
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
    split_words,
)


def remove_duplicate_line_runs(rows, min_lines, min_words):
    """Deduplicate runs of lines by brute force, comparing every run of every length with all earlier runs."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        removed = set()
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(lines[i] for i in nonblank_indices[start:end])
                if run in seen and (
                    len(run) >= min_lines
                    or len(split_words(" ".join(run))) >= min_words
                ):
                    removed.update(nonblank_indices[start:end])
                seen.add(run)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id] = (
            doc_id,
            deduplicated_text if removed else text,
            len(removed),
            sorted(removed),
        )
    return [results[doc_id] for doc_id, _ in rows]


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 9), (1, 50)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_words):
    rng = Random(min_lines)
    lines = [
        "",
        " ",
        *(generate_prose(rng, size) for size in (1, 1, 1, 2, 2, 3, 8, 25, 25, 49, 50)),
    ]
    rows = with_edge_case_rows(
        "\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(150)
    )
    actual = remove_repeated_runs(
        create_documents_df(spark, rows), min_lines, min_words
    )
    actual = actual.select(
        "doc_id", "text", "n_removed_lines", "removed_lines"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        remove_duplicate_line_runs(rows, min_lines, min_words)
    )


def test_removes_duplicate_run_whose_lines_first_appeared_separately(spark):
    rows = [
        (1, "a\nx\nb\ny\nc"),
        (2, "a\nb\nc"),
        (3, "new\na\n\nb\nc\nend"),
        (4, "a\nb"),
    ]
    actual = (
        remove_repeated_runs(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        "a\nx\nb\ny\nc",
        "a\nb\nc",
        "new\n\nend",
        "a\nb",
    ]
    assert all(row[name] == "extra" for row in actual for name in CONFLICTING_COLUMNS)


def test_keeps_first_occurrence_of_each_line_in_large_document(spark):
    text = "\n".join(f"line {i % 30_000}" for i in range(90_000))
    actual = remove_repeated_runs(create_documents_df(spark, [(1, text)])).first()
    assert actual.text.split("\n") == text.split("\n")[:30_000]


def test_accepts_own_output_as_input(spark):
    deduplicated_df = remove_repeated_runs(create_documents_df(spark, []))
    assert remove_repeated_runs(deduplicated_df).columns == deduplicated_df.columns
    assert deduplicated_df.count() == 0
