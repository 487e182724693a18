import unicodedata
from random import Random

import pytest

from rowmint import RowmintError
from rowmint.llm.contamination import (
    SPACED_SEED_MASKS,
    find_contamination,
    is_lossless_mask_set,
)
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
    split_words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    words = (
        "".join(char for char in word if unicodedata.category(char)[0] not in "PS")
        for word in split_words(text)
    )
    return [word.lower() for word in words if word]


def find_matching_positions(doc_tokens, item_tokens):
    """Return the token positions that match a benchmark item, checking every window at every alignment."""
    positions = set()
    token_by_pos = dict(enumerate(doc_tokens))
    for shift in (
        range(-len(item_tokens), len(doc_tokens))
        if set(doc_tokens) & set(item_tokens)
        else ()
    ):
        matches = [
            shift + i
            for i, token in enumerate(item_tokens)
            if token_by_pos.get(shift + i) == token
        ]
        for start in matches:
            window_matches = [pos for pos in matches if start <= pos < start + 13]
            positions.update(window_matches if len(window_matches) >= 11 else ())
    return positions


def test_contamination_matches_brute_force(spark):
    rng = Random(1)
    items = [
        *enumerate(
            generate_prose(rng, size) for size in (5, 10, 11, 12, 13, 20, 30, 40)
        ),
        (8, None),
        (9, ""),
    ]
    items += [(10, items[6][1]), items[7]]
    texts = []
    for _ in range(250):
        passage = split_words(rng.choice(items[:8])[1])[rng.choice([0, 0, 4]) :]
        substitution_rate = rng.choice([0, 0.1, 0.2, 0.3])
        edited = " ".join(
            "other" if rng.random() < substitution_rate else word for word in passage
        )
        edited = rng.choice([edited, edited.upper(), edited.replace(" ", " -\n")])
        texts.append(
            f"{generate_prose(rng, rng.randrange(3) * 9)} {edited} {generate_prose(rng, rng.randrange(3) * 9)}"
        )
    rows = with_edge_case_rows(texts)

    expected = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        matches = {
            item_id: positions
            for item_id, item_text in items
            if (positions := find_matching_positions(tokens, tokenize(item_text)))
        }
        expected.append(
            (
                doc_id,
                bool(matches),
                len(set().union(*matches.values())),
                min(matches, default=None),
            )
        )
    actual = find_contamination(
        create_documents_df(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    ).collect()
    assert sort_rows(actual) == sort_rows(expected)
    assert 50 < sum(row.contaminated for row in actual) < 200


def test_detects_contamination_without_exact_8gram_match(spark):
    words = [f"w{i}" for i in range(40)]
    edited = " ".join("other" if i % 5 == 4 else word for i, word in enumerate(words))
    benchmark_df = spark.createDataFrame([(None, " ".join(words))], BENCHMARK_SCHEMA)
    assert tuple(
        find_contamination(
            create_documents_df(spark, [(None, edited)]), benchmark_df
        ).first()
    ) == (None, True, 32, None)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a " * 40), (2, None)]),
        spark.createDataFrame([], BENCHMARK_SCHEMA),
    )
    assert sort_rows(result_df.collect()) == [(1, False, 0, None), (2, False, 0, None)]


def test_rejects_lossy_seed_masks(spark):
    assert is_lossless_mask_set(SPACED_SEED_MASKS, 13, 2) and not is_lossless_mask_set(
        SPACED_SEED_MASKS[:2], 13, 2
    )
    with pytest.raises(RowmintError):
        find_contamination(
            create_documents_df(spark, []),
            spark.createDataFrame([], BENCHMARK_SCHEMA),
            substitutions=3,
        )
