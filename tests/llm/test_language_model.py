import math
import zlib
from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowmint.llm import queries
from rowmint.llm.language_model import (
    END_TOKEN,
    score_documents,
    compute_initial_probabilities,
)
from rowmint.llm.lattice import Lattice, PieceTrie
from rowmint.llm.vocabularies import (
    SUBWORD_MODEL,
    load_piece_scores,
    get_tokenizer_path,
)
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    generate_prose,
    with_edge_case_rows,
    split_words,
)

PIECE_SCORES = {
    " ": -2.5,
    " ka": -3.25,
    "ka": -3.5,
    "lo": -3.0,
    "kalo": -5.5,
    "é": -4.0,
    "a b": -1.0,
    " again": -6.0,
}


def enumerate_segmentations(text, pieces):
    if not text:
        return [[]]
    prefixes = filter(text.startswith, pieces)
    return [
        [piece, *tail]
        for piece in prefixes
        for tail in enumerate_segmentations(text[len(piece) :], pieces)
    ]


def test_lattice_matches_sum_over_all_segmentations():
    rng = Random(1)
    weights = {
        piece: rng.random()
        for piece in (b" ", b"a", b"b", b" a", b"ab", b"bab", b" bb", b"aa")
    }
    words = ["".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(40)]
    counts = np.arange(len(words))

    marginals, expected_counts = [], Counter()
    for word, count in zip(words, counts):
        paths = [
            (path, math.prod(map(weights.get, path)))
            for path in enumerate_segmentations(b" " + word.encode(), weights)
        ]
        marginals.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            for piece in path:
                expected_counts[piece] += count * weight / marginals[-1]

    lattice = Lattice(PieceTrie(list(weights)), pa.array(words))
    log_weights = np.log(list(weights.values()))
    assert np.exp(lattice.log_marginals(log_weights)) == pytest.approx(marginals)
    assert lattice.expected_uses(log_weights, counts) == pytest.approx(
        [expected_counts[piece] for piece in weights]
    )


@pytest.mark.parametrize("shipped_words", [0, 40])
def test_scores_match_brute_force(spark, shipped_words):
    rows = with_edge_case_rows(
        generate_prose(Random(seed), 80, 9) for seed in range(30)
    )
    probabilities = compute_initial_probabilities(PIECE_SCORES)

    @cache
    def log10_marginal(word):
        encoded, log_alpha = (" " + word).encode(), [0.0]
        for end in range(1, len(encoded) + 1):
            starts = [
                start
                for start in range(max(0, end - 6), end)
                if encoded[start:end] in probabilities
            ]
            log_alpha.append(
                np.logaddexp.reduce(
                    [
                        log_alpha[i] + math.log(probabilities[encoded[i:end]])
                        for i in starts
                    ]
                )
            )
        return log_alpha[-1] / math.log(10)

    tokens = {
        doc_id: [*split_words(ascii_lower(text)), END_TOKEN] for doc_id, text in rows
    }
    counts = Counter(
        token
        for doc_id, _ in rows
        if doc_id is None or doc_id % 3 != 1
        for token in tokens[doc_id]
    )
    actual = score_documents(
        create_documents_df(spark, rows),
        PIECE_SCORES,
        F.expr("doc_id % 3 = 1"),
        0,
        shipped_words,
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        doc_tokens = tokens[row.doc_id]
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(doc_tokens),
            n_known,
            counts.total(),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, sum(map(log10_marginal, doc_tokens)))
        )


def test_training_improves_held_out_scores_without_leakage(spark, tmp_path):
    rows = [(doc_id, generate_prose(Random(doc_id), 400)) for doc_id in range(70)]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    modified_rows = [
        (doc_id, "zzqx " * 5000 if doc_id == min(held_out_ids) else text)
        for doc_id, text in rows
    ]
    results = []
    for name, corpus in (("plain", rows), ("changed", modified_rows)):
        create_documents_df(spark, corpus).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        results.append(
            {
                row.doc_id: row
                for row in queries.lattice_scores(spark, f"{tmp_path}/{name}").collect()
            }
        )

    assert {
        doc_id for doc_id, row in results[0].items() if row.held_out
    } == held_out_ids
    assert results[1][max(held_out_ids)].score == pytest.approx(
        results[0][max(held_out_ids)].score
    )
    untrained_df = score_documents(
        create_documents_df(spark, rows),
        load_piece_scores(get_tokenizer_path(SUBWORD_MODEL)),
        F.lit(True),
    )
    assert all(
        row.base_score == 0 and row.score < results[0][row.doc_id].score < 0
        for row in untrained_df.collect()
    )
