"""All addresses and numbers in this module are synthetic test data."""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from rowmint.llm import queries
from rowmint.llm.bilstm import (
    BiLstmWeights,
    compute_gradients,
    init_weights,
    compute_tag_scores,
)
from rowmint.llm.crf import (
    viterbi_decode,
    compute_nll_gradient,
    find_certain_outside_tags,
)
from rowmint.llm.personal_data import detect_pii, find_regex_spans
from rowmint.llm.personal_examples import (
    inject_synthetic_pii,
    generate_labelled_passages,
)
from rowmint.llm.span_tagger import CORE, train_tagger
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    generate_prose,
    with_edge_case_rows,
)

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def plain_pattern_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def path_score(scores, transitions, path):
    return sum(scores[pos, tag] for pos, tag in enumerate(path)) + sum(
        transitions[pair] for pair in pairwise(path)
    )


@pytest.fixture(scope="module")
def tagger(spark):
    corpus = create_documents_df(
        spark, [(seed, generate_prose(Random(seed), 300, 40)) for seed in range(200)]
    )
    return train_tagger(generate_labelled_passages(corpus))


def test_linear_time_regexes_match_naive_reference():
    rng = Random(1)
    fragments = [
        "1",
        "25",
        "256",
        "007",
        "4111",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "@",
        "a",
        "_",
        "b.c",
        "1.2.",
        "é",
        "٣",
    ]
    texts = ["".join(rng.choices(rng.sample(fragments, 7), k=40)) for _ in range(8000)]
    assert [find_regex_spans(text) for text in texts] == [
        plain_pattern_spans(text) for text in texts
    ]
    assert {span.kind for text in texts for span in find_regex_spans(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert find_regex_spans("a" * 10**6 + " @ " + "9" * 10**6 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    weights = BiLstmWeights(
        *(
            param.astype(float)
            for param in init_weights(rng.normal(size=(2, 5)), 3, 3, rng)
        )
    )
    transitions, symbols, tags = rng.normal(size=(3, 3)), *rng.integers(
        3, size=(2, 4, 2)
    )

    def compute_loss():
        scores = compute_tag_scores(weights, symbols)
        return sum(
            np.logaddexp.reduce(
                [
                    path_score(scores[..., i], transitions, path)
                    for path in product(range(3), repeat=4)
                ]
            )
            - path_score(scores[..., i], transitions, tags[:, i])
            for i in range(2)
        )

    tape = []
    score_grad, transition_grad = compute_nll_gradient(
        compute_tag_scores(weights, symbols, tape), transitions, tags
    )
    for param, grad in zip(
        [*weights, transitions],
        [*compute_gradients(weights, symbols, tape, score_grad), transition_grad],
    ):
        delta = rng.normal(size=param.shape) * 1e-7
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )
        param -= delta


def test_viterbi_between_certain_outside_tags_matches_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(60):
        scores, transitions = rng.normal(size=(6, 3)) * 3 + [3, 0, 0], rng.normal(
            size=(3, 3)
        )
        padded_scores = np.vstack([np.zeros(3), scores, np.zeros(3)])
        best_path = max(
            product(range(3), repeat=6),
            key=lambda path: path_score(padded_scores, transitions, (0, *path, 0)),
        )
        needs_decoding = ~find_certain_outside_tags(scores[..., None], transitions)[
            :, 0
        ]
        segment_lengths = [
            len(run)
            for run in "".join(" x"[int(flag)] for flag in needs_decoding).split()
        ]
        tags = np.zeros(6, int)
        tags[needs_decoding] = viterbi_decode(
            scores[needs_decoding], np.array(segment_lengths, int), transitions
        )
        assert tuple(tags) == best_path


def test_exact_match_precision_and_recall_on_held_out_spans(tagger):
    rng = Random(4)
    texts, labels = zip(
        *(inject_synthetic_pii(generate_prose(rng, 30), rng) for _ in range(800))
    )
    predictions = tagger.find(texts)
    true_positives = sum(
        len(set(spans) & set(expected)) for spans, expected in zip(predictions, labels)
    )
    assert true_positives > 0.9 * sum(map(len, labels)) and true_positives > 0.9 * sum(
        map(len, predictions)
    )


def test_span_crossing_window_boundary_is_not_split(tagger):
    filler = generate_prose(Random(5), 400)
    phone = "(415) 555-0134"
    starts = range(CORE - len(phone) - 1, CORE + 2)
    predictions = tagger.find(
        [f"{filler[: start - 1]} {phone} {filler}" for start in starts]
    )
    assert predictions == [[("phone", start, start + len(phone))] for start in starts]


def test_detect_pii_combines_tagger_and_regex_spans(spark, tagger):
    pii_text = "😀 kalo mi pat@mail.example.org rentu pat [at] example [dot] org shabe 415-555-0134 dor"
    rows = with_edge_case_rows([pii_text, generate_prose(Random(6), 40_000, 50)])
    results = detect_pii(create_documents_df(spark, rows), tagger).collect()
    assert len(results) == len(rows)
    assert {row.doc_id for row in results if row.spans} == {0}
    spans = next(row.spans for row in results if row.spans)
    assert [
        (span.kind, pii_text[span.start : span.end], span.learned) for span in spans
    ] == [
        ("email", "pat@mail.example.org", False),
        ("email", "pat [at] example [dot] org", True),
        ("phone", "415-555-0134", True),
    ]


def test_detect_pii_returns_only_regex_spans_without_training_labels(spark):
    untrained_tagger = train_tagger(
        spark.createDataFrame([(None, None), ("no spans", [])], LABELLED_SCHEMA)
    )
    result = detect_pii(
        create_documents_df(spark, [(1, "at 10.0.0.1 or 415-555-0134")]),
        untrained_tagger,
    ).first()
    assert [tuple(span) for span in result.spans] == [("ip", 3, 11, False)]


def test_query_counts_and_hashes_regex_spans(spark, tmp_path):
    text = "call +1 (415) 555-0134 or pay 4111 1111 1111 1111 from 10.0.0.1 as pat@example.org"
    rows = [(1, text, None, None, None), (2, None, None, None, None)]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    first, second = (
        queries.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    serialized_spans = "email:67:82,ip:55:63,card:30:49,phone:5:22"
    assert tuple(first)[:7] == (
        1,
        1,
        1,
        1,
        1,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )
    assert tuple(second)[:7] == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
