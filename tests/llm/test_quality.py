import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from rowmint.llm import queries
from rowmint.llm.quality import score_quality
from rowmint.llm.robust_covariance import chi_square_quantile, fit_mcd
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_brute_force(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "é# ", "<|>\n", "\n", "\t"], k=size))
        for size in range(90)
    ]
    rows = with_edge_case_rows(texts + ["a b c"] * 6)
    results = score_quality(create_documents_df(spark, rows, partitions=1)).collect()
    expected = sort_rows((doc_id, *base_statistics(text)) for doc_id, text in rows)
    assert (
        sort_rows([row[name] for name in BASE_COLUMNS] for row in results) == expected
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_mcd_is_robust_to_high_outlier_fraction(spark):
    rng = np.random.default_rng(2)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 4]])
    contaminated = np.vstack(
        [
            rng.multivariate_normal([1, 2, 3], covariance, 6000),
            rng.normal(12, 1, (4000, 3)),
        ]
    )
    clean = rng.multivariate_normal([0, 0, 0], covariance, 10_000)
    rows = [
        (scope, vector)
        for scope, sample in (("dirty", contaminated), ("clean", clean))
        for vector in sample.tolist()
    ]
    points = spark.createDataFrame(rows, "scope string, vector array<double>")
    estimates = {
        row.scope: row for row in fit_mcd(points, [1e-3] * 3, tolerance=0.005).collect()
    }

    assert estimates["dirty"].centre == pytest.approx([1, 2, 3], abs=0.15)
    whitener = np.reshape(estimates["clean"].whitener, (3, 3))
    assert whitener @ covariance @ whitener.T == pytest.approx(np.eye(3), abs=0.2)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_outliers_are_detected_per_group(spark):
    rng = Random(3)
    groups = (
        [("en", "web", str)] * 90
        + [("en", "telex", str.upper)] * 40
        + [(None, None, str)] * 3
    )
    rows = [
        (i, transform(generate_prose(rng, 200)), lang, source)
        for i, (lang, source, transform) in enumerate(groups)
    ]
    uppercase_text = generate_prose(rng, 200).upper()
    outliers = [
        (200, generate_prose(rng, 200), "en", "telex"),
        (201, uppercase_text, None, None),
        (202, uppercase_text, "en", "rare"),
    ]
    # A heavily duplicated document must not skew the baseline for its source.
    outliers += [(300 + i, uppercase_text, "en", "web") for i in range(150)]
    results = score_quality(
        create_documents_df(
            spark, [*rows, *outliers, (999, generate_prose(rng, 20_000), "en", "web")]
        )
    ).collect()
    assert {row.doc_id for row in results if not row.kept} == {
        row[0] for row in outliers
    }


def test_only_base_rules_apply_when_corpus_is_too_small_to_fit(spark):
    results = (
        score_quality(
            create_documents_df(spark, [(1, generate_prose(Random(4), 50)), (2, None)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept, row.distance) for row in results] == [
        (True, None),
        (False, None),
    ]
    assert score_quality(create_documents_df(spark, [])).count() == 0


def test_quality_filter_agrees_with_held_out_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_docs = (
        queries.quality_outliers(spark, data_dir)
        .join(labels, "doc_id")
        .filter("NOT base_failed")
    )
    retention_by_label = dict(
        scored_docs.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_by_label[1] > 0.98 and retention_by_label[0] < 0.05
