"""Quality filtering: reject documents whose statistics are outliers for their language and source."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.llm.frames import broadcast_if_small, select_id_and_text, materialize
from rowmint.llm.robust_covariance import (
    MAX_BROADCAST_ESTIMATES,
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from rowmint.llm.words import (
    slice_batches,
    mix_hash64,
    sum_runs,
    split_words,
    hash_windows,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
    "n_stutters",
)

# Maps each feature expression to its minimum standard deviation. The arcsine square root transform stabilizes the
# variance of a proportion, and the smoothing constants in the denominators reduce noise for short texts.
_FEATURE_STDDEV_FLOORS = {
    "ln((word_chars + 250) / (n_words + 50))": 0.03,
    "asin(sqrt(n_symbols / (word_chars + 100)))": 0.03,
    "asin(sqrt((n_capitals + 3) / (word_chars + 200)))": 0.03,
    "asin(sqrt((n_marks + 6) / (word_chars + 200)))": 0.03,
    "asin(sqrt((n_stutters + 0.3D) / (n_words + 20)))": 0.05,
    "asin(sqrt(n_dup_lines / (n_lines + 10)))": 0.14,
    "asin(sqrt(n_repeat_words / (n_words + 50)))": 0.14,
}

# A document's grouping keys, from most to least specific: language and source, language, whole corpus.
_SCOPE_HIERARCHY_EXPR = (
    "array(to_json(array(lang, source)), to_json(array(lang)), '[]')"
)


def score_quality(
    docs: DataFrame, false_positive_rate: float = 1e-4, min_group_size: int = 30
) -> DataFrame:
    """Return `doc_id`, the `STATISTIC_COLUMNS`, `base_failed`, `kept` and `distance` for each row of `docs`.

    `base_failed` flags documents with fewer than 10 words or over 20% of their words in repeated 5-grams. The rest
    are converted to feature vectors, and a minimum covariance determinant (MCD) estimate is fitted on all distinct
    vectors of each (`lang`, `source`) group. A document is kept if its Mahalanobis `distance` has a tail probability
    above `false_positive_rate` under a multivariate normal distribution. Up to half of a group may be outliers.

    A group with fewer than `min_group_size` distinct vectors falls back to its language, then to the corpus. If that
    is also too small, `distance` is null and only the base rules apply. A null text has no words, and a null
    language or source forms its own group. Duplicate rows and texts are all scored, but count once when fitting.
    Length alone is never penalized. Empty input returns no rows, and other columns are ignored.
    """
    vector = F.expr(
        f"IF(base_failed, NULL, array({', '.join(_FEATURE_STDDEV_FLOORS)}))"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    stats = materialize(compute_text_statistics(docs), "statistics").withColumn(
        "base_failed", base_failed
    )
    stats = stats.withColumns(
        {"vector": vector, "scopes": F.expr(_SCOPE_HIERARCHY_EXPR)}
    )

    vectors = materialize(
        stats.where(~F.col("base_failed")).select("scopes", "vector").distinct(),
        "vectors",
    )
    group_scopes = materialize(_resolve_group_scopes(vectors, min_group_size), "scopes")
    active_scopes = broadcast_if_small(
        group_scopes.select("scope"), MAX_BROADCAST_ESTIMATES
    )
    points = vectors.select(F.explode("scopes").alias("scope"), "vector").join(
        active_scopes, "scope", "left_semi"
    )
    estimates = group_scopes.join(
        fit_mcd(points, list(_FEATURE_STDDEV_FLOORS.values())), "scope"
    )

    distance_sq = squared_mahalanobis_distance(len(_FEATURE_STDDEV_FLOORS))
    is_inlier = F.coalesce(
        distance_sq
        <= chi_square_quantile(1 - false_positive_rate, len(_FEATURE_STDDEV_FLOORS)),
        F.lit(True),
    )
    return (
        stats.withColumn("own_scope", F.col("scopes")[0])
        .join(
            broadcast_if_small(estimates, MAX_BROADCAST_ESTIMATES), "own_scope", "left"
        )
        .withColumns(
            {"kept": ~F.col("base_failed") & is_inlier, "distance": F.sqrt(distance_sq)}
        )
        .select(
            "doc_id",
            *STATISTIC_COLUMNS[:5],
            "base_failed",
            "kept",
            "distance",
            *STATISTIC_COLUMNS[5:],
        )
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and these counts over each full text, splitting words on ASCII whitespace.

    `word_chars`: code points in words. `n_symbols`: characters in `#*$%&|<>`. `n_capitals`: uppercase letters.
    `n_marks`: all punctuation and symbols. `n_lines`: non-blank lines. `n_dup_lines`: non-blank lines that duplicate
    an earlier one. `n_repeat_words`: words in a 5-gram that occurs more than once in the text. `n_stutters`:
    words identical to the previous word.
    """
    schema = ", ".join(
        [
            "doc_id long, lang string, source string",
            *(f"{name} long" for name in STATISTIC_COLUMNS),
        ]
    )
    projected = select_id_and_text(
        docs, F.col("lang").cast("string"), F.col("source").cast("string")
    )
    return projected.mapInArrow(_compute_batch_statistics, schema)


def _resolve_group_scopes(vectors: DataFrame, min_group_size: int) -> DataFrame:
    """Map each group (`own_scope`) to its most specific enclosing `scope` with at least `min_group_size` vectors."""
    group_counts = vectors.groupBy("scopes").count()
    candidates = group_counts.select(
        F.col("scopes")[0].alias("own_scope"),
        "count",
        F.posexplode("scopes").alias("at", "scope"),
    )
    eligible = (
        candidates.groupBy("scope")
        .agg(F.sum("count").alias("vectors"))
        .where(F.col("vectors") >= min_group_size)
    )
    return (
        candidates.join(eligible, "scope")
        .groupBy("own_scope")
        .agg(F.min_by("scope", "at").alias("scope"))
    )


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = split_words(batch["text"])
        # Include the document index in each word's key so words and n-grams never match across documents.
        word_keys = words.owners() << 32 | words.ids
        n_lines, n_distinct_lines = np.array(
            [_count_lines(text.as_buffer().to_pybytes()) for text in batch["text"]]
        ).T
        counts = {
            "n_words": words.counts(),
            "word_chars": words.totals(pc.utf8_length(words.vocabulary)),
            "n_symbols": words.totals(
                pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
            ),
            "n_dup_lines": n_lines - n_distinct_lines,
            "n_repeat_words": sum_runs(_flag_repeated_ngrams(word_keys), words.bounds),
            "n_lines": n_lines,
            "n_capitals": words.totals(
                pc.count_substring_regex(words.vocabulary, r"\p{Lu}")
            ),
            "n_marks": words.totals(
                pc.count_substring_regex(words.vocabulary, r"[\p{P}\p{S}]")
            ),
            "n_stutters": sum_runs(
                (np.diff(word_keys, prepend=-1) == 0).astype(np.int64), words.bounds
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "lang", "source")} | counts
        )


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _flag_repeated_ngrams(word_keys: np.ndarray) -> np.ndarray:
    ngram_hashes = hash_windows(mix_hash64(word_keys), range(REPEAT_WINDOW))
    is_repeated = pd.Series(ngram_hashes).duplicated(keep=False).to_numpy()
    word_mask = np.zeros(len(word_keys), bool)
    for offset in range(REPEAT_WINDOW):
        word_mask[offset : offset + len(is_repeated)] |= is_repeated
    return word_mask.astype(np.int64)
