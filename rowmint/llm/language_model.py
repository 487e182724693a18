"""Language-model scoring: the marginal probability of a text under a unigram model of subword pieces (Kudo, 2018).

The probability of a text is summed over all of its segmentations. Pieces never cross word boundaries, so the sum
factorizes by word, and the lattice is evaluated once per distinct word in the corpus.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmint.llm.frames import select_id_and_text, materialize
from rowmint.llm.lattice import Lattice, PieceTrie
from rowmint.llm.vocabularies import WORD_START
from rowmint.llm.words import Words, slice_batches, split_words

# Appended to every text. It is whitespace, so it cannot collide with a word.
END_TOKEN = "\n"

_COUNT_BLOCK_BYTES = 8 << 20
_LATTICE_BLOCK_BYTES = 1 << 17
_MAX_BROADCAST_WORD_BYTES = 100


class UnigramModel(NamedTuple):
    """A trie of subword pieces and their natural-log probabilities."""

    trie: PieceTrie
    log_weights: np.ndarray


def score_documents(
    docs: DataFrame,
    piece_scores: Mapping[str, float],
    held_out: Column,
    em_steps: int = 2,
    max_broadcast_words: int = 200_000,
) -> DataFrame:
    """Return `doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` per input row.

    A text's tokens are its words, with A-Z lowercased, plus an end token. `score` is their log10 probability under
    the lattice model. The model is initialized from `piece_scores` (see `build_initial_model`), and its weights are
    adapted with `em_steps` iterations of expectation-maximisation on all documents that are not `held_out`. The
    vocabulary is fixed. `base_score` is a baseline from whole-token counts in the same documents with add-one
    smoothing. `n_known` is the number of the text's tokens seen in training, and `train_tokens` is the total number
    of training tokens.

    Up to `max_broadcast_words` of the most frequent words are sent to every task to keep hot keys out of the shuffle.
    All other words are looked up with a join, so this limit does not affect the result.

    A null or empty text has only the end token. A null `held_out` is treated as false. Duplicate rows are each
    counted and scored. Without training documents, the initial weights are kept and every `base_score` is 0.
    Empty input returns no rows, and other columns are ignored.
    """
    texts = select_id_and_text(
        docs, F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    partial_counts = texts.mapInArrow(
        _count_tokens, "word string, seen long, trained long"
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )
    counts = materialize(counts, "word-counts")
    train_tokens, vocab_size = counts.selectExpr(
        "nvl(sum(trained), 0)", "count_if(trained > 0)"
    ).first()

    model = adapt_model(build_initial_model(piece_scores), counts, em_steps)
    lexicon = counts.mapInArrow(
        partial(_score_words, model),
        "word string, seen long, trained long, score double",
    )
    lexicon = materialize(lexicon, "word-scores")

    partial_scores = texts.mapInArrow(
        partial(
            _sum_frequent_token_scores,
            _select_frequent_words(lexicon, max_broadcast_words),
        ),
        "doc_id long, held_out boolean, n_tokens long, known long, counted double, score double, rare array<string>",
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )
    rare_scores = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(lexicon, "word")
        .groupBy("row")
        .agg(
            F.expr("count_if(trained > 0) AS rare_known"),
            F.expr("sum(log10(trained + 1)) AS rare_counted"),
            F.expr("sum(score) AS rare_score"),
        )
    )
    return partial_scores.join(rare_scores, "row", "left").selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "known + nvl(rare_known, 0) AS n_known",
        f"{train_tokens}L AS train_tokens",
        f"counted + nvl(rare_counted, 0) - n_tokens * log10({train_tokens + vocab_size + 1}L) AS base_score",
        "score + nvl(rare_score, 0) AS score",
    )


def compute_initial_probabilities(
    piece_scores: Mapping[str, float],
) -> dict[bytes, float]:
    """Convert a vocabulary's scores to a probability distribution over its pieces, single bytes and the end token.

    A unigram vocabulary's scores are log probabilities and are used directly. A merge-based (BPE) vocabulary's scores
    are negative ranks, which would give all but a few pieces near-zero probability, so they are converted with Zipf's
    law instead. The end token and the fallback bytes, which ensure every word can be segmented, get the probability
    of the least likely piece.
    """
    valid_scores = {
        piece.encode(): score
        for piece, score in piece_scores.items()
        if not any(
            bytes([byte]).isspace() for byte in piece.removeprefix(WORD_START).encode()
        )
    }
    if all(score == int(score) for score in valid_scores.values()):
        weights = {
            piece: 1 / (1 + min(abs(score), len(valid_scores)))
            for piece, score in valid_scores.items()
        }
    else:
        weights = {piece: math.exp(score) for piece, score in valid_scores.items()}
    single_bytes = (bytes([byte]) for byte in range(256) if not bytes([byte]).isspace())
    fallbacks = [*single_bytes, WORD_START.encode(), (WORD_START + END_TOKEN).encode()]
    weights = dict.fromkeys(fallbacks, min(weights.values(), default=1)) | weights
    total = sum(weights.values())
    return {piece: weight / total for piece, weight in weights.items()}


def build_initial_model(piece_scores: Mapping[str, float]) -> UnigramModel:
    """Build a model by applying `compute_initial_probabilities` to scores from `vocabularies.load_piece_scores`."""
    probabilities = compute_initial_probabilities(piece_scores)
    return UnigramModel(
        PieceTrie(list(probabilities)), np.log(list(probabilities.values()))
    )


def adapt_model(model: UnigramModel, counts: DataFrame, steps: int) -> UnigramModel:
    """Re-estimate the weights with EM from the `trained` count of each `word`, using `model` as the prior."""
    prior = np.exp(model.log_weights) * len(model.log_weights)
    train_words = counts.filter("trained > 0").select("word", "trained")
    for _ in range(steps):
        partial_counts = train_words.mapInArrow(
            partial(_compute_expected_counts, model), "piece long, uses double"
        )
        expected = (
            partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        smoothed_counts = prior + np.bincount(
            expected["piece"].to_numpy(), expected["uses"].to_numpy(), len(prior)
        )
        model = model._replace(
            log_weights=np.log(smoothed_counts / smoothed_counts.sum())
        )
    return model


def _tokenize(texts: pa.Array) -> Words:
    vocabulary, ids, offsets = split_words(pc.ascii_lower(texts))
    extended_vocabulary = pa.concat_arrays(
        [vocabulary, pa.array([END_TOKEN], vocabulary.type)]
    )
    return Words(
        extended_vocabulary,
        np.insert(ids, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _COUNT_BLOCK_BYTES):
        tokens = _tokenize(batch["text"])
        train_mask = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), tokens.counts()
        )
        count_ids = partial(np.bincount, minlength=len(tokens.vocabulary))
        counts = count_ids(tokens.ids)
        train_counts = count_ids(tokens.ids[train_mask])
        yield pa.record_batch(
            {"word": tokens.vocabulary, "seen": counts, "trained": train_counts}
        ).filter(counts > 0)


def _compute_expected_counts(
    model: UnigramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(model.log_weights))
    for batch in slice_batches(batches, "word", _LATTICE_BLOCK_BYTES):
        counts += Lattice(model.trie, batch["word"]).expected_uses(
            model.log_weights, batch["trained"].to_numpy()
        )
    piece_ids = np.flatnonzero(counts)
    yield pa.record_batch({"piece": piece_ids, "uses": counts[piece_ids]})


def _score_words(
    model: UnigramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "word", _LATTICE_BLOCK_BYTES):
        scores = Lattice(model.trie, batch["word"]).log_marginals(
            model.log_weights
        ) / math.log(10)
        yield batch.append_column("score", pa.array(scores))


def _select_frequent_words(lexicon: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent short words, taking only whole frequency bins (four per doubling)."""
    lexicon = lexicon.filter(F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
    frequency_bin = F.floor(4 * F.log2("seen")).alias("level")
    histogram = sorted(lexicon.groupBy(frequency_bin).count().collect(), reverse=True)
    within_limit = np.cumsum([n_words for _, n_words in histogram]) <= limit
    selected_bins = [
        bin_id for (bin_id, _), fits in zip(histogram, within_limit) if fits
    ]
    return (
        lexicon.filter(frequency_bin.isin(selected_bins))
        .select("word", "trained", "score")
        .toArrow()
    )


def _sum_frequent_token_scores(
    frequent: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial sums over its frequent tokens, with the remaining tokens listed in `rare`."""
    train_counts, scores = (
        np.append(frequent[name].to_numpy(), 0) for name in ("trained", "score")
    )
    for batch in slice_batches(batches, "text"):
        tokens = _tokenize(batch["text"])
        indices = (
            pc.index_in(tokens.vocabulary, frequent["word"])
            .fill_null(len(frequent))
            .to_numpy()
        )
        rare = tokens.only(indices == len(frequent))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": tokens.counts(),
                "known": tokens.totals(train_counts[indices] > 0),
                "counted": tokens.totals(np.log10(train_counts[indices] + 1)),
                "score": tokens.totals(scores[indices]),
                "rare": pa.ListArray.from_arrays(
                    rare.bounds.astype(np.int32), rare.vocabulary.take(rare.ids)
                ),
            }
        )
