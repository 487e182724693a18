from itertools import product
from random import Random

from tokenizers.models import WordPiece

from rowmint.llm.token_counts import LongestMatchAutomaton, count_tokens
from rowmint.llm.vocabularies import SUBWORD_MODEL, get_tokenizer_path, load_word_pieces
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
    split_words,
)


def count_tokens_greedily(word, vocab, max_piece_len):
    prefixed_word, start, count = " " + word, 0, 0
    while start < len(prefixed_word):
        ends = [
            end
            for end in range(
                start + 1, min(len(prefixed_word), start + max_piece_len) + 1
            )
            if prefixed_word[start:end] in vocab
        ]
        if not ends:
            return 0
        start, count = ends[-1], count + 1
    return count


def test_automaton_matches_greedy_tokenizer_on_random_vocabularies():
    rng = Random(1)
    strings = [
        "".join(letters) for size in range(7) for letters in product("ab", repeat=size)
    ]
    for _ in range(300):
        vocab = {
            rng.choice(["", " "]) + text
            for text in rng.sample(strings[:63], rng.randint(0, 30))
        }
        automaton = LongestMatchAutomaton(vocab)
        assert [automaton.count(word) for word in strings[1:]] == [
            count_tokens_greedily(w, vocab, 7) for w in strings[1:]
        ]


def test_wordpiece_counts_match_tokenizers_library(tmp_path):
    vocab = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    (tmp_path / "vocab.txt").write_text("\n".join(vocab))
    automaton = LongestMatchAutomaton(load_word_pieces(str(tmp_path / "vocab.txt")))
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(vocab)}, unk_token="[UNK]"
    )
    for word in ["abcdz", "abcdy", "abcdx", "abcd", "b", "abbbc"]:
        assert max(1, automaton.count(word)) == len(model.tokenize(word))


def test_token_counts_match_brute_force(spark):
    vocab = set(load_word_pieces(get_tokenizer_path(SUBWORD_MODEL)))
    max_piece_len = max(map(len, vocab))
    rows = with_edge_case_rows(
        generate_prose(Random(seed), 60, 9) for seed in range(20)
    )
    expected = []
    for doc_id, text in rows:
        counts = [
            count_tokens_greedily(word, vocab, max_piece_len)
            for word in split_words(text)
        ]
        expected.append(
            (
                doc_id,
                len(counts),
                sum(max(1, count) for count in counts),
                counts.count(0),
            )
        )
    assert sort_rows(
        count_tokens(create_documents_df(spark, rows), vocab).collect()
    ) == sort_rows(expected)
    assert any(n_unknown for *_, n_unknown in expected)
    assert count_tokens(create_documents_df(spark, []), vocab).count() == 0
