import struct
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from tokenizers import Tokenizer

from rowmint import RowmintError
from rowmint.llm.packing import pack, plan_packing, sequences, tokenize_and_chunk
from rowmint.llm.queries import PACKING_TOKENIZER, build_packing_manifest
from rowmint.llm.vocabularies import get_tokenizer_path
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
)


def pack_sequentially(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bin_loads = []
    while large_lengths:
        bin_loads.append(large_lengths.pop())
        if candidate_lengths := [
            length for length in large_lengths if bin_loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            bin_loads[-1] += candidate_lengths[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_loads := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def test_plan_matches_sequential_packing():
    rng = Random(1)
    for _ in range(1500):
        capacity = rng.randint(1, 40)
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=8), k=rng.randint(0, 80)
        )
        bin_loads = Counter()
        for placement in plan_packing(Counter(lengths), capacity):
            for sequence_id in range(
                placement.first_sequence, placement.first_sequence + placement.sequences
            ):
                assert bin_loads[sequence_id] == placement.first_offset
                bin_loads[sequence_id] += placement.length * placement.per_sequence
        assert sorted(bin_loads.values()) == pack_sequentially(lengths, capacity)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = Random(2)
    alphabet = [*"aJΣİß'sd1. \n\t\x0b\x1c\x85\xa0😀", "<|endoftext|>", "'ll"]
    alphabet += "\N{COMBINING ACUTE ACCENT}\N{COMBINING CARON}\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}"
    rows = with_edge_case_rows(
        [
            *("".join(rng.choices(alphabet, k=size)) for size in range(300)),
            "2 ^ 3 = 2^3",
        ]
    )
    actual = tokenize_and_chunk(
        create_documents_df(spark, rows), get_tokenizer_path(name), 1, capacity=64
    ).collect()
    assert sort_rows((*row[:4], bytes(row.ids)) for row in actual) == sort_rows(
        expected_pieces(rows, name, 64)
    )


def test_sequences_are_contiguous_and_independent_of_partitioning(spark):
    rng = Random(3)
    texts = [generate_prose(rng, int(rng.lognormvariate(5, 1.2))) for _ in range(150)]
    rows = with_edge_case_rows([*texts, *["a " * 700] * 80, "a " * 4095, "a " * 4096])
    actual = build_packing_manifest(create_documents_df(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(
        build_packing_manifest(
            create_documents_df(spark, rows[::-1], partitions=1)
        ).collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(rows, PACKING_TOKENIZER, 4096)
    ]
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)

    bin_loads = defaultdict(int)
    for row in sorted(actual, key=lambda row: row.offset):
        assert bin_loads[row.sequence_id] == row.offset
        bin_loads[row.sequence_id] += row.length
    assert sorted(bin_loads.values()) == pack_sequentially(
        [row.length for row in actual], 4096
    )


def test_sequences_concatenate_piece_token_ids(spark):
    rows = [
        (1, 0, 2, b"aaaaAAAA", 7, 7),
        (2, 0, 1, b"bbbb", 7, 7),
        (3, 0, 3, b"c" * 12, 7, 7),
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, ids binary, rank int, offset int"
    )
    actual = sequences(pack(pieces_df, capacity=3)).orderBy("sequence_id").collect()
    assert [tuple(row) for row in actual] == [
        (0, b"c" * 12, [3], [0]),
        (1, b"aaaaAAAAbbbb", [1, 2], [0, 2]),
    ]
    with pytest.raises(RowmintError):
        pack(pieces_df, capacity=2)


def test_null_and_blank_texts_produce_one_token_each(spark):
    actual = build_packing_manifest(
        create_documents_df(spark, [(1, None), (2, " ")])
    ).collect()
    assert sorted((row.length, row.sequence_id, row.offset) for row in actual) == [
        (1, 0, 0),
        (1, 0, 1),
    ]
