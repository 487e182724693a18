import json
import zlib
from random import Random

import pytest

import corpus_pipeline
from rowmint.llm import queries
from rowmint.llm.frames import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("no-rows")
    for name, schema in queries.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


def test_each_stage_removes_its_target_defect(spark, tmp_path):
    rng = Random(1)
    clean_texts = [generate_prose(rng, 240, 30) for _ in range(60)]
    question = generate_prose(rng, 30)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    unique_line = generate_prose(rng, 200)
    single_line = generate_prose(rng, 300)
    injected_docs = {
        100: generate_prose(rng, 200).replace(" ", "### "),
        101: clean_texts[1],
        102: "\n".join([unique_line, *clean_texts[2].split("\n")[:3]]),
        103: single_line,
        104: f"Another {single_line}",
        105: f"{generate_prose(rng, 100)} {question} {generate_prose(rng, 100)}",
    }
    docs = create_documents_df(
        spark, [*with_edge_case_rows(clean_texts), *injected_docs.items()]
    )
    columns, retained_ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == columns
        retained_ids_by_stage.append(
            {row.doc_id for row in docs.collect()} & set(injected_docs)
        )

    assert retained_ids_by_stage == [
        {101, 102, 103, 104, 105},
        {102, 103, 104, 105},
        {102, 103, 105},
        {102, 103},
    ]
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in [
            *enumerate(clean_texts),
            (102, unique_line),
            (103, single_line),
        ]
    ]
    assert (
        sorted(map(tuple, docs.select("doc_id", "text", "n_chars").collect()))
        == expected
    )
    packed = corpus_pipeline.pack_documents(spark, docs, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in packed) == [doc_id for doc_id, *_ in expected]


def test_cli_writes_sequences_matching_manifest(spark, tmp_path, capsys):
    rng = Random(3)
    texts = [generate_prose(rng, n_words, 30) for n_words in (3000, 900, 700, 400, 80)]
    question = generate_prose(rng, 30)
    rows = enumerate([*texts, None, texts[1], f"{generate_prose(rng, 60)} {question}"])
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    for output, *flags in (["manifest"], ["sequences", "--token-ids"]):
        corpus_pipeline.main(
            [
                str(tmp_path),
                f"{tmp_path}/{output}",
                "--state",
                f"{tmp_path}/state",
                *flags,
            ]
        )
        assert list(json.loads(capsys.readouterr().out).values()) == [8, 7, 6, 6, 5]

    sequence_bytes = {
        row.sequence_id: row.ids
        for row in spark.read.parquet(f"{tmp_path}/sequences").collect()
    }
    segments = spark.read.parquet(f"{tmp_path}/manifest").collect()
    assert {segment.doc_id for segment in segments} == set(range(len(texts)))
    assert sum(map(len, sequence_bytes.values())) == 4 * sum(
        segment.length for segment in segments
    )
    for segment in segments:
        assert (
            zlib.crc32(
                sequence_bytes[segment.sequence_id][4 * segment.offset :][
                    : 4 * segment.length
                ]
            )
            == segment.ids_crc32
        )


@pytest.mark.parametrize(
    "stage, survivors",
    [
        (corpus_pipeline.drop_low_quality, [None, 4, 4, 5, 6]),
        (corpus_pipeline.drop_repeated_lines, [None, 1, 2, 3, 4, 4, 6]),
        (corpus_pipeline.drop_near_duplicates, [None, 1, 2, 3, 4, 6]),
        (corpus_pipeline.drop_contaminated, [None, 1, 2, 3, 4, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, no_rows, stage, survivors
):
    rng = Random(2)
    duplicate_text = generate_prose(rng, 80)
    texts = [
        (None, generate_prose(rng, 80)),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, duplicate_text),
        (5, duplicate_text),
    ]
    rows_by_id = {
        doc_id: (doc_id, text, None, None, None)
        for doc_id, text in [*texts, (6, generate_prose(rng, 200_000, 70))]
    }
    docs = spark.createDataFrame([*rows_by_id.values(), rows_by_id[4]], DOCUMENT_SCHEMA)
    assert sort_rows(stage(spark, docs, no_rows).collect()) == sort_rows(
        map(rows_by_id.get, survivors)
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.personal_data_spans,
        queries.archived_pages,
        queries.lattice_scores,
        queries.main_texts,
    ],
)
def test_empty_tables_return_no_rows(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []
