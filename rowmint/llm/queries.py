"""Queries that run the corpus operators on the `documents`, `pages` and `benchmark` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmint.llm.contamination import find_contamination
from rowmint.llm.frames import materialize
from rowmint.llm.html_examples import generate_training_pages
from rowmint.llm.html_extraction import extract_main_text, train_block_classifier
from rowmint.llm.jaccard_join import JaccardJoin
from rowmint.llm.language_model import score_documents
from rowmint.llm.line_dedup import remove_repeated_runs
from rowmint.llm.packing import pack, sequences, tokenize_and_chunk
from rowmint.llm.personal_data import PII_KINDS, detect_pii
from rowmint.llm.personal_examples import generate_labelled_passages
from rowmint.llm.quality import score_quality
from rowmint.llm.span_tagger import train_tagger
from rowmint.llm.token_counts import count_tokens
from rowmint.llm.vocabularies import (
    SUBWORD_MODEL,
    load_piece_scores,
    get_tokenizer_path,
    load_word_pieces,
)
from rowmint.llm.warc import PAGE_ID_FIELD, read_archives, write_archives
from rowmint.session import ensure_min_partitions
from rowmint.storage import new_scratch_dir

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics and flag outliers within each language and source."""
    return score_quality(_read_documents(spark, data_dir))


def count_word_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's subword tokens using greedy longest-match tokenization."""
    return count_tokens(
        _read_documents(spark, data_dir),
        load_word_pieces(get_tokenizer_path(SUBWORD_MODEL)),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the regex matches alone."""
    docs = _read_documents(spark, data_dir)
    detections = detect_pii(docs, train_tagger(generate_labelled_passages(docs)))
    spans_sql_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return detections.selectExpr(
        "*", "filter(spans, span -> NOT span.learned) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({spans_sql_template.format('base')}, 256) AS base_sha256",
        f"{spans_sql_template.format('spans')} AS spans",
        "bigint(size(spans) - size(base)) AS n_learned",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of at least 3 lines or 50 words, keeping the first occurrence."""
    return remove_repeated_runs(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC. Revisit records report the referenced response's payload size and digest."""
    archive_dir = new_scratch_dir(spark, "archives")
    write_archives(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "pages")), archive_dir
    )
    records = read_archives(spark, archive_dir).selectExpr(
        f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        *("record_id", "record_type", "refers_to", "n_segments", "fault"),
    )
    records = materialize(records, "records")
    responses = materialize(
        records.filter("record_type = 'response'").dropDuplicates(["record_id"]),
        "responses",
    )
    join_condition = F.expr(
        "nvl(record.refers_to, record.record_id) = response.record_id"
    )
    return (
        records.alias("record")
        .join(responses.alias("response"), join_condition, "left")
        .selectExpr(
            *(
                "record.page_id",
                "response.payload_bytes",
                "response.payload_digest",
                "record.record_type",
            ),
            "IF(record.record_type = 'revisit', response.page_id, NULL) AS refers_to",
            *("record.n_segments", "record.fault"),
        )
    )


def pack_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a 4096-token sequence."""
    return build_packing_manifest(_read_documents(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack the chunks of `docs`, replacing token ids with their CRC-32 to avoid shuffling them."""
    return pack(_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Build the sequences described by `build_packing_manifest`, each with token `ids`, `doc_ids` and `offsets`."""
    return sequences(pack(_pieces(docs)))


def find_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a 13-gram from a benchmark item, allowing up to 2 token substitutions."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one seventh of the documents from training."""
    is_held_out = F.expr("crc32(string(doc_id)) % 7 = 2")
    return score_documents(
        _read_documents(spark, data_dir),
        load_piece_scores(get_tokenizer_path(SUBWORD_MODEL)),
        is_held_out,
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    classifier = train_block_classifier(generate_training_pages(spark))
    extracted = extract_main_text(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "pages")), classifier
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on 5-word shingles."""
    return JaccardJoin(_read_documents(spark, data_dir)).components()


def _pieces(docs: DataFrame) -> DataFrame:
    return tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
