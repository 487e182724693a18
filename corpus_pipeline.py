"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the output of the previous stage, and the input data directory. Every stage except
the last preserves its input columns, regardless of their names. Texts are never truncated, and empty input produces
empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT [--token-ids] [--state FOLDER]
"""

import argparse
import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmint.llm.contamination import find_contamination
from rowmint.llm.frames import materialize, semi_join_ids, anti_join_ids
from rowmint.llm.jaccard_join import JaccardJoin
from rowmint.llm.line_dedup import remove_repeated_runs
from rowmint.llm.quality import score_quality
from rowmint.llm.queries import (
    build_packing_manifest,
    read_corpus_table,
    build_training_sequences,
)
from rowmint.llm.stages import resume_stages, run_stages
from rowmint.llm.words import WORD_PATTERN
from rowmint.session import build_session, ensure_min_partitions


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source.

    Null and empty texts fail. A null language or source forms its own group. Rows with the same id, including a null
    id, are all dropped if any of them fails, and all kept otherwise.
    """
    return anti_join_ids(
        docs,
        materialize(
            score_quality(docs).filter("NOT kept").select("doc_id"), "rejected"
        ),
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated runs of lines, update `n_chars`, and drop documents that have no words left as a result.

    Null and empty texts are unchanged. Among identical texts, the one with the lowest id keeps its lines (nulls sort
    first). Exact duplicate rows do not count as repeats of each other, so all copies are kept.
    """
    deduped_df = remove_repeated_runs(
        docs.select("doc_id", "text", F.struct("*").alias("given"))
    )
    is_changed = F.col("n_removed_lines") > 0
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(
            F.col("given.n_chars")
        ),
    }
    columns = (
        updates.get(name, F.col("given")[name]).alias(name) for name in docs.columns
    )
    return deduped_df.filter(~is_changed | F.col("text").rlike(WORD_PATTERN)).select(
        *columns
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster: the one with the lowest id, breaking ties by text.

    A text that is null or has no words forms its own cluster. Rows with a null id are always kept.
    """
    clusters_df = (
        JaccardJoin(docs)
        .components()
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicate_ids_df = materialize(
        clusters_df.filter("doc_id != component_id OR count > 1"), "duplicates"
    )
    canonical_df = semi_join_ids(docs, duplicate_ids_df.filter("doc_id = component_id"))
    deduped_df = (
        canonical_df.groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), F.struct("text")).alias("row"))
        .select("row.*")
    )
    return anti_join_ids(docs, duplicate_ids_df).union(deduped_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table, even with a few words replaced.

    Null and empty texts are kept, and an empty benchmark drops nothing. Rows with the same id, including a null id,
    are all dropped if any of them is contaminated.
    """
    contamination_df = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return anti_join_ids(
        docs,
        materialize(
            contamination_df.filter("contaminated").select("doc_id"), "contaminated"
        ),
    )


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 4096-token sequence.

    A null or empty text becomes a single end token. Every row is packed, including those with null or duplicate ids.
    Chunks of equal length are placed in a deterministic order derived from their ids.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next."""
    return run_stages(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "documents")),
        STAGES,
        data_dir,
    )[-1]


def main(argv: Sequence[str] | None = None) -> None:
    """Write the packed corpus and print the document counts of the input and of each filter's output as JSON."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed corpus")
    parser.add_argument(
        "--token-ids",
        action="store_true",
        help="write the sequences, not just each piece's place",
    )
    parser.add_argument(
        "--state",
        help="keep each filter's result here, and skip the filters that have one already",
    )
    args = parser.parse_args(argv)

    docs = read_corpus_table(build_session("corpus-pipeline"), args.tables, "documents")
    run_filters = partial(resume_stages, state=args.state) if args.state else run_stages
    stage_dfs = run_filters(ensure_min_partitions(docs), STAGES[:-1], args.tables)
    packed_df = (
        build_training_sequences(stage_dfs[-1])
        if args.token_ids
        else build_packing_manifest(stage_dfs[-1])
    )
    packed_df.write.parquet(args.output)
    print(
        json.dumps(
            {"documents": docs.count()}
            | {name: df.count() for (name, _), df in zip(STAGES, stage_dfs)}
        )
    )


if __name__ == "__main__":
    main()
