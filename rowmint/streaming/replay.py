"""Replay a stored table through a streaming job, to backfill data or test recovery from a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowmint import storage
from rowmint.functions.sql import literal
from rowmint.session import get_core_count, default_settings
from rowmint.sinks.documents import commit_staged_files
from rowmint.sinks.stores import store
from rowmint.streaming.batches import start


def replay(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    batches_per_run: tuple[int, ...] = (2, 1),
) -> None:
    """Stream all rows of `df` to `job` as files arriving in an inbox folder.

    For each entry in `batches_per_run`, the job is rebuilt, processes that many micro-batches and stops, so
    every run after the first resumes from the checkpoint. Rows are assigned to batches round-robin, so they
    arrive out of event-time order and duplicates are spread across batches.
    """
    spark = df.sparkSession
    scratch_dir = storage.new_scratch_dir(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    inbox_dir = f"{scratch_dir}/inbox"
    batch_id_expr = f"monotonically_increasing_id() % {sum(batches_per_run)} AS batch"
    df.selectExpr("*", batch_id_expr).write.parquet(staging_dir, partitionBy="batch")
    storage.write_text(f"{inbox_dir}/_open", "")

    first_batch_id = 0
    for batch_count in batches_per_run:
        file_count = _move_batches_to_inbox(
            spark,
            staging_dir,
            inbox_dir,
            range(first_batch_id, first_batch_id + batch_count),
        )
        first_batch_id += batch_count
        reader = spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", max(1, -(-file_count // batch_count))
        )
        writer = job(reader.parquet(storage.unglobbed(inbox_dir)))
        with default_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    max(file_count, get_core_count(spark))
                )
            },
        ):
            query = start(spark, writer.trigger(availableNow=True))
        query.awaitTermination()


def _move_batches_to_inbox(
    spark: SparkSession, staging_dir: str, inbox_dir: str, batch_ids: range
) -> int:
    """Move the given batches' files into the inbox and return the file count."""
    folders = [
        folder
        for folder in (f"{staging_dir}/batch={batch_id}" for batch_id in batch_ids)
        if storage.exists(folder)
    ]
    if not folders:
        return 0
    files_df = spark.read.format("binaryFile").load(
        list(map(storage.unglobbed, folders))
    )
    target_expr = f"concat({literal(inbox_dir)}, '/', md5(path), '.parquet') AS target"
    # Materialize the file list first, because a retried task could not list files it has already moved.
    return commit_staged_files(
        store(
            files_df.selectExpr("path AS staged", target_expr),
            f"{staging_dir}/moves-{batch_ids.start}",
        )
    ).count()
