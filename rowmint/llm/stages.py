"""Run the stages of a corpus job sequentially and resume interrupted jobs from checkpoints."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowmint import storage
from rowmint.errors import RowmintError
from rowmint.llm.frames import materialize, materialize_to

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    docs: DataFrame, stages: Sequence[Stage], data_dir: str
) -> list[DataFrame]:
    """Return each stage's output, materialized as Parquet in the shared directory and used as the next stage's `docs`."""
    results = []
    for name, stage in stages:
        results.append(
            docs := materialize(stage(docs.sparkSession, docs, data_dir), name)
        )
    return results


def resume_stages(
    docs: DataFrame, stages: Sequence[Stage], data_dir: str, state: str
) -> list[DataFrame]:
    """Run stages like `run_stages`, but checkpoint outputs in the `state` directory and skip completed stages.

    An output is committed once its manifest, which records its input, is written. Partial outputs are ignored and
    left in place. Checkpoints from a different `data_dir` or different stages raise `RowmintError`. The tables in
    `data_dir` must not change between calls, because such changes are not detected.
    """
    spark, results = docs.sparkSession, []
    state = storage.qualify_uri(spark, state)
    source = storage.qualify_uri(spark, data_dir)
    for stage_number, (name, stage) in enumerate(stages, 1):
        manifest_path = f"{state}/stage-{stage_number}.json"
        if not storage.exists(manifest_path):
            output_dir = f"{name}-{uuid.uuid4().hex}"
            materialize_to(stage(spark, docs, data_dir), f"{state}/{output_dir}")
            storage.write_text(
                manifest_path,
                json.dumps({"stage": name, "input": source, "output": output_dir}),
            )
        manifest = json.loads(storage.read_bytes(manifest_path))
        if (manifest["stage"], manifest["input"]) != (name, source):
            raise RowmintError(
                f"{manifest_path} is of {manifest['stage']} on {manifest['input']}, not {name} on {source}"
            )
        source = manifest["output"]
        results.append(
            docs := spark.read.parquet(storage.unglobbed(f"{state}/{source}"))
        )
    return results
