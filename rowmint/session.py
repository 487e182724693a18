"""Spark session setup and task sizing."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# About 100 MB of generated text: large enough to amortise task overhead, small enough to retry cheaply.
CELLS_PER_TASK = 5_000_000
MIN_CELLS_PER_TASK = 20_000

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # A projection of a few generated columns can exceed HotSpot's JIT limit of 8000 bytes per method, and then runs
    # interpreted, about eight times slower. With that limit set, Spark splits such a stage instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # With ICU, the first `lower` call in every JVM spends seconds loading case mappings for all of Unicode.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    app_name: str = "rowmint", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_DEFAULT_SETTINGS | settings
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` without overriding any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def estimate_task_count(spark: SparkSession, cell_count: int) -> int:
    """Estimate the number of tasks needed to generate `cell_count` cells.

    Generation turns a few bytes of input into gigabytes of output, so Spark's sizing by input bytes would start
    far too few tasks. Large jobs are rounded up to full waves, so that no core sits idle during the last one.
    """
    core_count = get_core_count(spark)
    wave_count = -(-cell_count // (CELLS_PER_TASK * core_count))
    return max(1, min(wave_count * core_count, -(-cell_count // MIN_CELLS_PER_TASK)))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them. Larger scans are not shuffled."""
    core_count = get_core_count(df.sparkSession)
    return (
        df if 2 * df.rdd.getNumPartitions() > core_count else df.repartition(core_count)
    )
