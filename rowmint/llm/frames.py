"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmint.session import default_settings
from rowmint.sinks.stores import store
from rowmint.storage import new_scratch_dir

# With a few numeric columns per row, the broadcast hash table stays well under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

# Keep Arrow batches small: each batch of texts is copied several times, off-heap in the JVM and in the Python worker.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7900k"}


def clean_text(column: str) -> Column:
    """Cast the column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def select_id_and_text(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only `doc_id`, the cleaned `text` and `extra_columns`, to avoid clashes with an operator's own columns."""
    return docs.select(F.col("doc_id").cast("long"), clean_text("text"), *extra_columns)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so it is computed once and survives executor loss."""
    return materialize_to(df, new_scratch_dir(df.sparkSession, purpose))


def materialize_to(df: DataFrame, path: str) -> DataFrame:
    """Like `materialize`, but write to a new directory at `path`."""
    with default_settings(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return store(df, path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of at most `max_rows` rows. Larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= max_rows else df


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return the `max_rows` rows with the lowest hash of `keys`. A pre-filter limits the sort to about twice as many."""
    hash_fraction = F.pmod(F.xxhash64(*keys), F.lit(2**53)) / 2**53
    return (
        df.filter(hash_fraction < (2 * max_rows + 100) / max(1, df.count()))
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def semi_join_ids(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in the materialized `lookup`, using a null-safe join."""
    return _join_ids(docs, lookup, "left_semi")


def anti_join_ids(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in the materialized `lookup`, using a null-safe join."""
    return _join_ids(docs, lookup, "left_anti")


def _join_ids(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    ids = lookup.select(F.col("doc_id").alias("listed_id"))
    ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_ROWS else ids.distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["listed_id"]), how)
