"""Generate a column of unique values."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.errors import TooFewValuesError
from rowmint.functions.draws import DEFAULT_SEED, cell_seed
from rowmint.functions.patterns import expand_kind
from rowmint.operators.columns import Generator, build_key_exprs
from rowmint.sinks.stores import store
from rowmint.sources.catalog import DEFAULT_LOCALE, Catalog
from rowmint.storage import new_scratch_dir

# The number of candidates per pending key grows by this factor on each pass.
CANDIDATE_GROWTH_FACTOR = 4
# Total candidates per pass are capped at CANDIDATE_GROWTH_FACTOR times the row count, or at this for small tables.
MIN_CANDIDATES_PER_PASS = 100_000
MAX_CANDIDATES_PER_KEY = 65_536
MAX_PASSES = 60


def unique_values(
    df: DataFrame,
    key: str,
    method: str,
    catalog: Catalog,
    seed: int = DEFAULT_SEED,
    locale: str = DEFAULT_LOCALE,
) -> DataFrame:
    """Return each key with its `first_choice` and a unique `value`. Keys must be distinct and non-null.

    When first choices collide, the smallest key keeps the value. The other keys retry with batches of candidates,
    claiming their first unused one, until every key is assigned. Conflicts are resolved by aggregation, so even
    a value sampled by a large share of the keys shuffles only one row per task.

    Raises `TooFewValuesError` if the method has too few values, or if retries stop finding unused ones.
    """
    scratch_dir = new_scratch_dir(df.sparkSession, "unique")
    generator = Generator(catalog, locale)
    value_expr = (
        f"{generator.value(method, cell_seed(seed, method, 'attempt', 'key'))} AS value"
    )

    keys_df = df.selectExpr(f"{build_key_exprs(df, key)[0]} AS key", "0 AS attempt")
    key_count = keys_df.count()
    if (
        catalog.entries(locale, method)
        and expand_kind(catalog, locale, method).count_values() < key_count
    ):
        raise TooFewValuesError(
            f"{method} has fewer than {key_count} different values in {locale}"
        )
    initial_df = store(
        generator.select(keys_df, "key", value_expr), f"{scratch_dir}/first"
    )
    pending_df = store(
        initial_df.select("key").join(
            _resolve_claim_conflicts(initial_df), "key", "left_anti"
        ),
        f"{scratch_dir}/waiting-0",
    )
    pending_count = pending_df.count()

    assigned_dfs: list[DataFrame] = []
    last_attempt = 0
    while pending_count:
        max_batch_size = min(
            MAX_CANDIDATES_PER_KEY,
            max(CANDIDATE_GROWTH_FACTOR * key_count, MIN_CANDIDATES_PER_PASS)
            // pending_count,
        )
        batch_size = min(
            CANDIDATE_GROWTH_FACTOR ** (len(assigned_dfs) + 1), max_batch_size
        )
        attempts_expr = f"explode(sequence({last_attempt + 1}, {last_attempt + batch_size})) AS attempt"
        candidates_df = generator.select(
            pending_df.selectExpr("key", attempts_expr), "key", "attempt", value_expr
        )
        last_attempt += batch_size
        assigned_dfs.append(
            store(
                _claim_candidates(
                    candidates_df, reduce(DataFrame.union, assigned_dfs, initial_df)
                ),
                f"{scratch_dir}/won-{last_attempt}",
            )
        )

        assigned_count = assigned_dfs[-1].count()
        pending_count -= assigned_count
        if pending_count and (
            (batch_size == max_batch_size and not assigned_count)
            or len(assigned_dfs) == MAX_PASSES
        ):
            raise TooFewValuesError(
                f"no free {method} value was found for the last {pending_count} keys"
            )
        if pending_count and assigned_count:
            pending_df = store(
                pending_df.join(assigned_dfs[-1], "key", "left_anti"),
                f"{scratch_dir}/waiting-{last_attempt}",
            )

    resampled_df = reduce(DataFrame.union, assigned_dfs, initial_df.limit(0)).toDF(
        "key", "redrawn"
    )
    result_df = initial_df.join(resampled_df, "key", "left").selectExpr(
        "key", "value", "coalesce(redrawn, value)"
    )
    return result_df.toDF(key, "first_choice", "value")


def _claim_candidates(candidates_df: DataFrame, used_df: DataFrame) -> DataFrame:
    """Claim the first unused candidate for each key and return the claims that remain after conflict resolution."""
    available_df = candidates_df.join(
        used_df.select("value").distinct(), "value", "left_anti"
    )
    return _resolve_claim_conflicts(
        available_df.groupBy("key").agg(F.min_by("value", "attempt").alias("value"))
    )


def _resolve_claim_conflicts(claims_df: DataFrame) -> DataFrame:
    return (
        claims_df.groupBy("value").agg(F.min("key").alias("key")).select("key", "value")
    )
