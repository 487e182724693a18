"""Profile string columns with mergeable sketches.

Each function makes a single pass and shuffles one bounded-size sketch per task and group, regardless of group size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.functions.sql import identifier, literal

# 2^14 nominal entries give a standard error of 0.8%, and exact counts below that cardinality.
THETA_LG_NOM_ENTRIES = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# With this many counters, the error in a token's count is under 0.05% of the total token count.
MAX_TRACKED_TOKENS = 6000
# Table-wide sketches are merged in two stages: first across this many tasks, then in a single task.
NUM_MERGE_BUCKETS = 64


def estimate_distinct_counts(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Count non-null cells and estimate distinct values for each column, per string `group_col` and `overall`.

    The `overall` rows have an empty string as their group. A theta sketch retains the smallest hashes, so its
    estimate is independent of row order and duplicates.
    """

    def build_aggs(hash_col: str) -> str:
        return f"count({hash_col}) AS filled_cells, theta_sketch_agg({hash_col}, {THETA_LG_NOM_ENTRIES}) AS sketch"

    group_key = identifier(group_col)
    merge_aggs = [
        F.sum("filled_cells").alias("filled_cells"),
        F.theta_union_agg("sketch", THETA_LG_NOM_ENTRIES).alias("sketch"),
    ]
    rollup_expr = f"stack(2, false, {group_key}, 0, true, '', pmod(hash({group_key}), {NUM_MERGE_BUCKETS})) AS (overall, {group_key}, lane)"
    return (
        _aggregate_per_column(
            df,
            group_col,
            columns,
            "IF({0} IS NULL, NULL, xxhash64({0}))".format,
            build_aggs,
        )
        .selectExpr(rollup_expr, "column_name", "filled_cells", "sketch")
        .groupBy("overall", group_key, "column_name", "lane")
        .agg(*merge_aggs)
        .groupBy("overall", group_key, "column_name")
        .agg(*merge_aggs)
        .selectExpr(
            "* EXCEPT (sketch)", "theta_sketch_estimate(sketch) AS distinct_estimate"
        )
    )


def estimate_length_quantiles(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the approximate p50, p95 and p99 and the maximum byte length per `group_col` and non-empty column."""

    def build_aggs(length_col: str) -> str:
        quantiles_expr = f"approx_percentile({length_col}, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})"
        return f"count({length_col}) AS cells, {quantiles_expr} AS sizes, max({length_col}) AS max_bytes"

    return (
        _aggregate_per_column(
            df, group_col, columns, "octet_length({})".format, build_aggs
        )
        .filter("cells > 0")
        .selectExpr(
            identifier(group_col),
            "column_name",
            "cells",
            "sizes[0] AS p50_bytes",
            "sizes[1] AS p95_bytes",
            "sizes[2] AS p99_bytes",
            "max_bytes",
        )
    )


def find_frequent_tokens(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0045
) -> DataFrame:
    """Find the tokens that make up at least `min_share` of each column, splitting on spaces, line breaks and @ signs.

    The default threshold finds every token with a share of at least 0.5% and none with a share below 0.4%.
    """
    cells_df = df.unpivot([], list(map(identifier, columns)), "column_name", "cell")
    tokens_df = cells_df.selectExpr(
        "column_name", r"explode(split(cell, '[ \n\r@]')) AS token"
    ).filter("token != ''")
    partial_sketches_df = (
        tokens_df.selectExpr("*", f"spark_partition_id() % {NUM_MERGE_BUCKETS} AS lane")
        .groupBy("column_name", "lane")
        .agg(
            F.count("*").alias("tokens"),
            F.expr(f"approx_top_k_accumulate(token, {MAX_TRACKED_TOKENS}) AS sketch"),
        )
    )
    return (
        partial_sketches_df.groupBy("column_name")
        .agg(
            F.sum("tokens").alias("total_tokens"),
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_TOKENS}) AS sketch"),
        )
        .selectExpr(
            "column_name",
            f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_TOKENS}))",
            "total_tokens",
        )
        .toDF("column_name", "token", "count_estimate", "total_tokens")
        .filter(f"count_estimate >= {min_share} * total_tokens")
    )


def _aggregate_per_column(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    to_numeric: Callable[[str], str],
    build_aggs: Callable[[str], str],
) -> DataFrame:
    """Aggregate all columns in wide format, then unpivot the small result to one row per group and column.

    Each cell is first converted with `to_numeric`, because a sketch aggregate over many groups sorts its input rows.
    """
    aliases = {name: f"__cell_{i}" for i, name in enumerate(columns)}
    numeric_exprs = (
        f"{to_numeric(identifier(name))} AS {alias}" for name, alias in aliases.items()
    )
    agg_structs = ", ".join(
        f"struct({literal(name)} AS column_name, {build_aggs(alias)})"
        for name, alias in aliases.items()
    )
    grouped = df.selectExpr(identifier(group_col), *numeric_exprs).groupBy(
        identifier(group_col)
    )
    return grouped.agg(F.expr(f"array({agg_structs}) AS measured")).selectExpr(
        identifier(group_col), "inline(measured)"
    )
