"""Check that nulls are independent across columns, as injected nulls should be."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.functions.sql import identifier, literal

# The covariance is a small difference of products that may overflow 64 bits, so use exact decimal arithmetic.
_COVARIANCE = "CAST(row_count AS DECIMAL(19)) * nulls_both - CAST(nulls_a AS DECIMAL(19)) * nulls_b"
_VARIANCES = "double(nulls_a) * (row_count - nulls_a) * nulls_b * (row_count - nulls_b)"
_PHI = f"IF({_VARIANCES} = 0, NULL, least(1, greatest(-1, double({_COVARIANCE}) / sqrt({_VARIANCES}))))"


def compute_null_correlations(
    df: DataFrame, key: str, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the phi coefficient of null flags for each pair of `columns` per `group_col`, counting each `key` once.

    Only null flags are shuffled, and all column pairs are counted in a single aggregation.
    """
    null_flags = {name: f"null_{i}" for i, name in enumerate(sorted(columns))}
    pairs = list(combinations(null_flags.items(), 2))
    flag_exprs = (
        f"{identifier(name)} IS NULL AS {flag}" for name, flag in null_flags.items()
    )
    counts_df = (
        df.selectExpr(identifier(key), identifier(group_col), *flag_exprs)
        .distinct()
        .groupBy(identifier(group_col))
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(flag).alias(flag) for flag in null_flags.values()),
            *(F.expr(f"count_if({a} AND {b}) AS {a}_{b}") for (_, a), (_, b) in pairs),
        )
    )
    pair_exprs = (
        f"{literal(col_a)}, {literal(col_b)}, rows, {a}, {b}, {a}_{b}"
        for (col_a, a), (col_b, b) in pairs
    )
    output_cols = "column_a, column_b, row_count, nulls_a, nulls_b, nulls_both"
    unpivoted_df = counts_df.selectExpr(
        identifier(group_col),
        f"stack({len(pairs)}, {', '.join(pair_exprs)}) AS ({output_cols})",
    )
    return unpivoted_df.withColumn("phi", F.expr(_PHI))
