"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

A group's estimate is the mean and covariance of the half of its points with the smallest covariance determinant.
It is approximated by concentration steps (Rousseeuw and Van Driessen, 1999), starting from the coordinate-wise
median: compute each point's distance under the current estimate, keep the closest half, and re-estimate.

Each step is a single aggregation that sums moments by group and narrow distance bin (`shell`), so the solver receives
only a few hundred rows per group, regardless of its size. The bin containing the cutoff is weighted proportionally.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmint.llm.frames import broadcast_if_small, materialize

MAX_BROADCAST_ESTIMATES = 100_000

_SHELLS_PER_DOUBLING = 32
_NORMAL_IQR = 1.349
_ESTIMATE_SCHEMA = "scope string, centre array<double>, whitener array<double>, log_det double, gain double"


def fit_mcd(
    points_df: DataFrame,
    std_floors: Sequence[float],
    tolerance: float = 0.02,
    max_steps: int = 50,
) -> DataFrame:
    """Estimate the `centre` and `whitener` of `vector`, returning one row per `scope` in the materialized `points_df`.

    `std_floors` are per-coordinate standard deviations added as regularization, so a coordinate that is constant in
    the retained half does not make every other value infinitely distant. Iteration stops once no group's log
    determinant decreases by more than `tolerance` (usually three or four steps), or after `max_steps`.
    """
    index_pairs = list(zip(*np.triu_indices(len(std_floors))))
    sums = F.array(*(F.sum(F.col("vector")[dim]) for dim in range(len(std_floors))))
    product_sums = F.expr(
        f"array({', '.join(f'sum(vector[{i}] * vector[{j}])' for i, j in index_pairs)})"
    )
    distance_bin = F.floor(
        F.log2(1 + squared_mahalanobis_distance(len(std_floors))) * _SHELLS_PER_DOUBLING
    )

    def update_estimate(bin_stats: pa.Table) -> pa.Table:
        return _run_concentration_step(
            bin_stats.sort_by("shell"), np.asarray(std_floors)
        )

    estimates_df = materialize(_compute_initial_estimate(points_df, std_floors), "mcd")
    for _ in range(max_steps):
        bin_stats_df = (
            points_df.join(
                broadcast_if_small(estimates_df, MAX_BROADCAST_ESTIMATES), "scope"
            )
            .groupBy("scope", "log_det", distance_bin.alias("shell"))
            .agg(
                F.count("*").alias("points"),
                sums.alias("sums"),
                product_sums.alias("products"),
            )
        )
        estimates_df = materialize(
            bin_stats_df.groupBy("scope").applyInArrow(
                update_estimate, _ESTIMATE_SCHEMA
            ),
            "mcd",
        )
        if estimates_df.filter(F.col("gain") > tolerance).count() == 0:
            break
    return estimates_df.select("scope", "centre", "whitener")


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `vector`, using the `centre` and `whitener` columns."""
    whitened_exprs = (
        " + ".join(
            f"whitener[{i * dimensions + j}] * (vector[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened_exprs))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) for `dof` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    shape, half_value = dof / 2, value / 2
    series = 1 + np.cumprod(half_value / (shape + np.arange(1, 60 + 2 * value))).sum()
    return series * math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    )


def _compute_initial_estimate(
    points_df: DataFrame, std_floors: Sequence[float]
) -> DataFrame:
    """Initialize estimates from medians and interquartile ranges, rounding values to 0.01 to bound memory use."""
    compute_quartiles = partial(F.percentile, percentage=[0.25, 0.5, 0.75])
    quartiles_agg = F.array(
        *(
            compute_quartiles(F.rint(F.col("vector")[dim] * 100) / 100)
            for dim in range(len(std_floors))
        )
    )
    quartiles_col = F.col("quartiles")
    diagonal_whitener = [
        (
            1
            / F.hypot(
                (quartiles_col[i][2] - quartiles_col[i][0]) / _NORMAL_IQR,
                F.lit(std_floor),
            )
            if i == j
            else F.lit(0.0)
        )
        for i, std_floor in enumerate(std_floors)
        for j in range(len(std_floors))
    ]
    return (
        points_df.groupBy("scope")
        .agg(quartiles_agg.alias("quartiles"))
        .select(
            "scope",
            F.transform(quartiles_col, lambda quartiles: quartiles[1]).alias("centre"),
            F.array(*diagonal_whitener).alias("whitener"),
            F.lit(math.inf).alias("log_det"),
        )
    )


def _run_concentration_step(bin_stats: pa.Table, std_floors: np.ndarray) -> pa.Table:
    dimensions = len(std_floors)
    bin_counts = bin_stats["points"].to_numpy()
    support_size = min(bin_counts.sum(), (bin_counts.sum() + dimensions + 1) // 2)
    weights = (
        np.clip((support_size - (bin_counts.cumsum() - bin_counts)) / bin_counts, 0, 1)
        / support_size
    )

    centre = weights @ np.stack(bin_stats["sums"].to_numpy())
    moments = np.zeros((dimensions, dimensions))
    moments[np.triu_indices(dimensions)] = weights @ np.stack(
        bin_stats["products"].to_numpy()
    )
    covariance = moments + np.triu(moments, 1).T - np.outer(centre, centre)

    # Consistency correction: the central subset of a normal distribution underestimates covariance by a known factor.
    support_fraction = support_size / bin_counts.sum()
    covariance *= support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )

    cholesky_factor = np.linalg.cholesky(covariance + np.diag(std_floors**2))
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
    return pa.table(
        {
            "scope": bin_stats["scope"][:1],
            "centre": [centre],
            "whitener": [np.linalg.inv(cholesky_factor).ravel()],
            "log_det": [log_det],
            "gain": [bin_stats["log_det"][0].as_py() - log_det],
        }
    )
