"""Generate foreign keys that reference existing parent tables, with optional Zipf skew."""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.errors import SpecError
from rowmint.functions.draws import DEFAULT_SEED, below, cell_seed, draw
from rowmint.functions.sql import identifier, lookup
from rowmint.operators.columns import build_key_exprs
from rowmint.sinks.stores import store
from rowmint.storage import new_scratch_dir

# Broadcast the top ranks. Any other rank gets at most 1/BROADCAST_RANKS of the child rows, so the join has no hot key.
BROADCAST_RANKS = 200_000

# The rejection rate is under 2% at any skew, so fewer than one row in ten billion exhausts all attempts.
_MAX_SAMPLING_ATTEMPTS = 6
# monotonically_increasing_id() starts each partition's IDs at the partition index times this value.
_IDS_PER_PARTITION = 2**33


class ForeignKey(NamedTuple):
    """Spec for a foreign key column `name` that references column `key` of `parent`.

    The r-th parent key in ascending order is sampled with probability proportional to r^-`skew`.
    """

    name: str
    parent: DataFrame
    key: str
    skew: float = 0.0


def with_foreign_keys(
    table: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    key: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a column per foreign key. Values depend only on the seed, the column, the row's `key` and the parent keys.

    Null parent keys are ignored. A negative or non-finite skew, or a parent with no keys, raises `SpecError` before
    any rows are generated.
    """
    if invalid_names := [fk.name for fk in foreign_keys if not 0 <= fk.skew < math.inf]:
        raise SpecError(
            f"the skew of {', '.join(invalid_names)} is not a number from 0 up"
        )
    ranked_parents = [_rank_parent_keys(fk) for fk in foreign_keys]

    for fk, (ranks_df, num_keys) in zip(foreign_keys, ranked_parents):
        passthrough_cols = list(map(identifier, table.columns))
        table = table.selectExpr(
            *passthrough_cols,
            f"{cell_seed(seed, fk.name, *build_key_exprs(table, key))} AS __cell",
        )
        table = table.selectExpr(
            "*", f"{_zipf_rank_expr('__cell', num_keys, fk.skew)} AS __rank"
        )
        table = table.join(
            F.broadcast(ranks_df.filter(f"__rank <= {BROADCAST_RANKS}")),
            "__rank",
            "left",
        )
        if num_keys > BROADCAST_RANKS:
            # Salt already matched rows with negative ranks, which spread across partitions and match nothing.
            salted_rank = F.expr(
                f"IF(__rank > {BROADCAST_RANKS}, __rank, -shiftrightunsigned(__cell, 1))"
            )
            tail_df = ranks_df.filter(f"__rank > {BROADCAST_RANKS}").withColumnRenamed(
                "__key", "__tail_key"
            )
            table = table.withColumn("__rank", salted_rank).join(
                tail_df, "__rank", "left"
            )
            table = table.withColumn("__key", F.coalesce("__key", "__tail_key"))
        table = table.selectExpr(*passthrough_cols, f"__key AS {identifier(fk.name)}")
    return table


def _rank_parent_keys(fk: ForeignKey) -> tuple[DataFrame, int]:
    """Return the parent keys with one-based ranks, and the key count. Only per-partition counts are collected."""
    keys_df = (
        fk.parent.selectExpr(f"{identifier(fk.key)} AS __key").dropna().orderBy("__key")
    )
    keys_df = store(
        keys_df.withColumn("id", F.monotonically_increasing_id()),
        new_scratch_dir(keys_df.sparkSession, "parent"),
    )
    partition_expr = f"int(id DIV {_IDS_PER_PARTITION})"
    partition_sizes = dict(keys_df.groupBy(F.expr(partition_expr)).count().collect())
    if not partition_sizes:
        raise SpecError(f"the parent of {fk.name} has no rows")
    start_ranks = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in range(max(partition_sizes))),
            initial=1,
        )
    )
    rank_expr = (
        f"{lookup(start_ranks, partition_expr)} + id % {_IDS_PER_PARTITION} AS __rank"
    )
    return keys_df.selectExpr(rank_expr, "__key"), sum(partition_sizes.values())


def _zipf_rank_expr(seed: str, size: int, skew: float) -> str:
    """Build a SQL expression that samples a Zipf-distributed rank from 1 to `size`.

    Uses rejection-inversion (Hörmann and Derflinger, 1996), which needs no weight table. A uniformly sampled area
    under the curve x^-skew is inverted to get x, which is rounded to a rank. The area for each rank r is slightly
    larger than r^-skew, so samples that fall in the excess are rejected and redrawn.
    """
    if skew == 0:
        return f"1 + {below(draw(seed, 0), size)}"
    exponent = f"{1.0 - skew!r}D"

    def integrate_to(x: str) -> str:
        return (
            f"ln({x})" if skew == 1 else f"(expm1({exponent} * ln({x})) / {exponent})"
        )

    min_area = f"({integrate_to('1.5D')} - 1)"
    max_area = integrate_to(f"{size}.5D")
    attempt_exprs = []
    for attempt in range(_MAX_SAMPLING_ATTEMPTS):
        area = f"({min_area} + ({max_area} - {min_area}) * {below(draw(seed, attempt), 2**53)} / {2**53})"
        x = (
            f"exp({area})"
            if skew == 1
            else f"exp(log1p({exponent} * {area}) / {exponent})"
        )
        rank_expr = f"bigint(least(greatest(rint({x}), 1), {size}))"
        is_accepted = f"{area} >= {integrate_to(f'{rank_expr} + 0.5D')} - pow({rank_expr}, {-float(skew)!r}D)"
        attempt_exprs.append(
            f"IF({is_accepted}, {rank_expr}, NULL)"
            if attempt < _MAX_SAMPLING_ATTEMPTS - 1
            else rank_expr
        )
    return f"coalesce({', '.join(attempt_exprs)})"
