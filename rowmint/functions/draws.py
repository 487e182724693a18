"""Deterministic random sampling based on a seed and a row key, independent of partitioning and other rows.

Every cell has a 64-bit seed, and each draw within the cell hashes that seed with its own draw index.
Values are therefore reproducible across task retries and clusters.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

from rowmint.functions.projection import ProjectionBuilder
from rowmint.functions.sql import lookup

DEFAULT_SEED = 42

# Methods index their own draws from 0. Negative indexes are reserved for draws applied on top of any method.
NULL_DRAW_INDEX = -1
SCHEME_DRAW_INDEX = -2

_FRACTION_BITS = 30
_PROBABILITY_RESOLUTION = 10**12


def column_salt(seed: int, column: str) -> int:
    """Derive a salt that makes a column's draws independent of those of other columns and seeds."""
    return int.from_bytes(hashlib.sha256(f"{seed}/{column}".encode()).digest()[:8]) >> 1


def cell_seed(seed: int, column: str, *keys: str) -> str:
    """Derive a cell's seed. Seeds never collide for cells that differ only in a final BIGINT key."""
    return f"xxhash64({column_salt(seed, column)}L, {', '.join(keys)})"


def draw(seed: str, draw_index: int | str) -> str:
    """Return 64 random bits for a cell's draw at `draw_index`. Different seeds produce different bits."""
    return f"xxhash64({draw_index}, {seed})"


def below(bits: str, bound: int | str) -> str:
    """Map random bits to a uniformly distributed BIGINT in [0, `bound`)."""
    return f"(shiftrightunsigned({bits}, 1) % {bound})"


def random_element(bits: str, array: str) -> str:
    """Sample an element uniformly from a non-empty array."""
    return f"{array}[{below(bits, f'size({array})')}]"


def nulled(value: str, seed: str, null_percent: float | str) -> str:
    """Replace the value with NULL at a rate of `null_percent` (0 is never, 100 is always), regardless of the value."""
    if null_percent == 0:
        return value
    should_nullify = f"{below(draw(seed, NULL_DRAW_INDEX), _PROBABILITY_RESOLUTION)} < double({null_percent}) * {_PROBABILITY_RESOLUTION // 100}"
    return f"IF({should_nullify}, NULL, {value})"


@dataclass(frozen=True, eq=False)
class Urn:
    """A discrete distribution of weighted items."""

    items: tuple[str | int, ...]
    weights: tuple[float, ...]

    @cached_property
    def is_even(self) -> bool:
        """Whether all items are equally likely."""
        return len(set(self.weights)) == 1

    @cached_property
    def alias_table(self) -> tuple[list[int], tuple[str | int, ...]]:
        """Walker's alias table, which reduces weighted sampling to a uniform draw and a biased coin flip.

        Returns one pointer per bucket, and the outcomes. A pointer is a fixed-point number: an outcome index plus
        a fraction. That fraction is the probability that adding a random fraction carries to the next outcome.
        """
        if self.is_even:
            return [
                index << _FRACTION_BITS for index in range(len(self.items))
            ], self.items
        scale = len(self.weights) / sum(self.weights)
        scaled_probs = [weight * scale for weight in self.weights]
        aliases = list(self.items)
        underfull = [index for index, prob in enumerate(scaled_probs) if prob < 1]
        overfull = [index for index, prob in enumerate(scaled_probs) if prob >= 1]
        while underfull and overfull:
            index, alias_index = underfull.pop(), overfull[-1]
            aliases[index] = self.items[alias_index]
            scaled_probs[alias_index] -= 1 - scaled_probs[index]
            if scaled_probs[alias_index] < 1:
                underfull.append(overfull.pop())
        pointers = [
            int((2 * index + max(0, 1 - prob)) * 2**_FRACTION_BITS)
            for index, prob in enumerate(scaled_probs)
        ]
        return pointers, tuple(chain.from_iterable(zip(self.items, aliases)))


def weighted_choice(
    projection: ProjectionBuilder,
    distributions: Sequence[Urn | None],
    dist_index: str | int,
    bits: str,
) -> str:
    """Sample from `distributions[dist_index]` by weight in constant time, or return NULL if it is missing."""
    if isinstance(dist_index, int):
        distributions, dist_index = [distributions[dist_index]], 0
    distinct_dists = dict.fromkeys(filter(None, distributions))
    all_uniform = all(dist.is_even for dist in distinct_dists)
    offsets = {}
    for dist in distinct_dists:
        pointers, outcomes = dist.alias_table
        all_outcomes, offsets[dist] = projection.hold(outcomes)
        if not all_uniform:
            pointer_offset = offsets[dist] << _FRACTION_BITS
            all_pointers, offsets[dist] = projection.hold(
                [pointer + pointer_offset for pointer in pointers]
            )

    offset = lookup([offsets.get(dist) for dist in distributions], dist_index)
    size = lookup([dist and len(dist.items) for dist in distributions], dist_index)
    index = f"{offset} + shiftright(({bits} & {2**32 - 1}) * {size}, 32)"
    if not all_uniform:
        fraction = f"shiftrightunsigned({bits}, {64 - _FRACTION_BITS})"
        index = f"shiftright({all_pointers}[{index}] + {fraction}, {_FRACTION_BITS})"
    return f"{all_outcomes}[{index}]"
