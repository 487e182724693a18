"""SQL expressions for sampling values from packs.

Nested patterns are expanded into templates: literal strings alternating with slots for sampled words. Generating
a value takes one weighted draw for the template and one per slot, for any kind and locale. Kinds and locales differ
only in the arrays they index, so one small expression covers them all and both can vary per row.
"""

import itertools
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from rowmint.errors import PackError
from rowmint.functions.draws import Urn, draw, weighted_choice
from rowmint.functions.projection import ProjectionBuilder
from rowmint.functions.sql import lookup
from rowmint.sources.catalog import PLACEHOLDER, Catalog, Entries

# The alphabet for each placeholder character in a pack pattern.
PATTERN_PLACEHOLDERS = {
    "#": string.digits,
    "%": string.digits[1:],
    "?": string.ascii_uppercase,
}

# A nested kind stays in its own slot if expanding it would exceed this many templates for the pattern.
MAX_TEMPLATES_PER_PATTERN = 1000
MAX_MASK_WORDS = 1000


@dataclass(frozen=True)
class Form:
    """A value template that concatenates `texts[0]`, `slots[0]`, `texts[1]` and so on."""

    chance: float = 1.0
    texts: tuple[str, ...] = ("",)
    slots: tuple["Urn | Forms", ...] = ()

    @classmethod
    def of_slot(cls, slot: "Urn | Forms") -> "Form":
        """Create a template consisting of a single slot."""
        return cls(texts=("", ""), slots=(slot,))

    def __add__(self, other: "Form") -> "Form":
        texts = (*self.texts[:-1], self.texts[-1] + other.texts[0], *other.texts[1:])
        return Form(self.chance * other.chance, texts, self.slots + other.slots)


@dataclass(frozen=True, eq=False)
class TemplateSet:
    """All templates for a kind in a locale. Their probabilities sum to 1."""

    choices: tuple[Form, ...]

    def count_values(self) -> int:
        """Return an upper bound on the number of distinct values."""
        return sum(
            math.prod(
                len(slot.items) if isinstance(slot, Urn) else slot.count_values()
                for slot in template.slots
            )
            for template in self.choices
        )


def expand_kind(
    catalog: Catalog, locale: str, kind: str, ancestors: tuple[str, ...] = ()
) -> TemplateSet:
    """Recursively expand a kind into templates. Nested kinds are looked up in `locale` first, at every level."""
    entries = catalog.entries(locale, kind)
    if entries is None:
        raise PackError(f"no pack has entries of kind {kind!r}")
    if kind in ancestors:
        raise PackError(f"patterns form a cycle: {' -> '.join((*ancestors, kind))}")
    if not entries.are_patterns:
        return TemplateSet((Form.of_slot(entries),))

    choices = []
    for pattern, weight in zip(entries.items, entries.weights):
        first_mask, *rest = PLACEHOLDER.split(pattern)
        templates = [
            Form(weight / sum(entries.weights)) + _mask_to_template(first_mask)
        ]
        for nested_kind, mask in zip(rest[::2], rest[1::2]):
            nested = expand_kind(catalog, locale, nested_kind, (*ancestors, kind))
            can_inline = (
                len(templates) * len(nested.choices) <= MAX_TEMPLATES_PER_PATTERN
            )
            mask_template = _mask_to_template(mask)
            suffixes = [
                suffix + mask_template
                for suffix in (nested.choices if can_inline else [Form.of_slot(nested)])
            ]
            templates = [
                template + suffix for template in templates for suffix in suffixes
            ]
        choices += templates
    return TemplateSet(tuple(choices))


def sample_pack_value(
    projection: ProjectionBuilder,
    template_sets: Sequence[TemplateSet | None],
    set_index: str | int,
    seed: str,
) -> str:
    """Sample a value from `template_sets[set_index]`, or return an empty string if that set is missing."""
    if isinstance(set_index, int):
        template_sets, set_index = [template_sets[set_index]], 0
    distinct_sets = list(dict.fromkeys(filter(None, template_sets)))
    # Sort by descending slot count to keep the lookup arrays for later slots short.
    templates = sorted(
        dict.fromkeys(
            template
            for template_set in distinct_sets
            for template in template_set.choices
        ),
        key=lambda template: -len(template.slots),
    )
    indexes = {template: index for index, template in enumerate(templates)}
    distributions = {
        template_set: Urn(
            *zip(
                *(
                    (indexes[template], template.chance)
                    for template in template_set.choices
                )
            )
        )
        for template_set in distinct_sets
    }
    if set_index == 0 and len(templates) == 1:
        template_index = 0
    else:
        template_index = projection.let(
            f"int({weighted_choice(projection, [distributions.get(template_set) for template_set in template_sets], set_index, draw(seed, 0))})"
        )

    concat_args = ["''"]
    all_texts = itertools.zip_longest(*(template.texts for template in templates))
    all_slots = itertools.zip_longest(
        *((*template.slots, None) for template in templates)
    )
    for draw_index, (texts, slots) in enumerate(zip(all_texts, all_slots), start=1):
        word_slots = [slot if isinstance(slot, Urn) else None for slot in slots]
        nested_slots = [
            slot if isinstance(slot, TemplateSet) else None for slot in slots
        ]
        if any(texts):
            concat_args.append(lookup([text or None for text in texts], template_index))
        if any(word_slots):
            concat_args.append(
                weighted_choice(
                    projection, word_slots, template_index, draw(seed, draw_index)
                )
            )
        if any(nested_slots):
            concat_args.append(
                sample_pack_value(
                    projection,
                    nested_slots,
                    template_index,
                    projection.let(draw(seed, draw_index)),
                )
            )
    return f"concat_ws({', '.join(concat_args)})"


def _mask_to_template(mask: str) -> Form:
    """Convert a mask such as '##-??' to a template. Adjacent placeholders share a slot to reduce the number of draws."""
    groups: list[list[str]] = [[]]
    for alphabet in (
        PATTERN_PLACEHOLDERS.get(character, character) for character in mask
    ):
        if math.prod(map(len, groups[-1])) * len(alphabet) > MAX_MASK_WORDS:
            groups.append([])
        groups[-1].append(alphabet)
    return sum((_alphabets_to_template(tuple(group)) for group in groups), Form())


@lru_cache(maxsize=1024)
def _alphabets_to_template(alphabets: tuple[str, ...]) -> Form:
    combinations = Entries.of(map("".join, itertools.product(*alphabets)))
    return (
        Form(texts=combinations.items)
        if len(combinations.items) == 1
        else Form.of_slot(combinations)
    )
