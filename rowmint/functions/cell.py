"""Per-cell context passed to a method's expression builder."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from rowmint.functions.draws import below, draw
from rowmint.functions.projection import ProjectionBuilder
from rowmint.functions.sql import concat, literal, switch
from rowmint.sources.catalog import Catalog


@dataclass(frozen=True)
class CellContext:
    """A cell's seed, locale and options, each either constant for the column or read from the row.

    `locale` is an index into `catalog.locales`, or a SQL expression for one. `options` maps names to Python values,
    or is a SQL expression for a struct with one field per option, which is NULL when the option is unset.
    """

    projection: ProjectionBuilder
    catalog: Catalog
    seed: str
    locale: int | str
    options: Mapping[str, object] | str = field(default_factory=dict)

    def bits(self, draw_index: int | str) -> str:
        """Return an expression for the cell's 64 random bits at `draw_index`."""
        return draw(self.seed, draw_index)

    def below(self, draw_index: int | str, bound: int | str) -> str:
        """Return an expression for a uniform random integer in [0, `bound`)."""
        return below(self.bits(draw_index), bound)

    def option(self, name: str, default: object) -> str:
        """Return an expression for the option's value, falling back to `default`."""
        if isinstance(self.options, str):
            return f"coalesce({self.options}.{name}, {literal(default)})"
        return literal(self.options.get(name, default))

    def fill_template(
        self,
        option: str | None,
        default: str,
        placeholders: Mapping[str, Callable[[int | str], str]],
    ) -> str:
        """Return an expression that renders the template in `option`, or `default` if the option is unset.

        Each placeholder is replaced by the result of calling its builder with the token index. A constant template
        is unrolled when the expression is built, while a per-row template is tokenized at run time.
        """
        token_pattern = f"(?s){'|'.join(map(re.escape, placeholders))}|."
        static_template = (
            default
            if isinstance(self.options, str)
            else self.options.get(option, default)
        )
        unrolled_expr = concat(
            placeholders[token](i) if token in placeholders else literal(token)
            for i, token in enumerate(re.findall(token_pattern, static_template))
        )
        if option is None or not isinstance(self.options, str):
            return unrolled_expr
        template_expr = f"{self.options}.{option}"
        substitution_expr = switch(
            "piece",
            {
                placeholder: build("place")
                for placeholder, build in placeholders.items()
            },
            "piece",
        )
        tokens_expr = f"transform(regexp_extract_all({template_expr}, {literal(token_pattern)}, 0), (piece, place) -> {substitution_expr})"
        return f"IF({template_expr} IS NULL, {unrolled_expr}, array_join({tokens_expr}, ''))"
