"""The catalog of methods available to specs, and the locale packs of words and patterns they sample from."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowmint.errors import PackError, SpecError
from rowmint.functions.draws import Urn
from rowmint.functions.layouts import flattened, on_one_line
from rowmint.sources.tables import read_table

DEFAULT_LOCALE = "en_US"

# Packs are serialized with the tasks that sample from them, so their size is checked at load time.
MAX_PACK_ROWS = 500_000

PLACEHOLDER = re.compile(r"\{(\w+)\}")


@dataclass(frozen=True)
class Method:
    """One row of the method catalog.

    `shape` is a regular expression that every value matches. `builder` returns the SQL expression for a method
    that is neither backed by a locale pack nor built in.
    """

    family: str
    result_type: str = "string"
    option_names: tuple[str, ...] = ()
    shape: str | None = None
    builder: Callable[..., str] | None = None


@dataclass(frozen=True, eq=False)
class Entries(Urn):
    """The weighted words or patterns for one (locale, kind) pair."""

    are_patterns: bool = False

    @classmethod
    def of(
        cls, texts: Iterable[str] | Mapping[str, float], are_patterns: bool = False
    ) -> "Entries":
        """Build entries from a text-to-weight mapping, or from an iterable of uniformly weighted texts."""
        weights_by_text = (
            texts if isinstance(texts, Mapping) else dict.fromkeys(texts, 1)
        )
        return cls(
            tuple(weights_by_text), tuple(weights_by_text.values()), are_patterns
        )


@dataclass(frozen=True, eq=False)
class Catalog:
    """Methods by name, pack entries by (locale, kind), and the supported locales."""

    methods: Mapping[str, Method]
    packs: Mapping[tuple[str, str], Entries]
    locales: tuple[str, ...]

    @property
    def string_methods(self) -> list[str]:
        """Sorted names of the methods that return strings, which a valid spec may use."""
        return sorted(
            name
            for name, method in self.methods.items()
            if method.result_type == "string"
        )

    @cached_property
    def one_line(self) -> "Catalog":
        """A copy of the catalog with line breaks flattened up front, to avoid flattening every generated value."""
        packs = {
            key: replace(entries, items=tuple(map(on_one_line, entries.items)))
            for key, entries in self.packs.items()
        }
        methods = {
            name: replace(
                method,
                builder=lambda cell, build=method.builder: flattened(build(cell)),
            )
            for name, method in self.methods.items()
            if method.builder and method.result_type == "string"
        }
        return Catalog({**self.methods, **methods}, packs, self.locales)

    def entries(self, locale: str, kind: str) -> Entries | None:
        """Return the locale's entries for `kind`, falling back to the default locale."""
        return self.packs.get((locale, kind)) or self.packs.get((DEFAULT_LOCALE, kind))

    def check_method(self, name: str) -> None:
        """Raise `SpecError` if the method is unknown, or has a non-string result type and no builder."""
        if name not in self.methods:
            raise SpecError(
                f"unknown method {name!r}; choose from {', '.join(self.string_methods)}"
            )
        if (
            self.methods[name].result_type != "string"
            and not self.methods[name].builder
        ):
            raise SpecError(
                f"method {name!r} gives {self.methods[name].result_type}, not string"
            )

    def spelled_locale(self, asked: str | None) -> str | None:
        """Return the canonical locale name, ignoring case and treating `-` as `_`, or `asked` if none matches."""
        return {name.lower(): name for name in self.locales}.get(
            (asked or "").lower().replace("-", "_"), asked
        )

    def check_locale(self, locale: str) -> None:
        """Raise `SpecError` if the locale has no pack."""
        if locale not in self.locales:
            raise SpecError(
                f"unknown locale {locale!r}; choose from {', '.join(self.locales)}"
            )


def catalog_from_tables(
    methods: DataFrame, words: DataFrame, formats: DataFrame
) -> Catalog:
    """Load a catalog from DataFrames with the method_catalog, locale_words and locale_formats schemas."""
    weights_by_pack = defaultdict(dict)
    for table, column in ((words, "word"), (formats, "pattern")):
        for locale, kind, text, weight in sorted(
            _collect_bounded_rows(table.selectExpr("locale", "kind", column, "weight"))
        ):
            weights_by_pack[locale, kind, column == "pattern"][text] = weight
    return Catalog(
        methods=_collect_methods_by_name(methods),
        packs={
            (locale, kind): Entries.of(texts, is_pattern)
            for (locale, kind, is_pattern), texts in weights_by_pack.items()
        },
        locales=tuple(
            sorted(
                {locale for locale, _, is_pattern in weights_by_pack if not is_pattern}
            )
        ),
    )


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Load the catalog from the three Parquet tables in `data_dir`."""
    table_names = ("method_catalog", "locale_words", "locale_formats")
    return catalog_from_tables(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def read_catalog_metadata(spark: SparkSession, data_dir: str) -> Catalog:
    """Load only the methods and locales needed to validate specs. Packs are skipped, so they may be any size."""
    locales = _collect_bounded_rows(
        read_table(spark, data_dir, "locale_words").select("locale").distinct()
    )
    methods = _collect_methods_by_name(read_table(spark, data_dir, "method_catalog"))
    return Catalog(methods, {}, tuple(sorted(locale for (locale,) in locales)))


def build_word_table(
    spark: SparkSession, catalog: Catalog, kinds: Iterable[str]
) -> DataFrame:
    """Return each locale's words for `kinds`, with locale fallback applied: `locale`, `kind`, `word` and `weight`."""
    columns = {"locale": [], "kind": [], "word": [], "weight": []}
    for locale, kind in product(catalog.locales, kinds):
        entries = catalog.entries(locale, kind)
        if entries and not entries.are_patterns:
            columns["locale"] += [locale] * len(entries.items)
            columns["kind"] += [kind] * len(entries.items)
            columns["word"] += entries.items
            columns["weight"] += entries.weights
    return spark.createDataFrame(
        pa.table(columns), "locale STRING, kind STRING, word STRING, weight DOUBLE"
    )


def _collect_methods_by_name(methods: DataFrame) -> dict[str, Method]:
    rows = _collect_bounded_rows(
        methods.selectExpr(
            "method_name", "family", "result_type", "option_names", "shape"
        )
    )
    return {
        name: Method(family, result_type, tuple(options), shape)
        for name, family, result_type, options, shape in rows
    }


def _collect_bounded_rows(table: DataFrame) -> list[tuple]:
    arrow_table = table.limit(MAX_PACK_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_PACK_ROWS:
        raise PackError(
            f"the packs have more than {MAX_PACK_ROWS} rows; draw from such a table with with_drawn"
        )
    return list(zip(*(column.to_numpy().tolist() for column in arrow_table.columns)))
