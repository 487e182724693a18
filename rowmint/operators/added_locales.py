"""Support locales that take names and places from vocabulary tables and formats from a locale pack.

In these packs, each vocabulary-backed kind has a single entry: a Unicode noncharacter used as a sentinel. A first
generation pass finds the sentinels in each row, and a word is sampled for each one. A second pass regenerates the
table and substitutes the sampled words. Only row numbers and words are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.functions.draws import column_salt
from rowmint.functions.layouts import flattened
from rowmint.functions.sql import literal, map_lookup
from rowmint.operators.vocabulary import Vocabularies
from rowmint.sources.catalog import Catalog, Entries
from rowmint.sources.open_catalog import starter_catalog

# Unicode reserves these code points for a program's internal use.
SENTINELS = {
    "first_name": "\ufdd0",
    "last_name": "\ufdd1",
    "city": "\ufdd2",
    "street_name": "\ufdd3",
}

_SENTINEL_PATTERN = literal(f"[{''.join(SENTINELS.values())}]")


def get_covered_locales(vocabularies: Vocabularies) -> set[str]:
    """Return the locales that have a vocabulary for every kind in `SENTINELS`."""
    vocab_keys = set(vocabularies.names)
    return {
        locale
        for locale, _ in vocab_keys
        if all((locale, kind) in vocab_keys for kind in SENTINELS)
    }


def add_sentinels_to_catalog(catalog: Catalog, vocabularies: Vocabularies) -> Catalog:
    """Return a catalog with sentinels for the covered locales. Newly added locales use their starter pack's formats.

    A locale is only added if it has both vocabularies and formats.
    """
    starter = starter_catalog()
    added_locales = get_covered_locales(vocabularies) & set(starter.locales) - set(
        catalog.locales
    )
    format_packs = {
        (locale, kind): entries
        for (locale, kind), entries in starter.packs.items()
        if locale in added_locales
    }
    sentinel_packs = {
        (locale, kind): Entries.of([SENTINELS[kind]])
        for locale in get_covered_locales(vocabularies)
        for kind in SENTINELS
    }
    return Catalog(
        catalog.methods,
        {**catalog.packs, **format_packs, **sentinel_packs},
        tuple(sorted({*catalog.locales, *added_locales})),
    )


def generate_with_vocabularies(
    keys_df: DataFrame,
    generate: Callable[[DataFrame], DataFrame],
    vocabularies: Vocabularies,
    locale: str,
    seed: int,
) -> DataFrame:
    """Return the string columns that `generate` adds to `keys_df`, replacing each sentinel with a sampled word.

    `keys_df` must have exactly one column. Every sentinel occurrence is sampled independently.
    """
    (key,), templates_df = keys_df.columns, generate(keys_df)
    column_names = templates_df.columns[1:]
    aliases = [f"c{index}" for index in range(len(column_names))]

    salts = literal([column_salt(seed, f"{name}/words") for name in column_names])
    requests_df = (
        templates_df.toDF(key, *aliases)
        .selectExpr(key, f"posexplode(array({', '.join(aliases)})) AS (place, cell)")
        .selectExpr(
            key,
            "place",
            f"posexplode(regexp_extract_all(cell, {_SENTINEL_PATTERN}, 0)) AS (turn, mark)",
        )
        .selectExpr(
            f"struct({key}, place, turn) AS wish",
            f"{literal(locale)} AS locale",
            f"{map_lookup('mark', {sentinel: kind for kind, sentinel in SENTINELS.items()})} AS kind",
            f"xxhash64({salts}[place], turn, {key}) AS seed",
        )
    )
    words_df = (
        vocabularies.draw(requests_df)
        .selectExpr(
            f"wish.{key}",
            f"struct(wish.place, wish.turn, {flattened('word')} AS word) AS drawn",
        )
        .unionByName(keys_df, allowMissingColumns=True)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("drawn")).alias("__words"))
    )
    substitution_exprs = (
        f"""array_join(zip_with(split({alias}, {_SENTINEL_PATTERN}), filter(__words, drawn -> drawn.place = {index}).word,
            (text, word) -> concat_ws('', text, word)), '')"""
        for index, alias in enumerate(aliases)
    )
    return (
        generate(words_df)
        .toDF(key, "__words", *aliases)
        .selectExpr(*substitution_exprs)
        .toDF(*column_names)
    )
