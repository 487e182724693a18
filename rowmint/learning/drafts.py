"""Infer a spec for each delivered file whose spec is missing, so that similar data can be generated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.functions.sql import pushdown_barrier, literal
from rowmint.learning.classifier import MethodClassifier
from rowmint.learning.date_options import (
    MIN_MATCH_RATIO,
    infer_date_options,
    majority_element,
)
from rowmint.learning.features import extract_name_features, extract_value_features
from rowmint.plans.files import add_true_methods
from rowmint.sinks.stores import store
from rowmint.sources.catalog import DEFAULT_LOCALE, Catalog, build_word_table
from rowmint.sources.files import explode_file_columns, filled_cells, parse_files
from rowmint.storage import new_scratch_dir

MIN_MATCHING_EMAILS = 4
MIN_MATCHING_URLS = 8
# Broadcast the ids of files without a spec, up to this limit, to avoid shuffling the other files' values.
MAX_BROADCAST_FILES = 1_000_000

_EMAIL_DOMAIN_EXPR = f"regexp_extract(value, {literal(r'@([a-z0-9.-]+)\z')})"
_DEFAULT_MASKS = {"numerify": "###", "lexify": "????", "bothify": "## ??"}


def infer_specs(files: DataFrame, specs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per intact file that has cells but no valid spec, with the inferred spec as `body`.

    Methods are predicted from column values and names by a model trained on the files that still have a spec.
    The locale is the one with the most word matches. Options and null percentages are inferred from the values.
    """
    scratch_dir = new_scratch_dir(files.sparkSession, "drafts")
    file_fields = ["file_id", "output_loc", "file_name", "file_format", "row_count"]
    join_keys = ["file_id", "col_no"]
    columns = explode_file_columns(parse_files(files), *file_fields, "config_file")
    columns = store(columns, f"{scratch_dir}/columns")
    orphan_ids = (
        files.select("file_id", "config_file")
        .join(specs, "config_file", "left_anti")
        .select("file_id")
    )
    orphan_ids = store(orphan_ids, f"{scratch_dir}/orphans")
    orphan_ids = (
        F.broadcast(orphan_ids)
        if orphan_ids.count() <= MAX_BROADCAST_FILES
        else orphan_ids
    )
    orphan_columns = store(
        columns.join(orphan_ids, "file_id", "left_semi"), f"{scratch_dir}/lost"
    )

    labelled = add_true_methods(
        columns.select(*join_keys, "config_file", "column_name"), specs
    )
    featurized = labelled.join(
        extract_value_features(columns, catalog), join_keys, "left"
    )
    # Value features should dominate when present, so add only the full-name and last-word features to them.
    features = (
        "IF(features IS NULL, names, concat(features, slice(names, 1, 2))) AS features"
    )
    examples = featurized.withColumn(
        "names", F.expr(extract_name_features("column_name"))
    )
    examples = store(
        examples.selectExpr(*join_keys, "true_method", features),
        f"{scratch_dir}/examples",
    )
    predictions = MethodClassifier.fit(examples).predict(
        examples.join(orphan_ids, "file_id").select(*join_keys, "features")
    )
    fallback = "word" if "word" in catalog.string_methods else catalog.string_methods[0]
    method_expr = f"coalesce(predicted_method, '{fallback}') AS method"
    classified = orphan_columns.join(predictions, join_keys).selectExpr(
        "* EXCEPT (values)", method_expr, "array_compact(values) AS filled"
    )
    classified = store(classified, f"{scratch_dir}/typed")

    column_spec = f"""named_struct(
        'column_name', column_name,
        'faker_method', method,
        'faker_method_param', {_infer_options()},
        'null_percent', IF(size(filled) = row_count, NULL, string(round(100 - 100 * size(filled) / row_count, 1))))"""
    domain = f"IF(method = 'email', {majority_element(f'transform(filled, value -> {_EMAIL_DOMAIN_EXPR})')}, NULL)"
    inferred_specs = (
        classified.join(
            infer_date_options(classified, specs, catalog), join_keys, "left"
        )
        .selectExpr("*", pushdown_barrier(domain=domain))
        .selectExpr(*file_fields, f"struct(col_no, {column_spec} AS column) AS placed")
        .groupBy(*file_fields)
        .agg(F.expr("sort_array(collect_list(placed)).column AS columns"))
        .join(_infer_locales(orphan_columns, catalog), "file_id", "left")
        .withColumn("locale", F.expr(f"coalesce(locale, '{DEFAULT_LOCALE}')"))
    )
    body = "to_json(struct(row_count AS num_rows, locale, file_format AS output_format, columns)) AS body"
    return inferred_specs.selectExpr(
        "file_id",
        "output_loc",
        "file_name",
        "locale",
        "size(columns) AS column_count",
        body,
    )


def _infer_locales(columns: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the locale with the most word matches for each file, preferring the default locale on ties."""
    kinds = sorted({kind for _, kind in catalog.packs})
    vocabulary = (
        build_word_table(columns.sparkSession, catalog, kinds)
        .select("word", "locale")
        .distinct()
    )
    tokens = filled_cells(columns, "file_id").selectExpr(
        "file_id",
        f"explode(regexp_extract_all(value, {literal(r'[\p{L}\p{M}]+')}, 0)) AS word",
    )
    match_counts = tokens.join(vocabulary, "word").groupBy("file_id", "locale").count()
    return match_counts.groupBy("file_id").agg(
        F.expr(
            f"max_by(locale, struct(count, locale = '{DEFAULT_LOCALE}', locale)) AS locale"
        )
    )


def _infer_options() -> str:
    """Build a SQL expression that infers a column's options string from its `method` and non-null values (`filled`)."""
    branches = [
        "WHEN date_options IS NOT NULL THEN date_options",
        f"""WHEN method = 'email' AND size(filled) >= {MIN_MATCHING_EMAILS} AND domain != ''
            AND {_most_values_match(f"{_EMAIL_DOMAIN_EXPR} = domain")} THEN concat('domain="', domain, '"')""",
    ]

    schemes = "sort_array(array_except(transform(filled, value -> regexp_extract(value, '^([a-z]+)://')), array('')))"
    has_custom_schemes = f"""size(array_except({schemes}, array('http', 'https'))) > 0
        OR size({schemes}) = 1 AND size(filled) >= {MIN_MATCHING_URLS}"""
    branches.append(
        f"""WHEN method = 'url' AND ({has_custom_schemes}) THEN concat('schemes=["', array_join({schemes}, '", "'), '"]')"""
    )
    branches += [
        f"WHEN method = '{method}' THEN {_infer_mask_option(default_mask)}"
        for method, default_mask in _DEFAULT_MASKS.items()
    ]
    return f"CASE WHEN size(filled) = 0 THEN NULL {' '.join(branches)} END"


def _most_values_match(condition: str) -> str:
    return f"size(filter(filled, value -> {condition})) >= {MIN_MATCH_RATIO} * size(filled)"


def _infer_mask_option(default_mask: str) -> str:
    """Build a SQL expression for the `text` mask option, or NULL if the inferred mask equals `default_mask`.

    Each position uses the character most values share, falling back to the placeholder for their character class.
    """
    char = "substring(value, place, 1)"
    placeholder = (
        f"regexp_replace(regexp_replace({char}, '[0-9]', '#'), '[A-Za-z]', '?')"
    )
    length = majority_element("transform(filled, value -> length(value))")
    majority_chars = f"transform(sequence(1, {length} + 1), place -> {majority_element(f'transform(filled, value -> {char})')})"
    mask_chars = f"""zip_with({majority_chars}, sequence(1, {length} + 1), (usual, place) -> IF(
        size(filled) > 1 AND {_most_values_match(f"{char} = usual")},
        usual, {majority_element(f"transform(filled, value -> {placeholder})")}))"""
    mask = f"regexp_replace(array_join({mask_chars}, ''), {literal(r'["\\]')}, '')"
    return f"""concat('text="', nullif({mask}, '{default_mask}'), '"')"""
