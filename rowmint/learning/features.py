"""Extract features from a column's name and values to predict the method that generated it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.functions.sql import literal
from rowmint.plans.files import add_true_methods
from rowmint.sources.catalog import Catalog, build_word_table
from rowmint.sources.files import explode_file_columns, filled_cells, parse_files

# Keep a feature only if at least this fraction of a column's values has it. This also bounds the features per column.
MIN_FEATURE_RATIO = 0.15
DOMINANT_FEATURE_RATIO = 0.85


def extract_name_features(name_expr: str) -> str:
    """Build a SQL expression for a column name's word and character trigram features, ignoring case and separators."""
    camel_split = (
        f"regexp_replace({name_expr}, {literal(r'(?<=\p{Ll})(?=\p{Lu})')}, ' ')"
    )
    words = (
        f"regexp_extract_all(lower({camel_split}), {literal(r'\p{L}[\p{L}\p{N}]*')}, 0)"
    )
    normalized = f"concat(' ', array_join({words}, ' '), ' ')"
    return f"""concat(
        array(concat('name:', {normalized}), concat('last:', coalesce(try_element_at({words}, -1), ''))),
        regexp_extract_all({normalized}, '(?=( [^ ]+ ))'),
        regexp_extract_all({normalized}, '(?=( [^ ]+ [^ ]+ ))'),
        regexp_extract_all({normalized}, '(?=(...))'))"""


def build_name_examples(specs: DataFrame) -> DataFrame:
    """Return one row per column of the valid, parsed specs, with its `true_method` and name `features`."""
    return specs.selectExpr("spec_id", "inline(columns)").selectExpr(
        "spec_id",
        "col_no",
        "column_name",
        "method_name AS true_method",
        f"{extract_name_features('column_name')} AS features",
    )


def build_value_examples(
    files: DataFrame, specs: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return one row per file column that has a non-null value, with `true_method` (if known) and value `features`."""
    columns = explode_file_columns(parse_files(files), "file_id", "config_file")
    examples = add_true_methods(
        extract_value_features(columns, catalog, "config_file", "column_name"), specs
    )
    return examples.select("file_id", "col_no", "true_method", "features")


def extract_value_features(
    columns: DataFrame, catalog: Catalog, *passthrough_columns: str
) -> DataFrame:
    """Aggregate all `values` of each file column into `features`. Columns with no non-null values are dropped."""
    keys = ["file_id", "col_no", *passthrough_columns]
    word_kinds = (
        build_word_table(columns.sparkSession, catalog, catalog.string_methods)
        .groupBy("word")
        .agg(F.min("kind"))
    )
    cells = filled_cells(
        columns.selectExpr("*", "size(array_compact(values)) AS filled"),
        *keys,
        "filled",
    )
    cells_with_kind = cells.join(word_kinds.toDF("value", "kind"), "value", "left")
    features = cells_with_kind.selectExpr(
        *keys, "filled", f"explode({_single_value_features()}) AS trait"
    ).filter("trait IS NOT NULL")
    frequent_features = (
        features.groupBy(*keys, "filled", "trait")
        .count()
        .filter(f"count >= {MIN_FEATURE_RATIO} * filled")
    )
    with_frequency_tag = f"array(trait, concat(IF(count >= {DOMINANT_FEATURE_RATIO} * filled, 'all ', 'some '), trait))"
    return frequent_features.groupBy(*keys).agg(
        F.expr(f"flatten(collect_list({with_frequency_tag})) AS features")
    )


def _single_value_features() -> str:
    """Build a SQL expression for one `value`'s features: format signature, length, prefix, suffix and pack `kind`."""
    signature = "value"
    for char_class, placeholder in (
        (r"\p{Ll}+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{Lo}+", "x"),
        (r"[0-9]+", "9"),
    ):
        signature = (
            f"regexp_replace({signature}, {literal(char_class)}, '{placeholder}')"
        )
    feature_exprs = {
        "outline": signature,
        "marks": f"translate({signature}, 'aAx9 ', '')",
        "length": "length(value)",
        "size": "int(log2(length(value) + 1) * 3)",
        "words": "int(log2(size(split(value, ' '))) * 2)",
        "start": "left(value, 2)",
        "end": "right(value, 2)",
        "kind": "kind",
    }
    prefixed_exprs = (
        f"concat('{name}:', {expr})" for name, expr in feature_exprs.items()
    )
    return f"array({', '.join(prefixed_exprs)})"
