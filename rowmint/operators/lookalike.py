"""Generate synthetic contact rows that follow each folder's distributions without copying its values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.functions.draws import DEFAULT_SEED, below, cell_seed
from rowmint.functions.sql import matches
from rowmint.operators.cells import repartition_by_cell_count
from rowmint.operators.columns import Generator
from rowmint.operators.masking import locale_or_default_expr
from rowmint.sources.catalog import Catalog

_NULL_YEAR = 0
_GENERATED_COLUMN_COUNT = 4
# Large folders are generated in chunks of this many rows so the work can be spread across tasks.
_ROWS_PER_CHUNK = 200_000


def compute_folder_distributions(staged_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per `output_loc` with `row_count`, `null_emails`, and row counts by locale and by birth year.

    The `locales` and `years` arrays are bounded in size by the number of packs and of four-digit years.
    """
    iso_date = "concat_ws('-', reverse(split(date_of_birth, '-')))"
    has_valid_format = matches("date_of_birth", "[0-9]{2}-[0-9]{2}-[0-9]{4}")
    year = f"coalesce(IF({has_valid_format}, year(try_cast({iso_date} AS DATE)), NULL), {_NULL_YEAR})"
    attributes_df = staged_df.selectExpr(
        "row_id",
        "output_loc",
        f"{locale_or_default_expr(catalog, 'locale')} AS locale",
        f"string({year}) AS year",
        "string(email_id IS NULL) AS lacks_email",
    ).distinct()
    counts_df = (
        attributes_df.unpivot(
            "output_loc", ["locale", "year", "lacks_email"], "trait", "item"
        )
        .groupBy("output_loc", "trait", "item")
        .count()
    )
    return counts_df.groupBy("output_loc").agg(
        F.expr("sum(count) FILTER (WHERE trait = 'locale') AS row_count"),
        F.expr(
            "sum(IF(trait = 'lacks_email' AND item = 'true', count, 0)) AS null_emails"
        ),
        F.expr(
            "sort_array(collect_list(IF(trait = 'locale', struct(count, item), NULL)), false) AS locales"
        ),
        F.expr(
            "sort_array(collect_list(IF(trait = 'year', struct(count, item), NULL)), false) AS years"
        ),
    )


def sample_synthetic_rows(
    distributions_df: DataFrame, catalog: Catalog, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate `row_count` rows for each folder, sampled independently from its distributions."""
    chunks_df = distributions_df.selectExpr(
        "output_loc",
        "row_count",
        "null_emails",
        "locales.item AS locales",
        f"{_prefix_sums_expr('locales')} AS locale_totals",
        "CAST(years.item AS ARRAY<INT>) AS years",
        f"{_prefix_sums_expr('years')} AS year_totals",
        f"explode(sequence(1L, row_count, {_ROWS_PER_CHUNK})) AS first_row",
    ).selectExpr(
        "*", f"least(row_count, first_row + {_ROWS_PER_CHUNK - 1}) AS last_row"
    )

    def seed_expr(column: str) -> str:
        return cell_seed(seed, column, "output_loc", "row_no")

    def sample_expr(items: str, prefix_sums: str) -> str:
        return f"{items}[{_binary_search_expr(f'{items}_ticket', prefix_sums)}]"

    random_exprs = (
        f"{below(seed_expr(name), 'row_count')} AS {name}_ticket"
        for name in ("locales", "years", "emails")
    )
    sampled_df = (
        repartition_by_cell_count(
            chunks_df,
            f"{_GENERATED_COLUMN_COUNT} * (last_row - first_row + 1)",
            "output_loc",
            "first_row",
        )
        .selectExpr("*", "explode(sequence(first_row, last_row)) AS row_no")
        .selectExpr("*", *random_exprs)
        .selectExpr(
            "output_loc",
            "row_no",
            f"{sample_expr('locales', 'locale_totals')} AS locale",
            f"nullif({sample_expr('years', 'year_totals')}, {_NULL_YEAR}) AS year",
            "emails_ticket >= null_emails AS has_email",
        )
    )
    generator = Generator(catalog, locale_column="locale")
    birth_date = f"date_add(make_date(year, 1, 1), int({below(seed_expr('day'), 'dayofyear(make_date(year, 12, 31))')}))"
    return generator.select(
        sampled_df,
        "output_loc",
        "row_no",
        "locale",
        f"{generator.value('name', seed_expr('customer_name'))} AS customer_name",
        f"array_join(reverse(split(string({birth_date}), '-')), '-') AS date_of_birth",
        f"IF(has_email, {generator.value('email', seed_expr('email_id'))}, NULL) AS email_id",
    )


def _prefix_sums_expr(counts: str) -> str:
    """Return an expression for the exclusive prefix sums of the item counts."""
    prefix_sums = f"aggregate({counts}.count, array(0L), (sums, count) -> array_append(sums, element_at(sums, -1) + count))"
    return f"slice({prefix_sums}, 1, size({counts}))"


def _binary_search_expr(target: str, prefix_sums: str) -> str:
    """Return a binary search expression for the last index whose prefix sum is at most `target`."""
    next_index = "place + shiftleft(1, bit)"
    return f"""aggregate(sequence(int(ceil(log2(size({prefix_sums})))), 0, -1), 0,
        (place, bit) -> IF(get({prefix_sums}, {next_index}) <= {target}, {next_index}, place))"""
