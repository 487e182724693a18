"""Infer a column's date or time pattern and end date from its values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.functions.moments import DEFAULT_END_DATE, EPOCH_DATE, MONTHS, WEEKDAYS
from rowmint.functions.sql import pushdown_barrier, literal, map_lookup
from rowmint.plans.specs import bind_options
from rowmint.sources.catalog import Catalog

# Some values may have been edited manually, so an inferred rule only has to match this fraction of a column.
MIN_MATCH_RATIO = 0.8
# Significance threshold: an end date is emitted only if its p-value is below this.
MAX_P_VALUE = 0.001

_DEFAULT_PATTERNS = {"date": "%Y-%m-%d", "time": "%H:%M:%S"}

# The maximum of uniformly distributed `days` is about 10/9 of their 90th percentile. Values more than four standard
# errors above that are treated as manual edits.
_MAX_PLAUSIBLE_END_DAY = (
    "get(days, int(0.9 * size(days))) / 0.9 * (1 + try_divide(1.5, sqrt(size(days))))"
)

# Regex matching the output of each strftime format code.
_FORMAT_CODE_REGEXES = {
    "%Y": "(?:19|20)[0-9]{2}",
    "%y": "[0-9]{2}",
    "%m": "0[1-9]|1[0-2]",
    "%d": "0[1-9]|[12][0-9]|3[01]",
    "%j": "[0-3][0-9]{2}",
    "%B": "|".join(MONTHS),
    "%b": "|".join(name[:3] for name in MONTHS),
    "%A": "|".join(WEEKDAYS),
    "%a": "|".join(name[:3] for name in WEEKDAYS),
    "%H": "[01][0-9]|2[0-3]",
    "%I": "0[1-9]|1[0-2]",
    "%M": "[0-5][0-9]",
    "%S": "[0-5][0-9]",
    "%p": "AM|PM",
}


def infer_date_options(
    columns: DataFrame, specs: DataFrame, catalog: Catalog
) -> DataFrame:
    """Infer `date_options` for each row of `columns` (`file_id`, `col_no`, `method`, `filled`) that matches a pattern.

    Every pattern used by a stored spec is a candidate. Columns are joined to candidates on format signature
    (`outline`). The pattern matching the most values is selected; ties prefer the default, then the most used.
    """
    match_count = "size(filter(filled, value -> regexp_like(value, shape)))"
    best_matches = (
        columns.filter(F.col("method").isin(*_DEFAULT_PATTERNS))
        .withColumn(
            "outline",
            F.expr(
                majority_element(
                    f"transform(filled, value -> {_format_signature('value')})"
                )
            ),
        )
        .join(_collect_known_patterns(specs, catalog), ["method", "outline"])
        .selectExpr("*", pushdown_barrier(fitting=match_count))
        .filter(f"fitting >= {MIN_MATCH_RATIO} * size(filled)")
        .selectExpr(
            "*",
            pushdown_barrier(
                days=f"sort_array(array_compact(transform(filled, value -> {_latest_epoch_day('value')})))"
            ),
        )
        .selectExpr("*", pushdown_barrier(limit=_MAX_PLAUSIBLE_END_DAY))
        .selectExpr(
            "*",
            pushdown_barrier(
                end="date_from_unix_date(array_max(filter(days, day -> day <= limit)) + 1)"
            ),
        )
        .groupBy("file_id", "col_no", "method")
        .agg(F.expr("max(struct(fitting, is_default, uses, pattern, end)) AS best"))
        .select("file_id", "col_no", "method", "best.*")
    )
    quote = """IF(contains(pattern, '"'), "'", '"')"""
    pattern_option = (
        f"IF(is_default, NULL, concat('pattern=', {quote}, pattern, {quote}))"
    )
    p_value = f"pow(unix_date(end) / {(DEFAULT_END_DATE - EPOCH_DATE).days}, fitting)"
    end_option = "printf('end_datetime=datetime.date(%d, %d, %d)', year(end), month(end), day(end))"
    end_option = f"IF(method = 'date' AND unix_date(end) > 0 AND {p_value} < {MAX_P_VALUE}, {end_option}, NULL)"
    return best_matches.selectExpr(
        "file_id",
        "col_no",
        f"nullif(concat_ws(', ', {pattern_option}, {end_option}), '') AS date_options",
    )


def majority_element(array_expr: str) -> str:
    """Build a SQL expression for an array's median, which equals its majority element if it has one."""
    return f"transform(array({array_expr}), items -> get(sort_array(items), int(size(items) / 2)))[0]"


def _collect_known_patterns(specs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per `method` and `pattern`.

    Each row has a usage count (`uses`), a format signature (`outline`) and a regex (`shape`) with one capture group
    per format code.
    """
    spec_columns = (
        bind_options(specs.select("columns"), catalog)
        .filter("size(faults) = 0")
        .selectExpr("inline(columns)")
    )
    defaults = ", ".join(
        f"('{method}', '{pattern}', true)"
        for method, pattern in _DEFAULT_PATTERNS.items()
    )
    tokens = f"regexp_extract_all(pattern, {literal('(?s)%.|.')}, 0)"
    group_lookup = map_lookup(
        "piece", {code: f"({regex})" for code, regex in _FORMAT_CODE_REGEXES.items()}
    )
    sample_lookup = map_lookup(
        "piece",
        {
            code: "a" if regex[0].isalpha() else "9"
            for code, regex in _FORMAT_CODE_REGEXES.items()
        },
    )
    pattern_regex = rf"array_join(transform({tokens}, piece -> coalesce({group_lookup}, concat('\\Q', piece, '\\E'))), '')"
    sample = f"array_join(transform({tokens}, piece -> coalesce({sample_lookup}, piece)), '')"
    return (
        spec_columns.filter("options.pattern IS NOT NULL")
        .selectExpr("method_name AS method", "options.pattern", "false AS is_default")
        .union(specs.sparkSession.sql(f"VALUES {defaults}"))
        .groupBy("method", "pattern")
        .agg(F.count("*").alias("uses"), F.max("is_default").alias("is_default"))
        .selectExpr(
            "*",
            f"{_format_signature(sample)} AS outline",
            rf"concat('\\A', {pattern_regex}, '\\z') AS shape",
            "regexp_extract_all(pattern, '%.', 0) AS codes",
        )
    )


def _format_signature(text_expr: str) -> str:
    return (
        f"regexp_replace(regexp_replace({text_expr}, '[0-9]+', '9'), '[A-Za-z]+', 'a')"
    )


def _latest_epoch_day(value_expr: str) -> str:
    """Build a SQL expression for the latest epoch day a value parsed with `shape` can denote; NULL without a year."""

    def extract_field(code: str) -> str:
        group_index = f"int(array_position(codes, '{code}'))"
        return f"IF({group_index} > 0, regexp_extract({value_expr}, shape, {group_index}), NULL)"

    def extract_int(code: str) -> str:
        return f"try_cast({extract_field(code)} AS INT)"

    year = f"coalesce({extract_int('%Y')}, {EPOCH_DATE.year} + pmod({extract_int('%y')} - {EPOCH_DATE.year}, 100))"
    month_name = f"left(coalesce({extract_field('%B')}, {extract_field('%b')}), 3)"
    month_from_name = map_lookup(
        month_name, {name[:3]: number for number, name in enumerate(MONTHS, 1)}
    )
    month_start = (
        f"make_date({year}, coalesce({extract_int('%m')}, {month_from_name}, 12), 1)"
    )
    return f"""coalesce(
        unix_date(make_date({year}, 1, 1)) + {extract_int("%j")} - 1,
        unix_date({month_start}) + {extract_int("%d")} - 1,
        unix_date(last_day({month_start})))"""
