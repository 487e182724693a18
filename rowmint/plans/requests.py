"""Plan the outcome of each request. `requests_df` holds rows of job_requests, which may contain duplicates.

A single spec can account for a large share of all requests. Both sides of the request-to-spec join therefore come
directly from a shuffle on the path, which is the plan shape that adaptive query execution (AQE) needs to split a
skewed partition. Streaming queries run without AQE, so they salt the join instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.functions.budget import MAX_CELLS, over_budget_sql
from rowmint.functions.layouts import FORMATS
from rowmint.functions.locations import (
    extract_bucket,
    is_bare_bucket,
    is_remote,
    is_spec_path,
    extract_object_key,
)
from rowmint.functions.sql import first_matching_label, is_in, index_of
from rowmint.plans.specs import output_columns_expr, granted_rows_expr
from rowmint.sources.catalog import Catalog

HOSTED_CALLER = "LAMBDA"
DEFAULT_FOLDER = "."

STATUS_SUCCESS = 200
STATUS_FAILURE = 500

IS_HOSTED = f"called_from = '{HOSTED_CALLER}'"

_OUTPUT_FOLDER_EXPR = (
    f"IF({IS_HOSTED}, output_loc, coalesce(nullif(output_loc, ''), '{DEFAULT_FOLDER}'))"
)
_IS_LOCATION_INACCESSIBLE = (
    f"{IS_HOSTED} AND NOT ({is_remote('config_file')} AND {is_remote('output_loc')})"
)


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Return one row per distinct request."""
    return requests_df.select(
        "request_id", "called_from", "config_file", "output_loc"
    ).distinct()


def resolve_locations(requests_df: DataFrame) -> DataFrame:
    """Validate each request's config and output locations, and extract the bucket and key of remote ones."""
    is_rejected = f"{_IS_LOCATION_INACCESSIBLE} OR {is_bare_bucket('config_file')} OR {is_bare_bucket('output_loc')}"
    return deduplicate_requests(requests_df).selectExpr(
        "request_id",
        f"{is_spec_path('config_file')} AND NOT ({is_rejected}) AS accepted",
        f"{extract_bucket('config_file')} AS config_bucket",
        f"{extract_object_key('config_file')} AS config_key",
        f"{extract_bucket('output_loc')} AS output_bucket",
        f"{extract_object_key('output_loc')} AS output_key",
    )


def build_spec_orders(
    parsed_specs_df: DataFrame, max_cells: int = MAX_CELLS
) -> DataFrame:
    """Return one row per spec path with an `order` struct of generation parameters, which is NULL for invalid specs."""
    order_expr = f"""named_struct(
        'locale', locale,
        'output_format', output_format,
        'rows', {granted_rows_expr(max_cells)},
        'rows_asked', num_rows,
        'reduced', {over_budget_sql("size(columns)", "num_rows", max_cells)},
        'column_count', size(columns),
        'schema_digest', sha2(to_json(columns.column_name), 256),
        'columns', transform({output_columns_expr()}, c -> struct(c.col_no, c.column_name, c.method_name)))"""
    return parsed_specs_df.selectExpr(
        "config_file", f"IF(failed_check IS NULL, {order_expr}, NULL) AS order"
    )


def plan_requests(
    requests_df: DataFrame, orders_df: DataFrame, salt_count: int = 1
) -> DataFrame:
    """Return one row per request with its `folder` and either its `failure` or the fields of its spec's order.

    `failure` is the first that applies of: config (not a .json path), location (a hosted request outside the object
    store), missing (spec not found), spec (invalid spec) and bucket (the folder is a bare bucket). Requests for the
    same spec are spread over `salt_count` join keys, and its order is replicated only for the salts in use.
    """
    failure_expr = first_matching_label(
        {
            "config": f"NOT {is_spec_path('config_file')}",
            "location": _IS_LOCATION_INACCESSIBLE,
            "missing": "is_stored IS NULL",
            "spec": "order IS NULL",
            "bucket": is_bare_bucket("output_loc"),
        }
    )
    deduplicated_df = deduplicate_requests(requests_df)
    join_keys = ["config_file"]
    if salt_count > 1:
        salt = F.expr(f"pmod(xxhash64(request_id), {salt_count}) AS salt")
        deduplicated_df = deduplicated_df.select("*", salt)
        join_keys = [*join_keys, "salt"]
        orders_df = orders_df.join(
            requests_df.select("config_file", salt).distinct(), "config_file"
        )
    request_columns = ["request_id", "called_from", "config_file"]
    return (
        deduplicated_df.join(
            orders_df.selectExpr("*", "true AS is_stored"), join_keys, "left"
        )
        .selectExpr(
            *request_columns,
            f"{_OUTPUT_FOLDER_EXPR} AS folder",
            f"{failure_expr} AS failure",
            "order",
        )
        .selectExpr(
            *request_columns,
            "folder",
            "failure",
            "IF(failure IS NULL, order, NULL) AS order",
        )
        .selectExpr(*request_columns, "folder", "failure", "order.*")
    )


def aggregate_folder_load(planned_df: DataFrame) -> DataFrame:
    """Aggregate valid planned requests per folder: total runs, rows and cells, and distinct formats and schemas."""
    per_schema_df = (
        planned_df.filter("failure IS NULL")
        .groupBy("folder", "schema_digest")
        .agg(
            F.count("*").alias("runs"),
            F.sum("rows").alias("rows"),
            F.expr("sum(rows * column_count) AS cells"),
            F.expr(
                f"bit_or(shiftleft(1, {index_of('lower(output_format)', FORMATS)})) AS format_bits"
            ),
        )
    )
    return per_schema_df.groupBy("folder").agg(
        F.sum("runs").alias("runs"),
        F.sum("rows").alias("total_rows"),
        F.sum("cells").alias("total_cells"),
        F.expr("bit_count(bit_or(format_bits)) AS formats"),
        F.count("*").alias("schemas"),
    )


def unsupported_methods(
    parsed_specs_df: DataFrame, requests_df: DataFrame, catalog: Catalog
) -> DataFrame:
    """Count affected columns, specs and requests per unsupported method, for specs that fail only the method check."""
    unsupported_expr = f"filter(columns.method_name, name -> NOT {is_in('name', catalog.string_methods)})"
    failed_df = parsed_specs_df.filter("failed_check = 'method'").selectExpr(
        "config_file", f"{unsupported_expr} AS names"
    )
    request_counts_df = (
        requests_df.select("request_id", "config_file")
        .distinct()
        .groupBy("config_file")
        .count()
    )
    return (
        failed_df.join(request_counts_df, "config_file", "left")
        .selectExpr("names", "count", "explode(array_distinct(names)) AS method_name")
        .groupBy("method_name")
        .agg(
            F.expr(
                f"IF({is_in('method_name', catalog.methods)}, 'not_string', 'unknown') AS reason"
            ),
            F.expr(
                "sum(size(names) - size(array_remove(names, method_name))) AS column_count"
            ),
            F.count("*").alias("spec_count"),
            F.expr("coalesce(sum(count), 0) AS request_count"),
        )
    )
