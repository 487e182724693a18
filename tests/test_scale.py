"""Query plan checks for scalability problems that small datasets would not reveal."""

import pytest

from rowmint import ColumnSpec, RowmintError, TableSpec, generate_table, numbered_rows
from rowmint.audits.against_specs import check_files, null_rates
from rowmint.cli import get_builtin_queries
from rowmint.jobs.requests import RequestDesk
from rowmint.learning.features import build_value_examples
from rowmint.plans.requests import (
    aggregate_folder_load,
    plan_requests,
    build_spec_orders,
)
from rowmint.queries import sinks, staged
from rowmint.queries.specs import generate_spec_tables_with_options
from rowmint.session import CELLS_PER_TASK, ensure_min_partitions, estimate_task_count
from rowmint.sinks import tables as table_sinks
from rowmint.sinks.stores import store
from rowmint.sources.files import explode_file_cells, parse_files
from rowmint.sources.specs import parse_specs, parse_valid_specs
from rowmint.sources.tables import read_table
from rowmint.streaming.batches import for_each_batch
from tests.helpers import get_executed_plan, settings
from tests.odd_tables import make_spec_json

# A spec cannot request zero rows, and an empty vocabulary or parent table cannot be sampled.
QUERIES_REQUIRING_ROWS = (
    "export_spec_table",
    "export_wide_table",
    "export_typed_table",
    "export_added_locales",
    "gen_from_spec",
)
QUERIES_REQUIRING_ROWS += ("run_job", "gen_from_vocabulary", "gen_foreign_keys")

# Simulate a large table with a few megabytes by disabling broadcast joins and lowering the skew threshold.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def test_trillion_row_plan_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, catalog
):
    columns = (ColumnSpec("name", "name"), ColumnSpec("day", "date"))
    plan = get_executed_plan(
        generate_table(spark, TableSpec(10**12, columns), catalog).select("name")
    )
    assert f"splits={2 * 10**12 // CELLS_PER_TASK}" in plan
    assert not any(
        node in plan for node in ("Exchange", "Python", "Arrow", "date_from_unix_date")
    )


def test_row_numbers_do_not_overflow_at_32_bits(spark):
    assert numbered_rows(spark, 2**32 + 2, 4096).tail(1)[0].row_no == 2**32 + 1


def test_task_count_scales_with_output_size(spark):
    assert estimate_task_count(spark, 0) == 1
    assert estimate_task_count(spark, 1000 * CELLS_PER_TASK) == 1000


def test_scans_with_enough_partitions_are_not_shuffled(spark):
    assert "Exchange" not in get_executed_plan(
        ensure_min_partitions(spark.range(0, 10_000, 1, 1000))
    )


def test_filters_do_not_duplicate_parse_expressions(spark, data_dir, catalog):
    specs = parse_valid_specs(
        read_table(spark, data_dir, "spec_files"), catalog
    ).filter("size(columns) > 1")
    assert (
        get_executed_plan(specs.selectExpr("inline(columns)")).count(
            "regexp_replace(body"
        )
        == 1
    )
    files = parse_files(read_table(spark, data_dir, "folder_files")).filter(
        "intact AND row_count > 0"
    )
    assert (
        get_executed_plan(explode_file_cells(files, "file_id")).count("from_json") == 1
    )


def test_codegen_for_cells_with_options_stays_under_jit_method_size_limit(
    spark, data_dir
):
    with settings(
        spark,
        {
            "spark.sql.codegen.hugeMethodLimit": "65535",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = (
            generate_spec_tables_with_options(spark, data_dir)
            ._jdf.queryExecution()
            .executedPlan()
        )
        stages = (
            spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(
                plan
            )
        )
    assert (
        0
        < max(
            stages.apply(index)._3().maxMethodCodeSize()
            for index in range(stages.size())
        )
        < 8000
    )


def test_cell_limit_is_pushed_down_to_scan(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThanOrEqual(row_id" in get_executed_plan(
            staged.limit_cells(spark, data_dir)
        )


@pytest.mark.parametrize("job", ["folder load", "file check", "null rates"])
def test_hot_spec_key_triggers_skew_join(spark, catalog, job):
    path_expr = "concat('s3://b/', IF(id % 3 = 0, 0, id % 500), '.json') AS config_file"
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", path_expr, "string(id % 7) AS output_loc"
    )
    requests = skewed_df.selectExpr("*", "id AS request_id", "'MAIN' AS called_from")
    content_expr = r"printf('a\r\n%d\r\n', id) AS content"
    files = skewed_df.selectExpr(
        "*", "id AS file_id", "concat(id, '.csv') AS file_name", content_expr
    )
    raw_specs = spark.createDataFrame(
        [
            (spec_id, f"s3://b/{spec_id}.json", make_spec_json([("a", "name")]))
            for spec_id in range(500)
        ],
        "spec_id BIGINT, config_file STRING, body STRING",
    )
    with settings(spark, LARGE_SCALE_CONFIG):
        if job == "folder load":
            result = aggregate_folder_load(
                plan_requests(
                    requests, build_spec_orders(parse_specs(raw_specs, catalog))
                )
            )
        else:
            result = (check_files if job == "file check" else null_rates)(
                files, parse_valid_specs(raw_specs, catalog)
            )
        result.collect()
    assert "skew=true" in get_executed_plan(result)


@pytest.fixture
def staged_plans(monkeypatch):
    """Capture the physical plan of each DataFrame passed to `stage_files`."""
    plans, stage_files = [], table_sinks.stage_files

    def capture_plan(records, *args, **kwargs):
        plans.append(get_executed_plan(records))
        return stage_files(records, *args, **kwargs)

    monkeypatch.setattr(table_sinks, "stage_files", capture_plan)
    return plans


def test_delivery_shuffles_once_and_xml_scans_once(spark, data_dir, staged_plans):
    sinks.deliver_staged_rows(spark, data_dir)
    sinks.sink_xml(spark, data_dir)
    delivery_plan, xml_plan = staged_plans
    assert delivery_plan.count("Exchange") == 1 and xml_plan.count("FileScan") == 1


def get_node_input_columns(df, node_name):
    """Return the input column names of each physical plan node named `node_name`."""

    def walk(node):
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == node_name:
            yield set(children[0].schema().fieldNames())
        for child in children:
            yield from walk(child)

    with settings(
        df.sparkSession, LARGE_SCALE_CONFIG | {"spark.sql.adaptive.enabled": "false"}
    ):
        return list(walk(df._jdf.queryExecution().executedPlan()))


def test_files_are_aggregated_before_joining_specs(spark, data_dir, catalog):
    files = read_table(spark, data_dir, "folder_files")
    specs = parse_valid_specs(read_table(spark, data_dir, "spec_files"), catalog)
    for result in (
        null_rates(files, specs),
        build_value_examples(files, specs, catalog),
    ):
        shuffled_columns = get_node_input_columns(result, "Exchange")
        assert shuffled_columns and not {"content", "cells", "values"} & set().union(
            *shuffled_columns
        )


@pytest.mark.parametrize(
    "query", [staged.approx_distinct_values, staged.approx_length_quantiles]
)
def test_approximate_aggregate_inputs_exclude_raw_text(spark, data_dir, query):
    input_columns = get_node_input_columns(
        query(spark, data_dir), "ObjectHashAggregate"
    )
    assert input_columns and "notes" not in set().union(*input_columns)


def test_micro_batch_distributes_hot_key_and_parses_only_referenced_specs(
    spark, catalog, tmp_path
):
    path_expr = "concat(IF(id % 3 = 0, 0, id % 50), '.json') AS config_file"
    requests = spark.range(6000).selectExpr(
        "id AS request_id", "'MAIN' AS called_from", path_expr, "'out' AS output_loc"
    )
    requests.write.parquet(str(tmp_path / "inbox"))
    raw_specs = spark.range(500).selectExpr(
        "concat(id, '.json') AS config_file",
        f"'{make_spec_json([('a', 'name')])}' AS body",
    )
    raw_specs = store(raw_specs, str(tmp_path / "specs"))
    processor = RequestDesk(
        raw_specs, catalog, str(tmp_path / "files"), str(tmp_path / "state")
    )
    captured = {}

    def inspect_batch(batch_df, batch_id):
        planned = processor.plan_batch(batch_df).selectExpr(
            "config_file", "spark_partition_id() AS task", "rows"
        )
        captured["tasks"] = {
            row.task for row in planned.collect() if row.config_file == "0.json"
        }
        captured["plan"] = get_executed_plan(planned)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stream = (
            spark.readStream.schema(requests.schema)
            .parquet(f"{tmp_path}/inbox")
            .dropDuplicates(["request_id"])
        )
        for_each_batch(stream, str(tmp_path / "checkpoint"), inspect_batch).trigger(
            availableNow=True
        ).start().awaitTermination()
    assert len(captured["tasks"]) == 4 and "SortMergeJoin" in captured["plan"]
    assert captured["plan"].index("regexp_replace(body") < captured["plan"].index(
        "LeftSemi"
    )


@pytest.mark.parametrize("name", QUERIES_REQUIRING_ROWS)
def test_queries_requiring_rows_raise_on_empty_input(spark, empty, name):
    with pytest.raises(RowmintError, match="num_rows|no word|no rows"):
        get_builtin_queries()[name](spark, empty.folder)


@pytest.mark.parametrize(
    "name",
    [name for name in get_builtin_queries() if name not in QUERIES_REQUIRING_ROWS],
)
def test_queries_handle_empty_input_and_avoid_cross_joins(spark, empty, name):
    result = get_builtin_queries()[name](spark, empty.folder)
    assert not any(
        node in get_executed_plan(result)
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert result.count() == 0
