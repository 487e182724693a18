"""Command-line interface for `python -m rowmint` and spark-submit."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from rowmint.functions.draws import DEFAULT_SEED
from rowmint.jobs.export import run_job
from rowmint.jobs.requests import RequestDesk
from rowmint.plans.requests import DEFAULT_FOLDER, STATUS_SUCCESS
from rowmint.queries import (
    exports,
    files,
    generators,
    learning,
    requests,
    sinks,
    specs,
    staged,
    streams,
)
from rowmint.queries.inputs import load_raw_specs_and_catalog, load_vocabularies
from rowmint.session import build_session
from rowmint.sources.catalog import read_catalog
from rowmint.sources.open_catalog import starter_catalog, with_starter_packs
from rowmint.sources.tables import SCHEMAS, read_table
from rowmint.streaming.batches import start
from rowmint.streaming.deliveries import deliver_row_stream, serve_request_stream
from rowmint.streaming.tables import CurrentSpecs, FolderTotals

_QUERY_MODULES = (
    exports,
    requests,
    specs,
    generators,
    staged,
    sinks,
    files,
    streams,
    learning,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    return options.run(options)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in `rowmint.queries`, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowmint", description="Generate made-up tables with Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    export = subparsers.add_parser(
        "export", help="generate the table of a JSON spec and deliver it to a folder"
    )
    export.add_argument("config_file", help="the spec's path, ending in .json")
    export.add_argument(
        "output_loc",
        nargs="?",
        default=DEFAULT_FOLDER,
        help="the folder to add the files to",
    )
    export.add_argument(
        "--packs",
        help="a folder with the catalog and locale tables, to use before the starter packs",
    )
    export.add_argument(
        "--vocabularies", help="a folder with vocabulary_words, for names and places"
    )
    export.add_argument(
        "--seed",
        type=int,
        help="repeat the rows of an earlier run (default: fresh rows)",
    )
    export.add_argument(
        "--compat", action="store_true", help="one plain file within the cell budget"
    )
    export.set_defaults(run=_export)

    serve = subparsers.add_parser(
        "serve", help="serve the requests that are not served yet; safe to run again"
    )
    serve.add_argument(
        "data_dir", help="the folder with job_requests, spec_files and the packs"
    )
    serve.add_argument(
        "root", help="the folder under which every output location gets its own"
    )
    serve.add_argument(
        "state", help="the folder that keeps the record of served requests"
    )
    serve.add_argument(
        "--instalments",
        type=int,
        help="how often to record progress (default: by the cells)",
    )
    serve.add_argument("--seed", type=int, default=DEFAULT_SEED)
    serve.set_defaults(run=_serve)

    follow = subparsers.add_parser(
        "follow",
        help="run a streaming job on the Parquet files that arrive in a folder",
    )
    follow.add_argument(
        "table", choices=["job_requests", "staged_rows", "spec_uploads", "folder_files"]
    )
    follow.add_argument(
        "inbox", help="the folder in which new rows of that table arrive"
    )
    follow.add_argument("data_dir", help="the folder with spec_files and the packs")
    follow.add_argument(
        "folder", help="the folder for the job's deliveries, tables and checkpoint"
    )
    follow.add_argument(
        "--once", action="store_true", help="stop when the inbox is worked off"
    )
    follow.add_argument(
        "--files-per-batch",
        type=int,
        default=200,
        help="the most files to take in at a time",
    )
    follow.set_defaults(run=_follow)

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="name",
        help="see the list command",
    )
    query.add_argument("data_dir", help="the folder with the Parquet tables")
    query.add_argument(
        "--save",
        metavar="FOLDER",
        help="store the result as Parquet instead of showing its start",
    )
    query.set_defaults(run=_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def _export(options: argparse.Namespace) -> int:
    spark = build_session()
    result = run_job(
        spark,
        options.config_file,
        options.output_loc,
        catalog=(
            with_starter_packs(read_catalog(spark, options.packs))
            if options.packs
            else starter_catalog()
        ),
        seed=options.seed,
        compat=options.compat,
        vocabularies=(
            load_vocabularies(spark, options.vocabularies)
            if options.vocabularies
            else None
        ),
    )
    print(json.dumps(asdict(result)))
    return int(result.status != STATUS_SUCCESS)


def _serve(options: argparse.Namespace) -> int:
    spark = build_session()
    processor = RequestDesk(
        *load_raw_specs_and_catalog(spark, options.data_dir),
        options.root,
        options.state,
        options.seed,
    )
    processor.serve_backlog(
        read_table(spark, options.data_dir, "job_requests"), options.instalments
    )
    processor.statuses().groupBy("status", "failure").count().orderBy(
        "status", "failure"
    ).show()
    return 0


def _follow(options: argparse.Namespace) -> int:
    spark, job_dir = build_session(), options.folder
    reader = spark.readStream.schema(SCHEMAS[options.table]).option(
        "maxFilesPerTrigger", options.files_per_batch
    )
    stream_df = reader.parquet(options.inbox)
    if options.table == "job_requests":
        processor = RequestDesk(
            *load_raw_specs_and_catalog(spark, options.data_dir),
            f"{job_dir}/files",
            f"{job_dir}/state",
        )
        writer = serve_request_stream(stream_df, processor, f"{job_dir}/checkpoint")
    elif options.table == "staged_rows":
        writer = deliver_row_stream(
            stream_df, f"{job_dir}/files", f"{job_dir}/checkpoint"
        )
    elif options.table == "spec_uploads":
        current_specs = CurrentSpecs(
            spark, job_dir, read_catalog(spark, options.data_dir)
        )
        current_specs.start_from(read_table(spark, options.data_dir, "spec_files"))
        writer = current_specs.follow(stream_df)
    else:
        writer = FolderTotals(spark, job_dir).follow(stream_df)
    start(
        spark, writer.trigger(availableNow=True) if options.once else writer
    ).awaitTermination()
    return 0


def _query(options: argparse.Namespace) -> int:
    result_df = get_builtin_queries()[options.name](build_session(), options.data_dir)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=60)
    return 0


def _list(_: argparse.Namespace) -> int:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in get_builtin_queries().items()
    }
    print("\n".join(f"{name:36}{summary}" for name, summary in summaries.items()))
    return 0
