"""Tests for methods and locales that are not in the stored catalog."""

import re
import unicodedata
from collections import Counter
from ipaddress import ip_address, ip_network

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowmint import (
    ColumnSpec,
    PackError,
    TableSpec,
    extended,
    generate_table,
    read_catalog,
)
from rowmint.jobs.spec_tables import generate_full_tables
from rowmint.queries.generators import gen_uncatalogued_methods
from rowmint.queries.specs import gen_open_catalog, validate_specs
from rowmint.sinks import stores
from rowmint.sources import catalog as catalogs
from rowmint.sources.open_catalog import parse_pack, starter_catalog, with_starter_packs
from tests.helpers import (
    assert_uniform,
    assert_same_rows,
    collect_columns,
    collect_rows,
)
from tests.odd_tables import make_spec_json

SWEDISH_PACK = """
[words]
last_name = "Lindström|Åberg"

[patterns]
desk = { "{last_name} #" = 1 }
"""


def create_specs_df(spark, bodies):
    rows = [(spec_id, f"{spec_id}.json", body) for spec_id, body in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "spec_id BIGINT, config_file STRING, body STRING"
    )


@pytest.mark.parametrize("beside_stored", [False, True])
def test_starter_packs_support_every_method_in_every_locale(
    spark, catalog, tmp_path, beside_stored
):
    open_catalog = with_starter_packs(catalog) if beside_stored else starter_catalog()
    assert set(catalog.string_methods) < set(open_catalog.string_methods) and set(
        catalog.locales
    ) < set(open_catalog.locales)
    bodies = [
        make_spec_json(
            [(name, name) for name in open_catalog.string_methods], 20, locale=locale
        )
        for locale in open_catalog.locales
    ]
    generate_full_tables(create_specs_df(spark, bodies), open_catalog, str(tmp_path))
    values = collect_rows(spark.read.parquet(str(tmp_path / "cells")).select("value"))
    assert len(values) == 20 * len(bodies) * len(open_catalog.string_methods)
    assert all(value and "{" not in value for (value,) in values)


def test_supports_custom_locales_patterns_and_builders(spark, catalog, tmp_path):
    custom_catalog = extended(
        catalog,
        parse_pack("sv_SE", SWEDISH_PACK),
        {"die": lambda cell: f"string(1 + {cell.below(0, 6)})"},
    )
    patterns = {
        "desk": "(Lindström|Åberg) [0-9]",
        "die": "[1-6]",
        "name": ".+ (Lindström|Åberg).*",
    }
    df = generate_table(
        spark,
        TableSpec(50, tuple(ColumnSpec(name, name) for name in patterns), "sv_SE"),
        custom_catalog,
    )
    assert all(
        re.fullmatch(patterns[name], row[name])
        for row in df.collect()
        for name in patterns
    )

    specs = create_specs_df(
        spark, [make_spec_json([(name, name) for name in patterns], locale="sv-se")]
    )
    generate_full_tables(specs, custom_catalog, str(tmp_path))
    cells = spark.read.parquet(str(tmp_path / "cells")).collect()
    assert len(cells) == 9 and all(
        re.fullmatch(patterns[cell.method_name], cell.value) for cell in cells
    )
    with pytest.raises(PackError, match="desk"):
        generate_table(
            spark, TableSpec(1, (ColumnSpec("desk", "desk"),), "de_DE"), custom_catalog
        )


def test_unsupported_specs_are_quarantined_without_fallback(spark, catalog, tmp_path):
    requested = [
        ("de-at", "email"),
        ("IT_it", "hexify"),
        ("de_CH", "name"),
        ("xx_YY", "name"),
        ("en_US", "adress"),
    ]
    requested += [("en_US", "phone"), ("en_US", "boolean")]
    bodies = [
        make_spec_json([("a", method)], 2, locale=locale)
        for locale, method in requested
    ]
    bodies += [
        "{",
        make_spec_json([("a", "year")], 150_000),
        make_spec_json([("a", "year")], 200_001),
    ]
    report = generate_full_tables(
        create_specs_df(spark, bodies),
        with_starter_packs(catalog),
        str(tmp_path),
        200_000,
    )
    results = report.orderBy("spec_id").select(
        "rows_asked", "rows_made", "refusal", "unknown", "suggestions"
    )
    assert collect_rows(results) == [
        (2, 2, None, None, None),
        (2, 2, None, None, None),
        (2, 0, "locale", "de_CH", "de_DE"),
        (2, 0, "locale", "xx_YY", None),
        (2, 0, "method", "adress", "address"),
        (2, 0, "method", "phone", "phone_number"),
        (2, 0, "method", "boolean", None),
        (None, 0, "json", None, None),
        (150_000, 150_000, None, None, None),
        (200_001, 0, "size", None, None),
    ]
    quarantined = spark.read.parquet(str(tmp_path / "specs/shelf=quarantine")).select(
        "body"
    )
    assert_same_rows(quarantined, [[body] for body in (*bodies[2:8], bodies[9])])


@pytest.mark.parametrize(
    "locale, script",
    [
        ("zh_CN", "CJK"),
        ("ru_RU", "CYRILLIC"),
        ("hi_IN", "DEVANAGARI"),
        ("ko_KR", "HANGUL"),
    ],
)
def test_starter_packs_use_native_scripts(spark, locale, script):
    columns = tuple(ColumnSpec(name, name) for name in ("name", "address", "sentence"))
    rows = collect_rows(
        generate_table(spark, TableSpec(2000, columns, locale), starter_catalog())
    )
    assert {
        unicodedata.name(char).split()[0] for char in set(str(rows)) if char.isalpha()
    } == {script}
    assert len({name for name, *_ in rows}) > 1300


def test_open_catalog_report_covers_every_spec(spark, tables):
    report = gen_open_catalog(spark, tables.folder).collect()
    assert {row.spec_id for row in report} == {
        row["spec_id"] for row in tables.rows("spec_files")
    }
    assert all(
        row.rows_made == (0 if row.refusal else row.rows_asked) for row in report
    )
    column_counts = Counter(row.spec_id for row in report if row.refusal is None)
    oversized_ids = {row.spec_id for row in report if row.refusal == "size"}
    assert all(
        column_counts[spec_id] == len(spec.methods_by_name)
        for spec_id, spec in tables.specs.items()
        if spec_id not in oversized_ids
    )


def test_stored_cells_compress_to_under_half_of_raw_size(spark, catalog, tmp_path):
    body = make_spec_json(
        [(name, name) for name in ("sentence", "date", "url", "ipv4")], 50_000
    )
    generate_full_tables(create_specs_df(spark, [body]), catalog, str(tmp_path))
    cells = pq.read_table(tmp_path / "cells")
    assert Counter(cells["row_no"].to_pylist()) == dict.fromkeys(range(1, 50_001), 4)
    raw_bytes = "".join(cells["value"].to_pylist()).encode()
    assert (
        sum(path.stat().st_size for path in (tmp_path / "cells").glob("*.parquet"))
        < len(raw_bytes) / 2
    )


def test_cell_files_are_capped_and_scanned_one_per_task(
    spark, catalog, tmp_path, monkeypatch
):
    monkeypatch.setitem(stores._CELL_WRITE_OPTIONS, "maxRecordsPerFile", "7000")
    bodies = [
        make_spec_json([("a", "name"), ("b", "city")], 60_000, locale="de_DE"),
        make_spec_json([("a", "name")], 7, locale="ja_JP"),
    ]
    report = generate_full_tables(
        create_specs_df(spark, bodies), catalog, str(tmp_path)
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "cells").glob("*.parquet")
    ]
    tracker = spark.sparkContext.statusTracker()
    scan_stage = tracker.getStageInfo(
        min(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)
    )
    assert max(rows_per_file) == 7000 and scan_stage.numTasks == len(rows_per_file)

    cells_by_column = spark.read.parquet(str(tmp_path / "cells")).groupBy(
        "spec_id", "col_no"
    )
    expected = collect_rows(cells_by_column.agg(F.count("value"), F.min("value")))
    assert_same_rows(
        report.select("spec_id", "col_no", "rows_made", "least_value"), expected
    )


def test_uncatalogued_methods(spark, stored):
    columns = collect_columns(gen_uncatalogued_methods(spark, stored.folder))
    char_classes = ("[a-z]", "[A-Z]", "[0-9]", "[!@#$%^&*()_+]")
    for password in columns["password"]:
        assert re.fullmatch(f"({'|'.join(char_classes)}){{10}}", password) and all(
            re.search(char_class, password) for char_class in char_classes
        )
    private_networks = [
        ip_network(cidr) for cidr in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")
    ]
    reserved_networks = map(
        ip_network,
        ("0.0.0.0/8", "100.64.0.0/10", "127.0.0.0/8", "169.254.0.0/16", "224.0.0.0/3"),
    )
    non_public_networks = [*private_networks, *reserved_networks]
    assert all(
        any(ip_address(address) in network for network in private_networks)
        for address in columns["ipv4_private"]
    )
    assert not any(
        ip_address(address) in network
        for network in non_public_networks
        for address in columns["ipv4_public"]
    )
    for name in ("password", "ipv4_private", "ipv4_public"):
        assert len(set(columns[name])) > 0.99 * len(columns[name])

    users, _, domains = zip(*(email.partition("@") for email in columns["safe_email"]))
    assert all(stored.chance("en_US", "user_name", user) for user in users[:300])
    assert_uniform(domains, ["example.com", "example.net", "example.org"])
    months = (f"{month:02}/{year}" for month in range(1, 13) for year in range(25, 35))
    assert_uniform(columns["credit_card_expire"], months)
    for name, min_distinct in (("credit_card_provider", 8), ("currency_name", 50)):
        assert len(set(columns[name])) >= min_distinct
        assert_uniform(columns[name], set(columns[name]))
    assert_uniform(columns["prefix_male"], ["Mr.", "Dr."])
    assert_uniform(columns["prefix_female"], ["Mrs.", "Ms.", "Miss", "Dr."])
    assert_uniform(",".join(columns["rgb_color"]).split(","), map(str, range(256)))
    assert_uniform(columns["am_pm"], ["AM", "PM"])
    assert_uniform("".join(columns["hexify"]), "0123456789abcdef")
    assert {len(value) for value in columns["hexify"]} == {4}


def test_rejects_packs_over_row_limit(spark, data_dir, monkeypatch):
    monkeypatch.setattr(catalogs, "MAX_PACK_ROWS", 1000)
    with pytest.raises(PackError):
        read_catalog(spark, data_dir)
    assert validate_specs(spark, data_dir).filter("failed_check IS NULL").count() > 0
