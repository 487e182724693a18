"""Queries that generate columns for each family of generator methods, keyed by source table rows."""

from pyspark.sql import DataFrame, SparkSession

from rowmint.functions.draws import DEFAULT_SEED, cell_seed
from rowmint.functions.sql import is_in, json_literal, literal
from rowmint.operators.columns import ColumnSpec, numbered_rows, with_generated
from rowmint.operators.foreign_keys import ForeignKey, with_foreign_keys
from rowmint.operators.shaping import flatten_newlines
from rowmint.operators.unique import unique_values
from rowmint.operators.vocabulary import with_drawn
from rowmint.queries.inputs import (
    read_distinct_staged_rows,
    read_repartitioned_table,
    load_vocabularies,
)
from rowmint.session import ensure_min_partitions, estimate_task_count
from rowmint.sinks.stores import store, store_with_quarantine
from rowmint.sources.catalog import DEFAULT_LOCALE, Catalog, read_catalog
from rowmint.sources.open_catalog import starter_catalog, with_starter_packs
from rowmint.sources.tables import read_table
from rowmint.storage import new_scratch_dir

_KEY_COLUMNS = {"customer": "c_custkey", "orders": "o_orderkey"}


def gen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a base table of numbered rows with the same row count as lineitem."""
    return numbered_rows(spark, read_table(spark, data_dir, "lineitem").count())


def gen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add generated manager, deputy, office and id columns to the staged rows."""
    columns = _build_column_specs(
        manager="name", deputy="name", office="city", id="uuid4"
    )
    return with_generated(
        read_table(spark, data_dir, "staged_rows"),
        columns,
        read_catalog(spark, data_dir),
        "row_id",
    )


def gen_locale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate values in each staged row's locale, quarantining rows that have no locale pack."""
    catalog = read_catalog(spark, data_dir)
    df = read_distinct_staged_rows(spark, data_dir, "locale").fillna(
        {"locale": DEFAULT_LOCALE}
    )
    df = store_with_quarantine(
        df, new_scratch_dir(spark, "locales"), f"NOT {is_in('locale', catalog.locales)}"
    )
    columns = _build_column_specs(
        "company", "street_address", "postcode", "country", "license_plate"
    )
    accepted = ensure_min_partitions(df.filter("shelf = 'accepted'").drop("shelf"))
    return with_generated(
        accepted, columns, catalog, ["locale", "row_id"], locale_column="locale"
    )


def gen_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate columns with method options: date/time formats, end dates, an email domain, URL schemes and a mask."""
    columns = [
        ColumnSpec(
            "born", "date", "pattern='%d-%m-%Y', end_datetime=datetime.date(2000, 1, 1)"
        ),
        ColumnSpec(
            "joined",
            "date",
            "pattern='%A, %d %B %Y', end_datetime=datetime.date(1970, 3, 1)",
        ),
        ColumnSpec("opens_at", "time", "pattern='%I:%M %p'"),
        ColumnSpec("work_email", "email", "domain='staff.example'"),
        ColumnSpec("secure_url", "url", "schemes=['https']"),
        ColumnSpec("sku", "bothify", "text='??-####'"),
    ]
    return _generate_for_table(spark, data_dir, "customer", columns)


def gen_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a full name per customer, some with a prefix or suffix."""
    return _generate_for_table(spark, data_dir, "customer", _build_column_specs("name"))


def gen_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an address per customer, as both a multiline label and a single line."""
    labels = _generate_for_table(
        spark, data_dir, "customer", _build_column_specs(label="address")
    )
    return flatten_newlines(labels.selectExpr("*", "label AS address"), ["address"])


def gen_phone_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a phone number per customer and locale."""
    return _generate_for_all_locales(spark, data_dir, "phone_number")


def gen_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a date per order, sampled uniformly from 1970 through 2024."""
    return _generate_for_table(
        spark,
        data_dir,
        "orders",
        _build_column_specs(date_text="date"),
        starter_catalog(),
    )


def gen_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an ASCII email address per customer and locale."""
    return _generate_for_all_locales(spark, data_dir, "email")


def gen_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a website URL per customer."""
    return _generate_for_table(spark, data_dir, "customer", _build_column_specs("url"))


def gen_person_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate name components as independent columns."""
    columns = _build_column_specs(
        "first_name",
        "first_name_female",
        "first_name_male",
        "last_name",
        "prefix",
        "suffix",
    )
    return _generate_for_table(spark, data_dir, "customer", columns)


def gen_address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate address components as independent columns."""
    columns = _build_column_specs(
        "building_number",
        "street_name",
        "street_address",
        "city",
        "state",
        "postcode",
        "country",
        "country_code",
    )
    return _generate_for_table(spark, data_dir, "customer", columns)


def gen_internet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate usernames, domains, URIs, slugs, IP and MAC addresses, and user agents."""
    columns = _build_column_specs(
        "user_name",
        "domain_name",
        "uri",
        "slug",
        "ipv4",
        "ipv6",
        "mac_address",
        "user_agent",
    )
    return _generate_for_table(spark, data_dir, "orders", columns)


def gen_time_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate times, timestamps, calendar fields and time zone names as strings."""
    columns = _build_column_specs(
        "iso8601",
        "year",
        "month",
        "month_name",
        "day_of_month",
        "day_of_week",
        "timezone",
    )
    return _generate_for_table(
        spark, data_dir, "orders", _build_column_specs(time_of_day="time") + columns
    )


def gen_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate company names, legal suffixes, slogans and job titles."""
    return _generate_for_table(
        spark,
        data_dir,
        "customer",
        _build_column_specs("company", "company_suffix", "catch_phrase", "job"),
    )


def gen_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate placeholder words, sentences, paragraphs and text."""
    return _generate_for_table(
        spark,
        data_dir,
        "orders",
        _build_column_specs("word", "sentence", "paragraph", "text"),
    )


def gen_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate unique UUIDs and hashes, along with national IDs, license plates and mask-based codes."""
    columns = _build_column_specs(
        "uuid4",
        "md5",
        "sha1",
        "sha256",
        "ssn",
        "license_plate",
        "numerify",
        "lexify",
        "bothify",
    )
    return _generate_for_table(spark, data_dir, "orders", columns)


def gen_check_digit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate credit card numbers, IBANs, EANs and ISBNs with valid check digits."""
    columns = _build_column_specs(
        "credit_card_number", "iban", "ean8", "ean13", "isbn10", "isbn13"
    )
    return _generate_for_table(spark, data_dir, "orders", columns, starter_catalog())


def gen_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate colors, currency and language codes, file names and extensions, and MIME types."""
    columns = _build_column_specs(
        "color_name",
        "hex_color",
        "currency_code",
        "language_code",
        "file_name",
        "file_extension",
        "mime_type",
    )
    return _generate_for_table(spark, data_dir, "orders", columns)


def gen_related_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer and order tables whose synthetic attributes are consistent per customer key, without a join."""
    catalog = read_catalog(spark, data_dir)
    scratch_dir = new_scratch_dir(spark, "related-tables")

    def generate_and_store(table_name: str, customer_key: str) -> DataFrame:
        keys = read_repartitioned_table(spark, data_dir, table_name).selectExpr(
            f"{_KEY_COLUMNS[table_name]} AS row_key", f"{customer_key} AS custkey"
        )
        generated = with_generated(
            keys, _build_column_specs("name", "email", "city"), catalog, "custkey"
        )
        return store(generated, f"{scratch_dir}/{table_name}").selectExpr(
            f"'{table_name}' AS table_name", "*"
        )

    return generate_and_store("customer", "c_custkey").union(
        generate_and_store("orders", "o_custkey")
    )


def gen_unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a unique email address per order and return it alongside the initial candidate."""
    orders = read_repartitioned_table(spark, data_dir, "orders")
    catalog = read_catalog(spark, data_dir)
    return unique_values(orders, "o_orderkey", "email", catalog).withColumnRenamed(
        "value", "email"
    )


def gen_from_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample an email domain per order, weighted by frequency in the staged emails, for any vocabulary size."""
    emails = read_table(spark, data_dir, "staged_rows").filter(
        "contains(email_id, '@')"
    )
    domains = emails.selectExpr(
        "substring_index(email_id, '@', -1) AS word", "1 AS weight"
    )
    return with_drawn(
        read_table(spark, data_dir, "orders").select("o_orderkey"),
        "mail_domain",
        domains,
        "o_orderkey",
    )


def gen_from_large_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one word by weight per customer and user vocabulary, and return it with its normalized weight."""
    vocabularies = load_vocabularies(spark, data_dir)
    vocabulary_keys = [
        {"locale": locale, "kind": kind} for locale, kind in vocabularies.names
    ]
    sample_requests = read_repartitioned_table(spark, data_dir, "customer").selectExpr(
        "c_custkey AS wish",
        f"inline({json_literal(vocabulary_keys, 'ARRAY<STRUCT<locale STRING, kind STRING>>')})",
    )
    seed = cell_seed(DEFAULT_SEED, "word", "locale", "kind", "wish")
    return vocabularies.draw(
        sample_requests.selectExpr("*", f"{seed} AS seed")
    ).withColumnRenamed("wish", "c_custkey")


def gen_uncatalogued_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use starter packs for methods missing from the stored catalog: passwords, card details, IPs, colors, etc."""
    columns = _build_column_specs(
        *(
            "password",
            "ipv4_private",
            "ipv4_public",
            "safe_email",
            "credit_card_expire",
            "credit_card_provider",
        ),
        *(
            "currency_name",
            "prefix_male",
            "prefix_female",
            "rgb_color",
            "am_pm",
            "hexify",
        ),
    )
    return _generate_for_table(
        spark,
        data_dir,
        "orders",
        columns,
        with_starter_packs(read_catalog(spark, data_dir)),
    )


def gen_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a lineitem-sized table with order, part and supplier foreign keys, each with its own skew."""
    foreign_keys = [
        ForeignKey(
            "orderkey", read_table(spark, data_dir, "orders"), "o_orderkey", skew=0.5
        ),
        ForeignKey(
            "partkey", read_table(spark, data_dir, "part"), "p_partkey", skew=1.2
        ),
        ForeignKey("suppkey", read_table(spark, data_dir, "supplier"), "s_suppkey"),
    ]
    row_count = read_table(spark, data_dir, "lineitem").count()
    base_rows = numbered_rows(
        spark, row_count, estimate_task_count(spark, row_count * len(foreign_keys))
    ).selectExpr("row_no + 1 AS row_no")
    child_rows = with_foreign_keys(base_rows, foreign_keys, "row_no")
    return with_generated(
        child_rows,
        _build_column_specs(recipient="name"),
        read_catalog(spark, data_dir),
        "row_no",
    )


def _build_column_specs(*methods: str, **methods_by_column: str) -> list[ColumnSpec]:
    return [
        ColumnSpec(name, method)
        for name, method in (*zip(methods, methods), *methods_by_column.items())
    ]


def _generate_for_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: list[ColumnSpec],
    catalog: Catalog | None = None,
) -> DataFrame:
    keys = read_repartitioned_table(spark, data_dir, table).select(_KEY_COLUMNS[table])
    return with_generated(
        keys, columns, catalog or read_catalog(spark, data_dir), _KEY_COLUMNS[table]
    )


def _generate_for_all_locales(
    spark: SparkSession, data_dir: str, method: str
) -> DataFrame:
    catalog = read_catalog(spark, data_dir)
    keys = read_repartitioned_table(spark, data_dir, "customer").selectExpr(
        "*", f"explode({literal(catalog.locales)}) AS locale"
    )
    return with_generated(
        keys,
        _build_column_specs(method),
        catalog,
        ["locale", "c_custkey"],
        locale_column="locale",
    )
