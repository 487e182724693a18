"""Tests for the values, distributions and determinism of generated columns."""

import datetime
import ipaddress
import re
import string
import uuid
from collections import Counter, defaultdict, defaultdict
from itertools import product

import pytest

from rowmint import (
    ColumnSpec,
    ForeignKey,
    PackError,
    SpecError,
    TooFewValuesError,
    Vocabularies,
    extended,
    numbered_rows,
    unique_values,
    with_drawn,
    with_foreign_keys,
    with_generated,
)
from rowmint.functions.draws import Urn
from rowmint.operators import foreign_keys, vocabulary
from rowmint.queries import generators as queries
from rowmint.queries import rows_sql
from rowmint.sources.catalog import Entries
from rowmint.sources.tables import read_table
from tests.helpers import (
    assert_distribution,
    assert_uniform,
    assert_matches_sql,
    assert_count_near_expected,
    assert_same_rows,
    collect_columns,
    latest_scratch_dir,
    collect_rows,
    settings,
)

ALL_DAYS = [
    datetime.date(1970, 1, 1) + datetime.timedelta(days) for days in range(20_089)
]
VALUES_PARSED_PER_COLUMN = 1500


def generate_values(spark, catalog, method, rows=20_000, options="", **kwargs):
    columns = [ColumnSpec("v", method, options)]
    return collect_columns(
        with_generated(numbered_rows(spark, rows), columns, catalog, "row_no", **kwargs)
    )["v"]


def assert_method_values(tables, locale, method, values):
    pack = tables.pack(locale, method)
    if pack and not pack.are_patterns:
        assert_distribution(values, pack.shares)
    assert None not in values
    for value in values[:VALUES_PARSED_PER_COLUMN]:
        assert tables.is_method_value(locale, method, value), (method, value)


def test_numbered_rows(spark, tables):
    assert_matches_sql(
        queries.gen_rows(spark, tables.folder), tables, rows_sql.ROW_NUMBERS
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.gen_name,
        queries.gen_address,
        queries.gen_date,
        queries.gen_url,
        queries.gen_person_parts,
        queries.gen_address_parts,
        queries.gen_internet,
        queries.gen_time_strings,
        queries.gen_company,
        queries.gen_text,
        queries.gen_identifiers,
        queries.gen_check_digit_codes,
        queries.gen_categoricals,
    ],
)
def test_generates_valid_value_per_key_and_method(spark, tables, query):
    (key_column, keys), *columns = collect_columns(query(spark, tables.folder)).items()
    assert sorted(keys) == sorted(
        row[key_column]
        for row in tables.rows("customer" if key_column == "c_custkey" else "orders")
    )
    for name, values in columns:
        method = {"label": "address", "date_text": "date", "time_of_day": "time"}.get(
            name, name
        )
        assert_method_values(tables, "en_US", method, values)


def test_address_is_single_line_version_of_label(spark, data_dir):
    for _, label, address in collect_rows(queries.gen_address(spark, data_dir)):
        assert "\n" in label and address == label.replace("\n", " ")


@pytest.mark.parametrize(
    "query, method",
    [(queries.gen_phone_number, "phone_number"), (queries.gen_email, "email")],
)
def test_generates_valid_value_per_customer_and_locale(spark, stored, query, method):
    rows = collect_rows(query(spark, stored.folder))
    keys = [row["c_custkey"] for row in stored.rows("customer")]
    assert sorted(row[:2] for row in rows) == sorted(product(keys, stored.locales))
    for locale in stored.locales:
        assert_method_values(
            stored,
            locale,
            method,
            [value for _, row_locale, value in rows if row_locale == locale],
        )


def test_uses_per_row_locale_and_quarantines_unknown_locales(spark, tables):
    df = queries.gen_locale(spark, tables.folder)
    rows = collect_rows(df)
    locales = {
        key: "en_US" if row["locale"] is None else row["locale"]
        for key, row in tables.staged.items()
    }
    assert sorted(row[:2] for row in rows) == sorted(
        item for item in locales.items() if item[1] in tables.locales
    )
    for locale, (index, method) in product(
        tables.locales, list(enumerate(df.columns))[2:]
    ):
        assert_method_values(
            tables, locale, method, [row[index] for row in rows if row[1] == locale]
        )
    quarantined_df = spark.read.parquet(
        str(latest_scratch_dir(spark, "locales") / "shelf=quarantine")
    )
    assert_same_rows(
        quarantined_df,
        [item for item in locales.items() if item[1] not in tables.locales],
    )


@pytest.mark.parametrize(
    "locale, kind", [("en_US", "name"), ("en_GB", "address"), ("fr_FR", "phone_number")]
)
def test_patterns_are_sampled_by_weight(spark, stored, catalog, locale, kind):
    probabilities = stored.pack(locale, kind).shares
    values = generate_values(spark, catalog, kind, rows=4000, locale=locale)
    inferred_patterns = (
        max(
            probabilities,
            key=lambda pattern: stored.pattern_chance(locale, pattern, value),
        )
        for value in values
    )
    assert_distribution(inferred_patterns, probabilities)


def test_nested_patterns_match_expected_distribution(spark, catalog):
    packs = {
        ("en_US", "outer"): Entries.of(
            {"{inner}/{inner}": 3, "$%": 1}, are_patterns=True
        ),
        ("en_US", "inner"): Entries.of({"{leaf}": 2, "<{leaf}>": 1}, are_patterns=True),
        ("en_US", "leaf"): Entries.of(["never"]),
        ("de_DE", "leaf"): Entries.of(
            {"#?": 2_000_000_000, "": 1_000_000_000, "{leaf}'\\": 1_000_000_000}
        ),
    }
    leaves = {"#?": 1 / 2, "": 1 / 4, "{leaf}'\\": 1 / 4}
    templates = {"%s": 2 / 3, "<%s>": 1 / 3}
    inner = {
        template % leaf: templates[template] * leaves[leaf]
        for template, leaf in product(templates, leaves)
    }
    expected = {
        f"{left}/{right}": 3 / 4 * inner[left] * inner[right]
        for left, right in product(inner, inner)
    }
    expected |= {f"${digit}": 1 / 36 for digit in range(1, 10)}
    assert_distribution(
        generate_values(
            spark, extended(catalog, packs), "outer", 200_000, locale="de_DE"
        ),
        expected,
    )


def test_large_pattern_avoids_combinatorial_expansion(spark, catalog):
    packs = {
        ("en_US", "code"): Entries.of(["{bit}" * 24], are_patterns=True),
        ("en_US", "bit"): Entries.of({"0": 3, "1": 1}, are_patterns=True),
    }
    codes = generate_values(spark, extended(catalog, packs), "code")
    pair_probabilities = {"00": 9 / 16, "01": 3 / 16, "10": 3 / 16, "11": 1 / 16}
    for index in range(23):
        assert_distribution(
            (code[index : index + 2] for code in codes), pair_probabilities
        )


@pytest.mark.parametrize(
    "pattern, message", [("{loop}", "cycle"), ("{nothing}", "no pack")]
)
def test_rejects_invalid_packs(spark, catalog, pattern, message):
    with pytest.raises(PackError, match=message):
        generate_values(
            spark,
            extended(
                catalog, {("en_US", "loop"): Entries.of([pattern], are_patterns=True)}
            ),
            "loop",
        )


@pytest.mark.parametrize(
    "weights", [(1,), (5, 5, 5), (1, 2, 3, 94), (2**31 - 1, 1000), tuple(range(1, 200))]
)
def test_alias_table_preserves_weights(weights):
    pointers, outcomes = Urn(tuple(range(len(weights))), weights).alias_table
    probability_mass = Counter()
    for index, alias_weight in (divmod(pointer, 2**30) for pointer in pointers):
        probability_mass[outcomes[index]] += 1 - alias_weight / 2**30
        if alias_weight:
            probability_mass[outcomes[index + 1]] += alias_weight / 2**30
    for item, weight in enumerate(weights):
        assert probability_mass[item] / len(weights) == pytest.approx(
            weight / sum(weights), abs=1e-8
        )


def test_dates_and_times_are_sampled_uniformly(spark, data_dir):
    days = [
        datetime.date.fromisoformat(text)
        for _, text in collect_rows(queries.gen_date(spark, data_dir))
    ]
    for code in ("%Y", "%m", "%A"):
        assert_uniform(
            (day.strftime(code) for day in days),
            (day.strftime(code) for day in ALL_DAYS),
        )
    fields = collect_columns(queries.gen_time_strings(spark, data_dir))
    for name, code in dict(
        year="%Y", month="%m", month_name="%B", day_of_month="%d", day_of_week="%A"
    ).items():
        assert_uniform(fields[name], (day.strftime(code) for day in ALL_DAYS))
    assert_uniform((int(time[:2]) for time in fields["time_of_day"]), range(24))


def test_date_format_codes_match_strftime(spark, catalog):
    pattern = "%Y-%m-%d %H:%M:%S|%y %j %B %b %A %a %I%p"
    for value in generate_values(
        spark, catalog, "date", options=f"pattern='{pattern}'"
    ):
        assert (
            datetime.datetime.fromisoformat(value.partition("|")[0]).strftime(pattern)
            == value
        )


def test_applies_column_options(spark, stored):
    columns = collect_columns(queries.gen_params(spark, stored.folder))
    assert set(columns["born"]) <= {
        day.strftime("%d-%m-%Y") for day in ALL_DAYS if day.year < 2000
    }
    assert_uniform(
        columns["joined"], (day.strftime("%A, %d %B %Y") for day in ALL_DAYS[:59])
    )
    assert_uniform(
        (
            datetime.datetime.strptime(time, "%I:%M %p").hour
            for time in columns["opens_at"]
        ),
        range(24),
    )
    assert all(
        stored.pattern_chance("en_US", "{user_name}@staff.example", email)
        for email in columns["work_email"]
    )
    assert all(
        url.startswith("https://") and stored.chance("en_US", "url", url)
        for url in columns["secure_url"]
    )
    assert all(re.fullmatch("[A-Za-z]{2}-[0-9]{4}", sku) for sku in columns["sku"])


@pytest.mark.parametrize(
    "column",
    [
        ColumnSpec("ID", "name"),
        ColumnSpec("v", "nonsense"),
        ColumnSpec("v", "random_int"),
        ColumnSpec("v", "date", "pattern='%Q'"),
        ColumnSpec("v", "date", "layout='%Y'"),
        ColumnSpec("v", "date", "pattern=open('file')"),
        ColumnSpec("v", "name", null_percent="101"),
    ],
    ids=str,
)
def test_rejects_invalid_columns_before_execution(spark, catalog, column):
    with pytest.raises(SpecError):
        with_generated(spark.range(1), [column], catalog, "id")


def test_text_lengths_and_word_distribution(spark, stored):
    columns = collect_columns(queries.gen_text(spark, stored.folder))
    assert_uniform(
        (len(sentence.split(" ")) for sentence in columns["sentence"]), range(4, 9)
    )
    assert_uniform(
        (paragraph.count(".") for paragraph in columns["paragraph"]), range(2, 5)
    )
    assert max(map(len, columns["text"])) <= 200
    sentences = [
        sentence
        for paragraph in columns["paragraph"]
        for sentence in paragraph[:-1].split(". ")
    ]
    assert all(sentence == sentence.capitalize() for sentence in sentences)
    assert_uniform((len(sentence.split(" ")) for sentence in sentences), range(4, 9))

    probabilities = stored.pack("en_US", "word").shares
    words = " ".join(sentences).lower().split(" ")
    assert_distribution(words, probabilities)
    for lag in range(1, 12):
        repeat_count = sum(left == right for left, right in zip(words, words[lag:]))
        assert_count_near_expected(
            repeat_count, len(words), sum(p**2 for p in probabilities.values())
        )


def test_identifiers_are_unique_and_uniformly_distributed(spark, data_dir):
    columns = collect_columns(queries.gen_identifiers(spark, data_dir))
    assert {uuid.UUID(value).version for value in columns["uuid4"]} == {4}
    for name in ("uuid4", "md5", "sha1", "sha256"):
        assert len(set(columns[name])) == len(columns[name])
    for index in range(40):
        assert_uniform((value[index] for value in columns["sha1"]), "0123456789abcdef")
    assert_uniform(columns["numerify"], (f"{number:03}" for number in range(1000)))
    assert_uniform("".join(columns["lexify"]), string.ascii_letters)


def test_ip_addresses_are_valid(spark, catalog):
    for method, version in (("ipv4", 4), ("ipv6", 6)):
        assert {
            ipaddress.ip_address(value).version
            for value in generate_values(spark, catalog, method)
        } == {version}


def test_added_columns_preserve_input_rows_and_are_deterministic_per_key(spark, tables):
    df = queries.gen_columns(spark, tables.folder)
    assert_same_rows(
        df.select(df.columns[:11]), [row.values() for row in tables.rows("staged_rows")]
    )
    generated_rows = set(
        collect_rows(df.select("row_id", "manager", "deputy", "office", "id"))
    )
    assert (
        len(generated_rows)
        == len({row[-1] for row in generated_rows})
        == len(tables.staged)
    )
    assert (
        sum(manager == deputy for _, manager, deputy, _, _ in generated_rows)
        <= 5 + len(generated_rows) / 5000
    )


def test_values_depend_only_on_seed_column_and_key(spark, catalog):
    columns = [ColumnSpec("a", "address"), ColumnSpec("b", "iban", null_percent=30)]
    baseline = collect_rows(
        with_generated(numbered_rows(spark, 500, 1), columns, catalog, "row_no")
    )
    other_keys_df = numbered_rows(spark, 900, 7).selectExpr("int(row_no) AS k")
    regenerated_df = with_generated(
        other_keys_df, [ColumnSpec("c", "name"), *reversed(columns)], catalog, "k"
    )
    assert_same_rows(regenerated_df.filter("k < 500").select("k", "a", "b"), baseline)
    assert not set(baseline) & set(
        collect_rows(
            with_generated(
                numbered_rows(spark, 500), columns, catalog, "row_no", seed=1
            )
        )
    )


def test_columns_and_adjacent_rows_are_independent(spark, catalog):
    columns = [ColumnSpec(name, "numerify", "text='#'") for name in "ab"]
    rows = sorted(
        collect_rows(
            with_generated(numbered_rows(spark, 200_000), columns, catalog, "row_no")
        )
    )
    triples = (
        a + b + next_a for (_, a, b), (_, next_a, _) in zip(rows[::2], rows[1::2])
    )
    assert_uniform(triples, (f"{number:03}" for number in range(1000)))


def test_related_tables_have_consistent_values_per_join_key(spark, tables):
    rows = collect_rows(queries.gen_related_tables(spark, tables.folder))
    expected = [
        ("customer", row["c_custkey"], row["c_custkey"])
        for row in tables.rows("customer")
    ]
    expected += [
        ("orders", row["o_orderkey"], row["o_custkey"]) for row in tables.rows("orders")
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)
    customer_records = {row[2:] for row in rows}
    assert len(customer_records) == len({row[2] for row in rows})
    assert all(
        record.count(None) == (4 if record[0] is None else 0)
        for record in customer_records
    )


def assert_min_key_wins_collisions(rows, keys):
    assert sorted(row[0] for row in rows) == sorted(keys)
    assert len({row[2] for row in rows}) == len(rows)
    keys_by_candidate = defaultdict(list)
    for key, candidate, _ in rows:
        keys_by_candidate[candidate].append(key)
    assert all(
        (value == candidate) == (key == min(keys_by_candidate[candidate]))
        for key, candidate, value in rows
    )


def test_unique_emails(spark, stored):
    rows = collect_rows(queries.gen_unique_emails(spark, stored.folder))
    assert_min_key_wins_collisions(
        rows, [row["o_orderkey"] for row in stored.rows("orders")]
    )
    resampled_emails = [email for _, candidate, email in rows if email != candidate]
    assert resampled_emails and all(
        stored.chance("en_US", "email", email) for email in resampled_emails
    )


def test_unique_values_can_exhaust_domain_regardless_of_partitioning(spark, catalog):
    rows = collect_rows(unique_values(spark.range(12), "id", "month", catalog))
    assert_min_key_wins_collisions(rows, range(12))
    assert_same_rows(
        unique_values(spark.range(0, 12, 1, 1), "id", "month", catalog), rows
    )


@pytest.mark.parametrize("method", ["prefix", "day_of_week"])
def test_unique_values_raises_on_insufficient_cardinality(spark, catalog, method):
    with pytest.raises(TooFewValuesError):
        unique_values(spark.range(50), "id", method, catalog)


def test_sampled_domains_match_source_distribution(spark, stored):
    keys, domains = collect_columns(
        queries.gen_from_vocabulary(spark, stored.folder)
    ).values()
    assert sorted(keys) == sorted(row["o_orderkey"] for row in stored.rows("orders"))
    emails = (row["email_id"] or "" for row in stored.rows("staged_rows"))
    assert_uniform(
        domains, (email.rpartition("@")[2] for email in emails if "@" in email)
    )


def test_multi_bucket_vocabulary_preserves_weights(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "WORDS_PER_BUCKET", 2)
    weights = {
        "hot": 700,
        None: 30,
        **{f"word {weight}": weight for weight in range(1, 50)},
    }
    words_df = spark.createDataFrame(
        [*weights.items()] * 2 + [("never", 0), ("nor", None)],
        "word STRING, weight INT",
    )
    rows = collect_rows(with_drawn(spark.range(100_000), "v", words_df, "id"))
    assert sorted(key for key, _ in rows) == list(range(100_000))
    assert_uniform((word for _, word in rows), weights)
    resampled_df = with_drawn(
        spark.range(0, 500, 1, 1), "v", words_df.repartition(3), "id"
    )
    assert_same_rows(resampled_df, [row for row in rows if row[0] < 500])


def test_samples_every_vocabulary_for_each_customer(spark, tables):
    weights = defaultdict(Counter)
    for row in tables.rows("vocabulary_words"):
        if row["word"] and (row["weight"] or 0) > 0:
            weights[row["locale"], row["kind"]][row["word"]] += row["weight"]
    samples = defaultdict(list)
    for key, locale, kind, word, probability in collect_rows(
        queries.gen_from_large_vocabulary(spark, tables.folder)
    ):
        samples[locale, kind].append((key, word, probability))

    assert samples.keys() == weights.keys()
    for vocabulary_key, rows in samples.items():
        (keys, words, probabilities), total_weight = (
            zip(*rows),
            weights[vocabulary_key].total(),
        )
        assert sorted(keys) == sorted(
            row["c_custkey"] for row in tables.rows("customer")
        )
        assert probabilities == pytest.approx(
            [weights[vocabulary_key][word] / total_weight for word in words]
        )
        assert_uniform(words, weights[vocabulary_key])


def test_sampling_is_independent_of_other_vocabularies(spark, odd):
    entries_df = read_table(spark, odd.folder, "vocabulary_words")
    requests_df = spark.range(300).selectExpr(
        "id AS wish", "'pl_PL' AS locale", "'city' AS kind", "xxhash64(id) AS seed"
    )
    single_vocabulary = Vocabularies(
        entries_df.filter("locale = 'pl_PL' AND kind = 'city'").repartition(3)
    )
    assert_same_rows(
        Vocabularies(entries_df).draw(requests_df),
        collect_rows(single_vocabulary.draw(requests_df)),
    )


def test_foreign_keys_match_configured_skew(spark, stored):
    columns = collect_columns(queries.gen_foreign_keys(spark, stored.folder))
    assert sorted(columns["row_no"]) == list(range(1, len(stored.rows("lineitem")) + 1))
    for table, key_column, skew in (
        ("orders", "o_orderkey", 0.5),
        ("part", "p_partkey", 1.2),
        ("supplier", "s_suppkey", 0),
    ):
        keys = sorted(row[key_column] for row in stored.rows(table))
        assert_uniform(
            columns[key_column[2:]],
            {key: rank**-skew for rank, key in enumerate(keys, 1)},
        )
        weights = [rank**-skew for rank in range(1, len(keys) + 1)]
        first_decile_count = sum(
            value < keys[len(keys) // 10] for value in columns[key_column[2:]]
        )
        assert_count_near_expected(
            first_decile_count,
            len(columns["row_no"]),
            sum(weights[: len(keys) // 10]) / sum(weights),
        )


def test_foreign_keys_match_with_and_without_broadcast(spark, monkeypatch):
    parent_df = spark.range(-300, 300, 7, 5).selectExpr("nullif(id, 1) AS id")
    fk_specs = [
        ForeignKey("a", parent_df, "id", 1),
        ForeignKey("b", parent_df, "id", 3.5),
    ]
    rows = collect_rows(with_foreign_keys(spark.range(50_000), fk_specs, "id"))
    keys = [key for key in range(-300, 300, 7) if key != 1]
    for index, fk_spec in enumerate(fk_specs, 1):
        assert_uniform(
            (row[index] for row in rows),
            {key: rank**-fk_spec.skew for rank, key in enumerate(keys, 1)},
        )

    monkeypatch.setattr(foreign_keys, "BROADCAST_RANKS", 3)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(
            with_foreign_keys(spark.range(0, 50_000, 1, 7), fk_specs, "id"), rows
        )
    for invalid_spec in (
        fk_specs[0]._replace(skew=-0.1),
        fk_specs[0]._replace(parent=parent_df.limit(0)),
    ):
        with pytest.raises(SpecError):
            with_foreign_keys(spark.range(1), [invalid_spec], "id")
