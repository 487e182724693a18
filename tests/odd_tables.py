"""Small edge-case tables. All people, card numbers, locations and malformed texts are synthetic test data."""

import json
from datetime import datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

PACK_TABLES = ("method_catalog", "locale_words", "locale_formats")

# This date does not exist in the time zone used by the tests.
START = datetime(2011, 12, 30, 0, 30)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

TEXTS = [
    *(None, "", " ", "  padded  ", "NULL", "null", "007", "#start", "\t", "a\tb"),
    *(
        "a\nb",
        "a\r\nb",
        "a\rb",
        "a\n\nb",
        "\r",
        "\n",
        "ends\r",
        "a\\nb",
        "back\\",
        '\\"',
        "\\" + "u00E9",
    ),
    *(
        ",",
        '"',
        '""',
        'say "hi", ok',
        ' "q" ',
        "'",
        "<item>",
        "</item>",
        "&amp;",
        "]]>",
        "<!-- no -->",
        "${env:HOME}",
    ),
    *(
        "\x00",
        "nul\x00l",
        '"\x00"',
        "a,\x00",
        "\x01bell\x07",
        "\x1f",
        "\x08\x0c",
        "\x7f",
        "\x85",
    ),
    *(chr(0xFFFE), chr(0xFFFF), BYTE_ORDER_MARK),
    *(
        "a\N{LINE SEPARATOR}b",
        "\N{NO-BREAK SPACE}",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{GRINNING FACE}",
        "Größe 氏名",
    ),
    "long " * 8000,
]

LOCATIONS = [
    *(
        "s3://b/out",
        "s3://b/out/",
        "s3://b//out",
        "s3://b/OUT",
        "s3://b",
        "s3://b/",
        "s3://",
        "S3://b/out",
        "S3://b",
    ),
    *(
        "",
        " ",
        ".",
        "..",
        "../../up",
        "/abs",
        "_hidden",
        "a=b/c d+e%20~*?[x]{y}",
        "line\nbreak",
        "日本/" * 60,
    ),
    *("_quarantine", "s3://z/" + "語" * 2000),
]

NAMES = [
    *(
        "",
        " ",
        "id",
        "ID",
        "a b",
        "a_b",
        "a.b",
        "a/b",
        "1 x",
        "ns:tag",
        "key",
        "item",
        "root",
        "xml",
        "`tick`",
        "-x",
    ),
    *(
        "Name, Given",
        'Size "L"',
        "R&D <unit>",
        "back\\slash",
        "tab\there",
        "\x7f",
        "Größe",
        "氏名",
        "\N{GRINNING FACE}",
    ),
    *("${env:HOME}", "it's", "×"),
]

OPTIONS = [
    *(
        ("date", text)
        for text in (
            "",
            "  ",
            "pattern='%d/%m/%y'",
            'pattern = "it\'s %A, day=%j"',
            "pattern=''",
        )
    ),
    *(
        ("date", f"end_datetime=datetime.date({day})")
        for day in ("1970,1,2", "1970, 1, 1", "2001, 2, 30", "0, 1, 1")
    ),
    ("date", "end_datetime = datetime . date ( 1996 , 2 , 29 ) , pattern='%Y年%b'"),
    ("date", "end_datetime=datetime.date(99999999999, 1, 1)"),
    *(
        ("date", text)
        for text in (
            "pattern='%Q'",
            "pattern='100%'",
            "pattern=8",
            "pattern=None",
            "pattern='%Y",
        )
    ),
    *(
        ("date", text)
        for text in (
            "pattern='a', pattern='b'",
            "pattern=open('f')",
            "'%Y'",
            "pattern='%Y',",
        )
    ),
    *(
        ("date", text)
        for text in (
            "pattern='a\\n'",
            "pattern: 'a'",
            "a=1.5",
            "a=Trueish",
            "a=[1]",
            "a=1 b=2",
        )
    ),
    ("time", "pattern='%I:%M:%S %p'"),
    (
        "name",
        "a=-3, b=0, c=-0, d=True, e=False, f=None, g=[], h=123456789012345678901234567890, é=100",
    ),
    ("name", "a='x=1, y=2', b=['p, q', \"]\", '']"),
    *(("email", text) for text in ("domain='qa.test'", "domain=3", "Domain='qa.test'")),
    *(
        ("url", text)
        for text in ("schemes=['ftp', 'sftp']", "schemes=[]", "schemes='ftp'")
    ),
    *((method, "text='#?-%$1 ##??'") for method in ("numerify", "lexify", "bothify")),
    ("bothify", "text=''"),
]

PERCENTS = [
    None,
    "",
    "0",
    "100",
    "12.5",
    "007",
    0,
    100,
    2.5,
    1e1,
    "101",
    "-5",
    -5,
    "x",
    "10%",
    " 10",
    "1e1",
    ".5",
]
PERCENTS += ["5.", "5\n", True, [10], {"p": 1}, 100.5]

ONE_COLUMN = '"columns": [{"column_name": "a", "faker_method": "name"}]'


def make_spec_json(columns, num_rows=3, **settings):
    column_specs = [
        {"column_name": name, "faker_method": method, **dict(options)}
        for name, method, *options in columns
    ]
    return json.dumps({"num_rows": num_rows, **settings, "columns": column_specs})


NAMED_SPECS = {
    "s3://b/contacts.json": make_spec_json(
        [
            ("Full Name", "name"),
            ("Mail", "email", ("null_percent", "50")),
            ("Word", "word"),
        ],
        locale="de_DE",
    ),
    "s3://b/codes.JSON": make_spec_json(
        [
            ("card", "credit_card_number"),
            ("iban", "iban"),
            ("isbn", "isbn10"),
            ("ean", "ean8"),
            ("say", "sentence"),
        ],
        num_rows=2,
        output_format="Json",
    ),
    "s3://b/repeats.json": make_spec_json(
        [("a b", "year"), ("x", "city"), ("a b", "month"), ("a_b", "prefix")],
        output_format="XML",
    ),
    "s3://b/huge.json": make_spec_json([("y", "year")] * 63, num_rows=2**63 - 1),
    "s3://b/unknown.json": make_spec_json(
        [("a", "Name"), ("b", "Name"), ("c", "boolean"), ("d", ""), ("e", "name")]
    ),
    "s3://b/broken.json": "{",
    "s3://bare.json": make_spec_json([("a", "name")]),
    "local.json": make_spec_json([("only", "address")], locale="ja_JP"),
    "local.txt": make_spec_json([("a", "name")]),
    **{
        f"s3://b/names-{fmt}.json": make_spec_json(
            [(name, "company") for name in NAMES], output_format=fmt, locale="fr_FR"
        )
        for fmt in ("csv", "json", "xml")
    },
}

EDGE_CASE_SPEC_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        "7",
        '"text"',
        "{}",
        f'[{{"num_rows": 1, {ONE_COLUMN}}}]',
    ),
    *(
        prefix + f'{{"num_rows": 1, {ONE_COLUMN}}}' + suffix
        for prefix, suffix in [(BYTE_ORDER_MARK, ""), (" \r\n\t", " \n")]
    ),
    *(
        f'{{"num_rows": 1, {ONE_COLUMN}}}' + suffix
        for suffix in (" // ok", "{}", ",{}", "]")
    ),
    f'{{"num_rows": 1, {ONE_COLUMN}}},{{"is_end": 1}}]',
    f"{{'num_rows': 1, {ONE_COLUMN}}}",
    *(
        f'{{"num_rows": {num_rows}, {ONE_COLUMN}}}'
        for num_rows in (
            "0",
            "-1",
            "2.5",
            "2.0",
            "1e1",
            '"10"',
            "true",
            "null",
            "[1]",
            "01",
            2**63,
            100_000,
            100_001,
        )
    ),
    *(
        f'{{"num_rows": 1, {ONE_COLUMN}, {extra_fields}}}'
        for extra_fields in (
            *(
                "",
                '"x": NaN',
                '"x": "\\q"',
                '"x": "a\tb"',
                '"x": {"num_rows": 0, "k": 1, "k": 2}',
                '"Num_Rows": 0',
            ),
            *(
                '"num_rows": 4',
                '"num_rows": "4"',
                '"columns": 5',
                '"columns": []',
                '"num_\\' + 'u0072ows": 6',
            ),
            *(
                f'"output_format": {value}'
                for value in ("null", '"yaml"', '"xMl"', '" csv"', '["csv"]', "1")
            ),
            *(
                f'"locale": {value}'
                for value in (
                    "null",
                    '"en_us"',
                    '"de_AT"',
                    '""',
                    "7",
                    '["en_US"]',
                    '"en_GB"',
                )
            ),
            '"output_format": null, "output_format": "json"',
            '"output_format": "json", "output_format": null',
            '"comment": "' + 'a \\" \\\\' * 5000 + '"',
        )
    ),
    *(
        f'{{"num_rows": 1, "columns": {columns}}}'
        for columns in (
            *(
                "null",
                '"name"',
                '["name"]',
                "[null]",
                "[[]]",
                "[{}]",
                '{"column_name": "a", "faker_method": "name"}',
            ),
            json.dumps('[{"column_name": "a", "faker_method": "name"}]'),
            '[{"column_name": 1, "faker_method": "name"}]',
            '[{"column_name": "a", "faker_method": null}]',
            '[{"column_name": "a", "faker_method": "name"}, 3]',
            '[{"column_name": "a", "faker_method": "nope", "faker_method": "city", "faker_method_param": {"a": 1}}]',
        )
    ),
    make_spec_json([("line\nbreak\r", "name"), ("\x01", "name")]),
    make_spec_json(
        [
            ("a", "E-Mail"),
            ("b", "phone"),
            ("c", "adress"),
            ("d", "safe_email"),
            ("e", "place"),
        ],
        locale="it-it",
    ),
    *(
        make_spec_json([("a", method, ("faker_method_param", text))], num_rows=40)
        for method, text in OPTIONS
    ),
    *(
        make_spec_json([("a", "month", ("null_percent", percent))], num_rows=200)
        for percent in PERCENTS
    ),
]


def xml(*items):
    return "<root>" + "".join(f"<item>{item}</item>" for item in items) + "</root>"


CONTACTS = "s3://b/contacts.json"
CODES = "s3://b/codes.JSON"
REPEATS = "s3://b/repeats.json"

FILES_WITH_SPECS = [
    (
        "csv",
        CONTACTS,
        'Full Name,Mail,Word\r\nA,a@b.test,x\r\n"B, ""b""",,wüß\r\n C ,"",NULL\r\n',
    ),
    ("CSV", CONTACTS, "Full_Name,Mail,Word\r\nA,Not Mail,wüß\r\n"),
    ("csv", CONTACTS, "Mail,Full Name,Word\r\n,,\r\n,,\r\n,,\r\n"),
    ("csv", CONTACTS, "Full Name,Mail,Word\r\n"),
    ("csv", CONTACTS, "mail\r\nx\r\n"),
    ("json", CONTACTS, '[{"Full Name": "A", "Mail": "a@b.test\\n", "Word": ""}]'),
    ("json", CONTACTS, "[{}, {}]"),
    ("xml", REPEATS, xml(*['<a_b type="str">Dr.</a_b><x type="null"/>'] * 3)),
    ("json", REPEATS, '[{"a b": "1", "a_b": "Mr."}]'),
    ("csv", "s3://b/unknown.json", "a\r\n1\r\n"),
    ("csv", "s3://b/gone.json", "a\r\n1\r\n"),
    (
        "json",
        CODES,
        json.dumps(
            [
                {
                    "card": "9900000000000002",
                    "iban": "ZZ59AB00000000001",
                    "isbn": "0-00-000006-X",
                    "ean": "20000004",
                },
                {
                    "card": "9900000000000001",
                    "iban": "ZZ00AB00000000001",
                    "isbn": "000000006x",
                    "ean": "20000004 ",
                },
            ]
        ),
    ),
    (
        "json",
        CODES,
        json.dumps([{"say": "word " * 20_000 + end} for end in ("end.", "no end")]),
    ),
]

FILES_WITHOUT_SPECS = [
    *(
        (extension, content)
        for extension in ("csv", "json", "xml")
        for content in (None, "", " ")
    ),
    *((extension, "a\r\n1\r\n") for extension in ("csv.tmp", "txt", "csv\n", "cSv")),
    *(
        ("csv", content)
        for content in (
            *(
                "a,b\r\n1,2",
                "a,b\n1,2\n",
                "a,b\r\n1\r\n",
                "a,b\r\n1,2,3\r\n4\r\n",
                "a,a\r\n1,2\r\n",
                "a,a\r\n",
            ),
            *(
                'a\r\n"x\r\ny"\r\n',
                'a\r\nx"y\r\n',
                'a\r\n"x"y\r\n',
                'a\r\n"x\r\n',
                'a\r\n""\r\n\r\n""""\r\n',
                "\r\n",
            ),
            *(
                '"a,b","c""d",\r\n1,\\,\t\r\n',
                "a,A\r\n\x00,\N{LINE SEPARATOR}\r\n",
                "a b,c\r\nsame,\r\n",
            ),
            "a,b\r\n" + '"x, ""y""",z\r\n' * 20_000,
            'a\r\n"' + '""x' * 30_000 + '"\r\n',
        )
    ),
    *(
        ("json", content)
        for content in (
            *(
                "[]",
                " [ ]\n",
                "{}",
                "[1]",
                "[null]",
                '[{"a": 1}]',
                '[{"a": true}]',
                '[{"a": ["x"]}]',
                '[{"a": "x"},]',
            ),
            *(
                '[{"a": "x"}] x',
                '[{"a": "x"}',
                "[{'a': 'x'}]",
                '[{"a": "x\ty"}]',
                '[{"a": "x", "a": "y"}]',
            ),
            *(
                '[{"a": "1", "b": "2"}, {"b": "2", "a": "1"}]',
                '[{"a": "1"}, {}]',
                BYTE_ORDER_MARK + "[]",
            ),
            *(
                '[\n {\n  "a b" : "same",\n  "c": ""\n }\n]',
                '[{"a_b": "same", "c": null}]',
            ),
            json.dumps([{"text": text} for text in TEXTS]),
            json.dumps([dict.fromkeys(NAMES, "é")], ensure_ascii=False),
            json.dumps([{"a": "x", "b": None}] * 10_000),
        )
    ),
    *(
        ("xml", content)
        for content in (
            *(
                "<root/>",
                "<root></root>",
                "<rows/>",
                "<root>",
                "<root/>x",
                "<root><item/></root>",
                "<root>x</root>",
            ),
            "<?xml version=\"1.0\"?>\n<!-- c --><root>\n <item>\n  <a type='str' > x </a >\n </item>\n</root>\n",
            xml('<a type="str"/><b type="null"></b><c type="str"></c>'),
            xml(
                '<a type="str">&amp;lt; &#233;&#x1F600;&#10;&#13;&#0065; &apos;&quot;&gt; a\r\nb\rc ] ></a>'
            ),
            xml('<a type="str">x<![CDATA[<item>&#1;]]]>y<!-- </a> -->z</a>'),
            xml(
                '<key name="a&amp;b>\tc&#9;" type="str">1</key><key type="null" name=\'"\'/><key type="str">2</key>'
            ),
            xml(
                '<key name="" type="str">1</key><key name=\' type="null"\' type="str">2</key><keys type="null"/>'
            ),
            xml(
                '<item type="str">1</item><root type="null"/>',
                '<item type="null"/><root type="str">2</root>',
            ),
            xml('<a_b type="str">same</a_b><c type="null"/>'),
            *(
                xml(f'<a type="str">{text}</a>')
                for text in ("a & b", "&nbsp;", "&#1;", "&#xD800;")
            ),
            *(xml(f'<a type="str">{text}</a>') for text in ("\x01", "]]>", "<b/>")),
            *(
                xml(cell)
                for cell in (
                    '<a type="str">1</b>',
                    "<a>1</a>",
                    '<a type="int">1</a>',
                    '<1a type="null"/>',
                )
            ),
            xml('<a type="str">&#99999999999999999999;</a>'),
            xml('<a type="null"/><a type="null"/>'),
            xml('<a type="null"/>', '<b type="null"/>'),
            xml(*['<a type="str">x &amp; y</a><b type="null"/>'] * 10_000),
        )
    ),
]


def spec_files():
    specs_by_path = {
        **NAMED_SPECS,
        **{f"s3://b/{i}.json": body for i, body in enumerate(EDGE_CASE_SPEC_BODIES)},
    }
    return [
        (3 * i - 9, path, START, body)
        for i, (path, body) in enumerate(specs_by_path.items())
    ]


def spec_uploads():
    earlier = START - timedelta(days=1)
    later = START + timedelta(days=1)
    updated_spec = make_spec_json([("b", "city")], num_rows=7)
    events = [
        (CONTACTS, earlier, True, None),
        (CODES, START, False, updated_spec),
        (REPEATS, later, False, NAMED_SPECS[REPEATS]),
        ("local.json", later, True, None),
        ("local.json", START, False, updated_spec),
        ("local.txt", later, False, updated_spec),
        ("local.txt", later, False, "{"),
        ("s3://b/0.json", later, False, None),
        ("s3://b/1.json", later, False, None),
        ("new.json", earlier, True, None),
        ("new.json", START, False, updated_spec),
        ("never.json", START, True, updated_spec),
    ]
    rows = [(i - 5, *event) for i, event in enumerate(events)]
    return rows + rows[::2]


def job_requests():
    paths = [path for path in NAMED_SPECS if "huge" not in path]
    paths += [None, "", "s3://b/gone.json", "S3://b/contacts.json"]
    pairs = [
        *product([CONTACTS], [None, *LOCATIONS]),
        *product(paths, ["s3://b/out", "s3://b", None]),
    ]
    requests = [(caller, *pair) for caller in ("LAMBDA", "MAIN") for pair in pairs]
    requests += [("lambda", "s3://b/huge.json", "s3://b/out")]
    rows = [(7 * i - 7, START, *request) for i, request in enumerate(requests)]
    return rows + rows[::3] + [rows[1]] * 50


def staged_rows():
    locales = ["en_US", "de_DE", "ja_JP", None, "xx_YY", "en_us", ""]
    birth_dates = [
        "29-02-2000",
        "29-02-1900",
        "01-01-0000",
        "31-12-0001",
        "1-1-1990",
        "1990-01-01",
        "05-05-1985\n",
        None,
    ]
    rows = []
    for i in range(3 * len(TEXTS)):
        cells = [
            TEXTS[(i + col_idx * (i // len(TEXTS))) % len(TEXTS)]
            for col_idx in range(7)
        ]
        if i >= len(TEXTS):
            cells[3] = birth_dates[i % len(birth_dates)]
        location = LOCATIONS[i % len(LOCATIONS)] if i % 3 else LOCATIONS[0]
        created_at = START + timedelta(hours=5 * (i % 11), milliseconds=i)
        rows.append(
            (i * 2**50 - 5, location, locales[i % len(locales)], created_at, *cells)
        )
    return rows + rows[::4] + [rows[5]] * 60


def folder_files():
    files = [
        *FILES_WITH_SPECS,
        *((extension, None, content) for extension, content in FILES_WITHOUT_SPECS),
    ]
    file_entries = [(LOCATIONS[0], *file) for file in files] + [
        (location, *files[0]) for location in LOCATIONS * 2
    ]
    return [
        (
            i - 2,
            location,
            f"{i}.{extension}",
            spec_path,
            START - timedelta(hours=i % 5 * 9),
            content,
        )
        for i, (location, extension, spec_path, content) in enumerate(file_entries)
    ]


def request_records():
    """Assign each file a request scenario: no record, success, row count mismatch, later failure or two requests."""
    rows = []
    for i, (_, location, file_name, *_) in enumerate(folder_files()):
        scenarios = [
            [],
            [(0, 200, None)],
            [(0, 200, 2)],
            [(0, 200, 3), (0, 500, None)],
            [(1, 200, 9), (0, 200, 3)],
        ]
        for request_offset, status, row_count in scenarios[i % len(scenarios)]:
            rows.append(
                (
                    len(rows),
                    2 * i + request_offset,
                    START,
                    status,
                    None,
                    location,
                    file_name,
                    row_count,
                )
            )
    rows += [
        (-1, -1, START, 200, None, "S3://b/out", "0.csv", 1),
        (-2, -2, START, 200, None, None, "0.csv", 1),
    ]
    rows += [
        (-3, -3, START + timedelta(1), 200, None, "", "x.csv", None),
        (10**6, -3, START, 500, None, "", None, 0),
    ]
    return rows + rows[::3]


def vocabulary_words():
    locales = ("zh_CN", "ru_RU", "hi_IN", "ko_KR", "pl_PL", "it_IT", "de_AT")
    kinds = ("first_name", "last_name", "city", "street_name")
    weighted_words = [
        ("{city}#?", 1),
        (" a\r\nb ", 2),
        ("$1\\", 1),
        ("$1\\", 2),
        ("", 9),
        (None, 9),
        ("x", 0),
        ("y", None),
    ]
    rows = [
        (locale, kind, word and f"{locale}{kind}{word}", weight)
        for locale, kind, (word, weight) in product(locales, kinds, weighted_words)
    ]
    rows += [("en_US", "huge", word, 2**63 - 1) for word in "aaaA"] + [
        ("en_US", "huge", "rare", 1)
    ]
    rows += [
        ("en_US", "single", "only", 1),
        ("en_US", "unusable", "never", -1),
        ("nl_NL", "city", "Half", 1),
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def write(output_dir, reference_dir):
    """Write the tables to `output_dir` using the schemas in `reference_dir`, and return the output path."""
    keys = [-(2**63), -1, 0, 2**31, 2**63 - 1, *range(5, 400, 3)]
    tables = {
        "spec_files": spec_files(),
        "spec_uploads": spec_uploads(),
        "job_requests": job_requests(),
        "staged_rows": staged_rows(),
        "folder_files": folder_files(),
        "request_records": request_records(),
        "vocabulary_words": vocabulary_words(),
        "part": [(key,) for key in reversed(keys)],
        "supplier": [(-7,)],
        "customer": [(key,) for key in keys],
        "orders": [(key, [None, 5, 8, 999_999][i % 4]) for i, key in enumerate(keys)],
        "lineitem": [(1,), (1,), (2,)],
        "events": [(key % 50, START, [None, 1, 2][key % 50 % 3]) for key in range(120)],
        "documents": list(enumerate(TEXTS * 2)),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(reference_dir / f"{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    for name in PACK_TABLES:
        pq.write_table(
            pq.read_table(reference_dir / f"{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
