"""Small synthetic corpora with edge-case rows."""

import re
from random import Random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "count",
    "size",
    "vector",
    "scope",
    "kept",
    "removed",
    "listed_id",
    "seed",
    "word",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "no\xa0break\N{EM SPACE}and\N{LINE SEPARATOR}other\x85spaces \x1c\x1f",
    "nul\x00byte e\N{COMBINING ACUTE ACCENT} İ ΣΊΣΥΦΟΣ 😀😀 日本語のテキスト <|endoftext|> it's",
    "line\r\nline\r\n\r\nline\nline\n",
    "x" * 20_000,
    "again " * 30_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_prose(rng: Random, num_words: int, words_per_line: int = 10**9) -> str:
    """Generate sentences of synthetic words with one to four syllables each."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "be",
        "dor",
        "é",
        "vi",
        "nos",
        "pa",
        "qui",
        "an",
    ]
    parts, starts_sentence = [], True
    for word_no in range(1, num_words + 1):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        punctuation = rng.choices(["", ",", "."], [16, 1, 2])[0]
        parts += [
            (word.capitalize() if starts_sentence else word) + punctuation,
            " " if word_no % words_per_line else "\n",
        ]
        starts_sentence = punctuation == "."
    return "".join(parts[:-1])


def create_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from (id, text) or (id, text, lang, source) rows, adding CONFLICTING_COLUMNS."""
    full_rows = [(*(*row, "en", "web")[:4], len(row[1] or "")) for row in rows]
    df = spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).repartition(partitions)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def with_edge_case_rows(texts):
    """Enumerate the given texts and the edge-case texts from 0, then append a duplicate row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "a row without an id")]


def sort_rows(rows):
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
