"""Generate labelled training data by injecting synthetic PII into passages from an unlabelled corpus.

The passages expose the tagger to the corpus's ordinary text. The injected values cover many more formats than the
strict regexes accept, and are mixed with unlabelled hard negatives such as dates, prices, versions and digests.
"""

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.llm.frames import bounded_sample, select_id_and_text, materialize
from rowmint.llm.personal_data import find_regex_spans
from rowmint.llm.span_tagger import Span

# Template placeholders: # is a digit, % a nonzero digit, ^ a hex digit, ! an uppercase letter or digit, O an octet
# (0-255), W a word and D a top-level domain. All values are synthetic.
PII_TEMPLATES = {
    "email": (
        "W@W.D",
        "W.W@W.D",
        "W.##@W#.W.D",
        "W_W#@W-W.D",
        "W[at]W.D",
        "W(at)W.D",
        "W [at] W [dot] D",
        "W.W (at) W (dot) D",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
        "2###:^^^:^^^^::^^^:^^^^",
    ),
    "card": (
        "4###############",
        "################",
        "4### #### #### ####",
        "5###-####-####-####",
        "3### ###### #####",
        "4###.####.####.####",
    ),
    "phone": (
        "+% (%##) ###-####",
        "+%# %## #######",
        "+%# % ## ## ## ##",
        "+%##########",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0%# #### ####",
        "0% ## ## ## ##",
        "0%##/#######",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    *(
        "%",
        "%#",
        "%##",
        "19##",
        "20##",
        "%####",
        "%#####",
        "%,###",
        "%#,###,###",
        "$%##.##",
        "%#.#",
        "(20##)",
        "+%#",
    ),
    *(
        "20##-0%-1#",
        "1#.0%.20##",
        "0%/2#/19##",
        "1#:3#",
        "0%:4#:2#",
        "19##-20##",
        "%#-%##",
        "[%#]",
        "%/%",
        "W-#",
    ),
    *(
        "#.#.",
        "#.#",
        "v%.#.##",
        "Version #.#.",
        "W=%##",
        "@W",
        "W.D",
        "https://W.D/W/%###",
        "(W)",
        "[W]",
        "W:",
        "W_W",
    ),
    *(
        "W=" + "^" * 18,
        'W = "' + "^" * 40 + '"',
        "^" * 32,
        "!" * 20,
        "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
    ),
    *(
        "W; W",
        "W? W",
        "W's",
        "W - W",
        "W-W",
        "<W>",
        "{W}",
        "`W`",
        "W ~ W",
        "W\\W",
        "W + W",
        "W/W",
        "W...",
    ),
)

_PLACEHOLDER_CHOICES = {
    "#": string.digits,
    "%": string.digits[1:],
    "^": string.hexdigits[:16],
    "!": string.ascii_uppercase + string.digits[2:8],
    "O": [str(octet) for octet in range(256)],
    "D": ["com", "org", "net", "edu", "de", "fr", "es", "io", "co.uk", "info"],
}
_PASSAGE_CHARS = 90
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def generate_labelled_passages(
    docs: DataFrame, n_rows: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate about `n_rows` rows of `text` and `spans` for `train_tagger` from the documents with the lowest hashes.

    A corpus with fewer than `n_rows` documents yields several passages per document. Empty input returns no rows.
    """
    sample_key = F.xxhash64("doc_id", F.lit(seed), "copy")
    passages_per_doc = -(-n_rows // max(1, docs.count()))
    start = (
        F.pmod(
            F.xxhash64(sample_key),
            F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(1)),
        ).cast("int")
        + 1
    )
    replicated = select_id_and_text(
        docs, F.explode(F.sequence(F.lit(1), F.lit(passages_per_doc))).alias("copy")
    )
    passages = replicated.select(
        sample_key.alias("draw"),
        F.substr("text", start, F.lit(_PASSAGE_CHARS)).alias("passage"),
    )

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(
                    inject_synthetic_pii(row["passage"], Random(str(row)))
                    for row in batch.to_pylist()
                )
            )
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
            )

    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return materialize(
        bounded_sample(passages, n_rows, "draw", "passage").mapInArrow(
            label_batches, schema
        ),
        "labelled-passages",
    )


def inject_synthetic_pii(passage: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert synthetic PII and hard negatives between the passage's words, and return the text and PII spans.

    Existing words containing a digit or `@` are dropped first, since they may be unlabelled PII.
    """
    parts = [
        (word, None) for word in passage.split(" ") if not re.search("[0-9@]", word)
    ]
    for _ in range(rng.randrange(4)):
        kind = rng.choice([*PII_TEMPLATES, None, None, None, None])
        value = "".join(
            _fill_placeholder(char, rng)
            for char in rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES))
        )
        if kind or not find_regex_spans(value):
            parts.insert(rng.randint(0, len(parts)), (value, kind))

    text, spans = "", []
    for part, kind in parts:
        prefix, suffix = (
            rng.choice([("", "")] * 8 + [("", "."), ("", ","), ("<", ">")])
            if kind
            else ("", "")
        )
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + part)))
        text += f"{prefix}{part}{suffix} "
    return text[:-1], spans


def _fill_placeholder(char: str, rng: Random) -> str:
    if char == "W":
        return "".join(
            rng.choices(string.ascii_lowercase + "aeinorst" * 3, k=rng.randint(3, 9))
        )
    return rng.choice(_PLACEHOLDER_CHOICES.get(char, char))
