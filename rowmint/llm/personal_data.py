"""PII detection: combine strict regex matches with spans predicted by a trained tagger."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rowmint.llm.frames import select_id_and_text
from rowmint.llm.span_tagger import Span, SpanTagger
from rowmint.llm.words import slice_batches

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, learned: boolean>>"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)
_BLOCK_BYTES = 2 << 20


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` ends in a valid Luhn check digit."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_card_number(match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ipv4(match: str) -> bool:
    return "." in match and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split(".")
    )


# Per PII kind: the regex, prefilter characters (a text must contain at least one to match) and match validator. The first
# two regexes also consume incomplete candidates. This gives the same result as retrying at each offset, in linear time.
_PATTERNS: dict[str, tuple[str, str, Callable[[str], bool]]] = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        "@",
        lambda match: "@" in match,
    ),
    "ip": (r"[0-9][0-9]*+(?:(?:\.[0-9]++){3})?", "0123456789", _is_ipv4),
    "card": (r"[0-9](?:[ -]?[0-9])++", "0123456789", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda match: 8 <= sum(map(str.isdigit, match)) <= 15,
    ),
}

PII_KINDS = tuple(_PATTERNS)


def detect_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return `doc_id` and `spans`, a list of (`kind`, `start`, `end`, `learned`), for each row of `docs`.

    All spans from `find_regex_spans` are included. The tagger scans every text in full, and its predictions are
    added as `learned` if they pass `is_valid_span` and overlap no regex span. Offsets are in code points, and `end`
    is exclusive. Spans are sorted by kind, in `PII_KINDS` order, and then by start. Does not shuffle. A null or empty
    text has no spans; null and duplicate ids are preserved. Empty input returns no rows, and other columns are ignored.
    """
    kind_order = [*PII_KINDS, *tagger.kinds]

    def merge_spans(text: str, tagger_spans: list[Span]) -> list[tuple]:
        regex_spans, tagger_spans = find_regex_spans(text), [
            span for span in tagger_spans if is_valid_span(text, span)
        ]
        regex_mask = bytearray(len(text) if regex_spans and tagger_spans else 0)
        for _, start, end in regex_spans if regex_mask else ():
            regex_mask[start:end] = b"\x01" * (end - start)
        spans = [(*span, False) for span in regex_spans]
        spans += [
            (*span, True)
            for span in tagger_spans
            if regex_mask.find(1, span.start, span.end) < 0
        ]
        return sorted(spans, key=lambda span: (kind_order.index(span[0]), span[1]))

    def detect_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BLOCK_BYTES):
            texts = batch["text"].to_pylist()
            spans = pa.array(
                map(merge_spans, texts, tagger.find(texts)), _SPANS_ARROW_TYPE
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return select_id_and_text(docs).mapInArrow(
        detect_spans, f"doc_id long, spans {SPANS_SCHEMA}"
    )


def find_regex_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers of 16 to 19 digits and phone numbers starting with `+`.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped, not shortened.
    """
    present_chars = {char for char in "@+0123456789" if char in text}
    return [
        Span(kind, *match.span())
        for kind, (pattern, prefilter_chars, is_valid) in _PATTERNS.items()
        if not present_chars.isdisjoint(prefilter_chars)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def is_valid_span(text: str, span: Span) -> bool:
    """Check constraints the tagger cannot enforce: word boundaries, format, digit counts, checksums and ranges."""
    if any(
        re.fullmatch("[0-9A-Za-z]{2}", text[max(offset - 1, 0) : offset + 1])
        for offset in (span.start, span.end)
    ):
        return False
    value = text[span.start : span.end]
    digits = re.sub("[^0-9]", "", value)
    match span.kind:
        case "email":
            return bool(re.search(r"\w ?(@|\Wat\W) ?[\w-]+(\.| ?\Wdot\W ?)\w", value))
        case "ip":
            return value.count(":") >= 3 or (
                bool(re.fullmatch(r"[0-9]+(\.[0-9]+){3}", value)) and _is_ipv4(value)
            )
        case "card":
            return 13 <= len(digits) <= 19 and passes_luhn(digits)
        case "phone":
            return 7 <= len(digits) <= 15
    return True
