"""SQL expressions that generate filler sentences, paragraphs and text in the cell's locale."""

from collections.abc import Callable
from dataclasses import replace
from functools import lru_cache

from rowmint.errors import PackError
from rowmint.functions.cell import CellContext
from rowmint.functions.draws import weighted_choice
from rowmint.sources.catalog import Catalog, Entries

WORDS_PER_SENTENCE = range(4, 9)
SENTENCES_PER_PARAGRAPH = range(2, 5)
MAX_TEXT_LENGTH = 200


def get_filler_words(catalog: Catalog) -> list[Entries]:
    """Return the catalog entries of kind `word` for each locale."""
    words = [catalog.entries(locale, "word") for locale in catalog.locales]
    if any(entries is None or entries.are_patterns for entries in words):
        raise PackError("filler text needs words of kind 'word'")
    return words


def sentence(cell: CellContext, number: int | str = 0) -> str:
    """Generate a capitalised sentence of four to eight words and a full stop. `number` is its index in the cell."""
    words = get_filler_words(cell.catalog)

    def draw_index(position: int | str) -> str:
        return f"{number} * {WORDS_PER_SENTENCE.stop} + {position}"

    def sample_word(vocabularies: list[Entries], position: int | str) -> str:
        return weighted_choice(
            cell.projection, vocabularies, cell.locale, cell.bits(draw_index(position))
        )

    tail_counts = range(WORDS_PER_SENTENCE.start - 1, WORDS_PER_SENTENCE.stop - 1)
    tail = _join_random_parts(
        cell,
        draw_index(tail_counts.stop),
        tail_counts,
        "word_no",
        lambda i: sample_word(words, i),
    )
    return f"concat({sample_word(list(map(_capitalise_words, words)), 0)}, ' ', {tail}, '.')"


def paragraph(cell: CellContext) -> str:
    """Generate a paragraph of two to four sentences."""
    return _join_random_parts(
        cell,
        0,
        SENTENCES_PER_PARAGRAPH,
        "sentence_no",
        lambda number: sentence(cell, number),
    )


def text(cell: CellContext) -> str:
    """Generate a paragraph truncated to at most 200 characters, at a sentence boundary where possible."""
    prefix = cell.projection.let(f"left({paragraph(cell)}, {MAX_TEXT_LENGTH})")
    complete_sentences = (
        f"left({prefix}, length({prefix}) - length(substring_index({prefix}, '.', -1)))"
    )
    truncated_sentence = f"concat(rtrim(left({prefix}, {MAX_TEXT_LENGTH - 1})), '.')"
    return f"IF(contains({prefix}, '.'), {complete_sentences}, {truncated_sentence})"


def _join_random_parts(
    cell: CellContext,
    draw_index: int | str,
    counts: range,
    loop_var: str,
    build_part: Callable[[int | str], str],
) -> str:
    """Join parts 1 to n with spaces, where n is sampled uniformly from `counts`.

    For a text column, the loop is unrolled for speed. When the locale, and possibly the method, varies by row,
    the loop is retained to keep the shared expression small.
    """
    count = f"int({counts.start} + {cell.below(draw_index, len(counts))})"
    if isinstance(cell.locale, str):
        return f"array_join(transform(sequence(1, {count}), {loop_var} -> {build_part(loop_var)}), ' ')"
    parts = [build_part(number) for number in range(1, counts.start + 1)]
    parts += [
        f"IF({count} >= {number}, {build_part(number)}, NULL)" for number in counts[1:]
    ]
    return f"concat_ws(' ', {', '.join(parts)})"


@lru_cache(maxsize=64)
def _capitalise_words(words: Entries) -> Entries:
    return replace(
        words, items=tuple(word[:1].upper() + word[1:] for word in words.items)
    )


BUILDERS = {"sentence": sentence, "paragraph": paragraph, "text": text}
