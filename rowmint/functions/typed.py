"""Methods whose values are numbers, flags, days, moments or lists. Only tables with typed columns can hold them."""

import datetime

from rowmint.functions.cell import CellContext
from rowmint.functions.draws import weighted_choice
from rowmint.functions.moments import DEFAULT_END_DATE, EPOCH_DATE
from rowmint.functions.prose import get_filler_words
from rowmint.functions.sql import literal

# The column type for each `result_type` of the catalog.
COLUMN_TYPES = {
    "integer": "INT",
    "decimal": "DECIMAL(8, 6)",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP_NTZ",
    "list": "ARRAY<STRING>",
}

MIN_BIRTH_DATE = datetime.date(1910, 1, 1)
WORDS_PER_LIST = 3


def latitude(cell: CellContext) -> str:
    """From -90 to 90 in millionths."""
    return f"({cell.below(0, 180 * 10**6 + 1)} - {90 * 10**6}) * 0.000001"


def date_of_birth(cell: CellContext) -> str:
    """A day from 1910 through 2024."""
    return f"date_add({literal(MIN_BIRTH_DATE)}, int({cell.below(0, (DEFAULT_END_DATE - MIN_BIRTH_DATE).days)}))"


def date_time(cell: CellContext) -> str:
    """A whole second from 1970 through 2024, without a time zone."""
    day = cell.below(0, (DEFAULT_END_DATE - EPOCH_DATE).days)
    second = cell.below(1, 24 * 3600)
    return f"TIMESTAMP_NTZ '{EPOCH_DATE} 00:00:00' + make_dt_interval(int({day}), 0, 0, int({second}))"


def words(cell: CellContext) -> str:
    """Three filler words of the cell's locale."""
    urns = get_filler_words(cell.catalog)
    drawn = (
        weighted_choice(cell.projection, urns, cell.locale, cell.bits(place))
        for place in range(WORDS_PER_LIST)
    )
    return f"array({', '.join(drawn)})"


# Each method's result type and builder.
TYPED_METHODS = {
    "random_int": ("integer", lambda cell: cell.below(0, 10_000)),
    "latitude": ("decimal", latitude),
    "boolean": ("boolean", lambda cell: f"{cell.bits(0)} < 0"),
    "date_of_birth": ("date", date_of_birth),
    "date_time": ("timestamp", date_time),
    "words": ("list", words),
}
