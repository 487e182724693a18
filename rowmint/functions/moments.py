"""SQL builders for formatted date and time strings.

A datetime is represented as a date and a second of the day rather than a timestamp, so values do not depend
on the system clock, the session time zone or daylight saving time gaps.
"""

import datetime
from collections.abc import Callable

from rowmint.functions.cell import CellContext
from rowmint.functions.sql import literal

EPOCH_DATE = datetime.date(1970, 1, 1)
DEFAULT_END_DATE = datetime.date(2025, 1, 1)

# English month and weekday names.
MONTHS = "January February March April May June July August September October November December".split()
WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# Supported strftime codes, mapped to SQL templates over a date and a second of the day.
DATE_FORMAT_CODES = {
    "%Y": "string(year({day}))",
    "%y": "right(string(year({day})), 2)",
    "%m": "lpad(string(month({day})), 2, '0')",
    "%d": "lpad(string(day({day})), 2, '0')",
    "%j": "lpad(string(dayofyear({day})), 3, '0')",
    "%B": literal(MONTHS) + "[month({day}) - 1]",
    "%b": literal([name[:3] for name in MONTHS]) + "[month({day}) - 1]",
    "%A": literal(WEEKDAYS) + "[weekday({day})]",
    "%a": literal([name[:3] for name in WEEKDAYS]) + "[weekday({day})]",
    "%H": "lpad(string({second} DIV 3600), 2, '0')",
    "%I": "lpad(string(({second} DIV 3600 + 11) % 12 + 1), 2, '0')",
    "%M": "lpad(string({second} DIV 60 % 60), 2, '0')",
    "%S": "lpad(string({second} % 60), 2, '0')",
    "%p": "IF({second} < 43200, 'AM', 'PM')",
}


def make_datetime_builder(
    default_pattern: str, option: str | None = None
) -> Callable[[CellContext], str]:
    """Create a builder that formats a uniformly sampled datetime with the pattern from `option`, or `default_pattern`."""

    def build(cell: CellContext) -> str:
        num_days = f"unix_date({cell.option('end_datetime', DEFAULT_END_DATE)})"
        day = cell.projection.let(
            f"date_from_unix_date(int({cell.below(0, num_days)}))"
        )
        second = cell.projection.let(cell.below(1, 24 * 3600))
        formatters = {
            code: lambda _, sql=sql: sql.format(day=day, second=second)
            for code, sql in DATE_FORMAT_CODES.items()
        }
        return cell.fill_template(option, default_pattern, formatters)

    return build


BUILDERS = {
    "date": make_datetime_builder("%Y-%m-%d", option="pattern"),
    "time": make_datetime_builder("%H:%M:%S", option="pattern"),
    "iso8601": make_datetime_builder("%Y-%m-%dT%H:%M:%S"),
    "year": make_datetime_builder("%Y"),
    "month": make_datetime_builder("%m"),
    "month_name": make_datetime_builder("%B"),
    "day_of_month": make_datetime_builder("%d"),
    "day_of_week": make_datetime_builder("%A"),
    "am_pm": make_datetime_builder("%p"),
}
