"""SQL expressions for date parsing, date keys and date ranges."""

from loantide.functions.sql import full_match, literal
from loantide.scope import Period

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MONTH_YEAR_PATTERN = f"(?:{'|'.join(_MONTHS)})-{_YEAR_PATTERN}"
_ISO_DATE_PATTERN = f"{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9]"


def parse_loan_date(text: str) -> str:
    """Parse `Dec-2011` (case-insensitive, as the first of the month) or `2011-12-15`, else null.

    Surrounding spaces are ignored. Two-digit years are rejected, because inferring the century
    would misdate some credit histories.
    """
    # Fast path: nearly all dates use the first format, and make_date is much faster than to_date.
    month = f"find_in_set(substr({text}, 1, 3), '{','.join(_MONTHS)}')"
    parsers = {
        _MONTH_YEAR_PATTERN: f"make_date(int(substr({text}, 5)), {month}, 1)",
        f" *(?i:{_MONTH_YEAR_PATTERN}) *": f"to_date(trim({text}), 'MMM-yyyy')",
        f" *{_ISO_DATE_PATTERN} *": f"try_cast({text} AS DATE)",
    }
    cases = " ".join(
        f"WHEN {full_match(text, regex)} THEN {sql}" for regex, sql in parsers.items()
    )
    return f"CASE {cases} END"


def day_key(date_expr: str) -> str:
    """Format a date as yyyyMMdd."""
    return f"date_format({date_expr}, 'yyyyMMdd')"


def parse_date_prefix(text: str) -> str:
    """Parse the yyyyMMdd prefix of a string known to start with eight digits."""
    parts = f"substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2)"
    return f"try_cast(concat_ws('-', {parts}) AS DATE)"


def parse_day_key(text: str) -> str:
    """Parse a yyyyMMdd string, returning null if it is not a valid date."""
    return f"if({full_match(text, '[0-9]{8}')}, {parse_date_prefix(text)}, NULL)"


def is_daily_filename(filename: str, suffix: str, period: Period) -> str:
    """Check whether a filename is exactly a yyyyMMdd date in `period` followed by `suffix`."""
    expected_names = (literal(f"{day:%Y%m%d}{suffix}") for day in period.days())
    return f"({filename} IN ({', '.join(expected_names)}))"


def month_key(date_expr: str) -> str:
    """Format a date as yyyy-MM."""
    return f"date_format({date_expr}, 'yyyy-MM')"


def next_month_key(key: str) -> str:
    """Return the yyyy-MM key of the month after `key`."""
    return month_key(f"add_months(date({key}), 1)")


def month_number(date_expr: str) -> str:
    """Return the number of months since January of year 0, so every January is a multiple of 12."""
    return f"(12 * year({date_expr}) + month({date_expr}) - 1)"


def in_period(date_expr: str, period: Period) -> str:
    """Check whether a date falls within `period`, inclusive."""
    return f"({date_expr} BETWEEN DATE '{period.first}' AND DATE '{period.last}')"


def days_in_period(period: Period) -> str:
    """Return an array of all dates in `period`."""
    return f"sequence(DATE '{period.first}', DATE '{period.last}')"


def month_starts_in_period(period: Period) -> str:
    """Return an array of the first day of each month that overlaps `period`."""
    return f"sequence(DATE '{period.first.replace(day=1)}', DATE '{period.last}', INTERVAL 1 MONTH)"
