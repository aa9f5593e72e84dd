"""SQL expressions for numeric parsing. Missing values are always represented as null."""

from loantide.functions.sql import full_match

# Spark's built-in casts also accept values like "1d", "0x1p3" and "Infinity", all invalid here.
_INTEGER_PATTERN = r" *+[+-]?[0-9]++ *+"
_DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    # Infinity times zero is NaN. Unlike a CASE, this form lets Spark evaluate `value` only once.
    return f"nanvl(({value}) + ({value}) * 0D, CAST(NULL AS DOUBLE))"


def parse_integer(text: str, sql_type: str = "INT") -> str:
    """Parse an integer with optional sign and space padding; null if malformed or out of range."""
    return f"try_cast(if({full_match(text, _INTEGER_PATTERN)}, {text}, NULL) AS {sql_type})"


def parse_decimal(text: str) -> str:
    """Parse a finite decimal with optional sign, exponent and space padding; null if invalid."""
    return finite(
        f"try_cast(if({full_match(text, _DECIMAL_PATTERN)}, {text}, NULL) AS DOUBLE)"
    )


def first_number(text: str) -> str:
    """Parse the first element of a comma-separated list as a number."""
    return parse_decimal(f"substring_index({text}, ',', 1)")


def parse_percent(text: str) -> str:
    """Parse the number before an optional percent sign, without dividing by 100."""
    return parse_decimal(f"substring_index({text}, '%', 1)")


def ratio(numerator: str, denominator: str) -> str:
    """Divide two values, returning null if the result is undefined or not finite."""
    return finite(f"try_divide({numerator}, {denominator})")


def round_half_up(value: str, decimals: int) -> str:
    """Round a score half up to `decimals` places, tolerating float error just below a tie."""
    return f"CAST(round(CAST({value} AS DECIMAL(30, 13)), {decimals}) AS DOUBLE)"
