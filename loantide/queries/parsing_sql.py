"""DuckDB SQL parsing expressions shared by the other `_sql` modules."""


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_decimal(expr: str) -> str:
    """Build SQL that parses a finite decimal with optional sign, exponent and space padding."""
    well_formed = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {well_formed} THEN {finite_or_null(f'try_cast(trim({expr}) AS DOUBLE)')} END"


def parse_leading_decimal(expr: str, separator: str) -> str:
    """Build SQL that parses the first `separator`-delimited field as a decimal."""
    return parse_decimal(f"split_part({expr}, '{separator}', 1)")


def parse_loan_date(expr: str) -> str:
    """Build SQL that parses a date formatted like `Dec-2011` or `2011-12-15`."""
    return rf"""CASE
        WHEN contains({expr}, '0000') THEN NULL
        WHEN regexp_full_match({expr}, ' *[A-Za-z]{{3}}-\d{{4}} *')
            THEN try_strptime(trim({expr}), '%b-%Y')::DATE
        WHEN regexp_full_match({expr}, ' *\d{{4}}-\d\d-\d\d *')
            THEN try_cast(trim({expr}) AS DATE) END"""
