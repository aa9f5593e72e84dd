"""Tests for scalar SQL functions, using hand-picked values."""

import math
from datetime import date

import pytest

from loantide.functions import dates, locations, numbers
from loantide.functions.sql import identifier, literal
from loantide.runtime import session_settings, create_small_dataframe
from loantide.scope import NEWS_PERIOD, PANEL_PERIOD, Period
from tests.support import places


def apply_sql_function(spark, function, values, sql_type="string"):
    """Apply a SQL function to each value and return a mapping from input to result."""
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {sql_type}")
    results = [row[0] for row in df.selectExpr(function("x")).collect()]
    return dict(zip(values, results, strict=True))


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("function", "good", "junk"),
    [
        (
            numbers.parse_decimal,
            {" 2 ": 2.0, "+3": 3.0, "-.5": -0.5, "4.": 4.0, "1E-2": 0.01},
            [
                "",
                ".",
                "1e999",
                "NaN",
                "Infinity",
                "1d",
                "0x10",
                "1.2.3",
                "\t1",
                "1\n",
                "٣",
                None,
            ],
        ),
        (
            numbers.parse_integer,
            {" +7 ": 7, "-2147483648": -(2**31), "007": 7},
            ["", "1.0", "2147483648", "1e3", None],
        ),
        (numbers.first_number, {"1.5,2,x": 1.5, "3": 3.0}, [",1", "n/a,1"]),
        (
            numbers.parse_percent,
            {" 10.65%": 10.65, "7": 7.0, "5%%x": 5.0},
            ["%", "12,5%"],
        ),
        (
            dates.parse_loan_date,
            {
                "Dec-2011": date(2011, 12, 1),
                " mAY-1985 ": date(1985, 5, 1),
                "2012-02-29 ": date(2012, 2, 29),
            },
            [
                "Jan-85",
                "June-2014",
                "2013-02-29",
                "2014-2-3",
                "2014",
                "Jan-0000",
                "",
                None,
            ],
        ),
        (
            dates.parse_day_key,
            {"20140131": date(2014, 1, 31)},
            ["20140231", "2014013", None],
        ),
        (
            locations.home_regions,
            {
                places("US/USNY", "CA/CA", "US/USNY", "UK/UK", "US/USTX"): [
                    "NY",
                    "NY",
                    "TX",
                ],
                "1#cut;1#Name#US#USCA": ["CA"],
                "1#Na#me#US#USCA#0;1#N#US#Y": ["Y"],
                "": [],
            },
            [None],
        ),
    ],
)
def test_parsing(spark, function, good, junk, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_sql_function(
            spark, function, [*good, *junk]
        ) == good | dict.fromkeys(junk)


def test_non_finite_numbers_become_null(spark):
    values = [1.5, 0.0, -1.7e308, math.inf, -math.inf, math.nan, None]
    results = apply_sql_function(spark, numbers.finite, values, "double")
    assert list(results.values()) == [1.5, 0.0, -1.7e308, None, None, None, None]


def test_non_finite_ratios_become_null(spark):
    results = apply_sql_function(
        spark, lambda x: numbers.ratio("1000D", x), [50_000.0, 0.0, 1e-320], "double"
    )
    assert list(results.values()) == [0.02, None, None]


def test_round_half_up_tolerates_floating_point_error(spark):
    values = [math.nextafter(0.512345, 0), 0.5123449]
    results = apply_sql_function(
        spark, lambda x: numbers.round_half_up(x, 5), values, "double"
    )
    assert list(results.values()) == [0.51235, 0.51234]


@pytest.mark.parametrize(
    "text", ["it's", "back\\", "${env:HOME}", "\\u0041", "a\tb\n", "😀%_", ""]
)
def test_literal_escapes_special_characters(spark, text):
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_identifier_quotes_special_characters(spark):
    assert spark.range(1).selectExpr(f"id AS {identifier('a `b`.c')}").columns == [
        "a `b`.c"
    ]


def test_period_date_sequences_and_validation(spark):
    days, months = spark.sql(
        f"SELECT {dates.days_in_period(NEWS_PERIOD)}, {dates.month_starts_in_period(PANEL_PERIOD)}"
    ).first()
    assert (len(days), days[0], days[-1]) == (1134, date(2013, 4, 1), date(2016, 5, 8))
    assert (len(months), months[0], months[-1]) == (
        113,
        date(2007, 1, 1),
        date(2016, 5, 1),
    )
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2014, 1, 2), date(2014, 1, 1))
