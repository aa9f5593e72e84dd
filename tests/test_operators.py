"""Tests for the tone, economy, loan and modelling operators against hand-computed results."""

import math
from datetime import date

import pytest

from loantide.operators import economy, loans, modelling, tone
from loantide.queries import economy as economy_jobs
from loantide.runtime import create_small_dataframe
from loantide.scope import Period
from tests.support import places, collect_sorted_rows, make_staged_df

JANUARY = [date(2014, 1, day) for day in (1, 2, 3)]


def news(spark, *records):
    columns = ("file_date", "locations", "tone", "numarts")
    return make_staged_df(
        spark,
        "news_records",
        [dict(zip(columns, row, strict=False)) for row in records],
    )


def series(spark, **observations):
    rows = [
        {"series_id": series_id, "obs_date": day, "obs_value": value}
        for series_id, values in observations.items()
        for day, value in values.items()
    ]
    return make_staged_df(spark, "state_series", rows)


def make_monthly_values(year, *values):
    return {date(year, month, 1): value for month, value in enumerate(values, 1)}


def test_daily_tone_counts_record_once_per_state_without_article_weighting(
    spark, states
):
    ny_twice = places("US/USNY", "US/USNY")
    ny_once = places("US/USNY", "US/USDC")
    records = news(spark, (JANUARY[0], ny_twice, "1"), (JANUARY[0], ny_once, "4,9", 9))
    assert collect_sorted_rows(tone.compute_daily_tone(records, states)) == [
        (JANUARY[0], "NY", 2, 2.5)
    ]


@pytest.mark.parametrize(
    ("locate", "counted"),
    [
        (tone.locate, ["CA", "NY"]),
        (lambda records: tone.locate(records, same_slot=True), ["NY"]),
        (lambda records: tone.locate(records, slots=1), []),
        (lambda records: tone.locate(records, slots=4), ["CA", "NY", "WY"]),
        (tone.locate_everywhere, ["NY", "WY"]),
    ],
)
def test_location_strategy_selects_expected_states(spark, states, locate, counted):
    records = news(
        spark, (JANUARY[0], places("CA/CA", "US/USNY", "UK/UK", "US/USWY"), "1")
    )
    totals = tone.daily_totals(locate(records), states)
    assert collect_sorted_rows(totals, "state_code") == [(state,) for state in counted]


def test_monthly_tone_is_mean_of_daily_means(spark, states):
    scores = [(JANUARY[0], "1", 1), (JANUARY[0], "3", 0), (JANUARY[1], "8", 6)]
    records = news(
        spark, *((day, places("US/USNY"), score, n) for day, score, n in scores)
    )
    daily_df = tone.fill_missing_days(
        tone.compute_daily_tone(records, states), states, Period(*JANUARY[::2])
    )
    assert collect_sorted_rows(tone.monthly_tone(daily_df)) == [
        ("2014-01", "CA", 0, 0, None),
        ("2014-01", "NY", 2, 3, 5.0),
        ("2014-01", "WY", 0, 0, None),
    ]
    assert collect_sorted_rows(tone.compare_weightings(records, states)) == [
        ("2014-01", "NY", 3, 7, 5, 4, 7)
    ]


def test_flatten_tone_maps_sorts_rows_and_drops_null_dates(spark):
    maps = spark.sql(
        "VALUES ('20140201', map('NY', 3D)), (NULL, map('NY', 9D)), "
        "('20140131', map('NY', NULL, 'CA', 1D))"
    ).toDF("day_key", "tones")
    assert list(map(tuple, tone.flatten_tone_maps(maps).collect())) == [
        ("20140131", "CA", "2014-01-31", "2014-01", 1.0, 2, 1),
        ("20140131", "NY", "2014-01-31", "2014-01", None, 2, 2),
        ("20140201", "NY", "2014-02-01", "2014-02", 3.0, 1, 3),
    ]


def test_lags_are_offset_by_observation_count(spark):
    lagged_df = economy.with_lags(
        series(spark, x=make_monthly_values(2010, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0))
    )
    assert [row[3:] for row in collect_sorted_rows(lagged_df)] == [
        (None, None, None),
        (None, None, None),
        (1, None, None),
        (2, 1, None),
        (4, 2, None),
        (8, 4, 7),
    ]


def test_forward_fills_low_frequency_measures_but_not_unemployment(spark, states):
    observations = series(
        spark,
        NYUR=make_monthly_values(2007, 5.0, math.nan, 6.0, 7.0, 8.0),
        NYSTHPI={
            date(2006, 7, 1): 90.0,
            date(2006, 10, 1): 100.0,
            date(2007, 2, 15): 104.0,
        },
        DCUR=make_monthly_values(2007, 1.0),
    )
    panel = economy.build_macro_panel(
        observations, states, period=Period(date(2007, 1, 1), date(2007, 4, 1))
    )
    assert collect_sorted_rows(
        panel.filter("state_code = 'NY'"), "month_start", "unemp", "hpi", "hpi_l2"
    ) == [
        (date(2007, 1, 1), 5, 100, None),
        (date(2007, 2, 1), None, 100, None),
        (date(2007, 3, 1), 6, 104, 90),
        (date(2007, 4, 1), 7, 104, 90),
        (date(2007, 5, 1), 8, 104, 90),
    ]
    assert (
        collect_sorted_rows(panel.filter("state_code != 'NY'"), "unemp", "hpi")
        == [(None, None)] * 8
    )


def test_macro_panel_output_is_sorted(spark, data_dir):
    keys = [row[:2] for row in economy_jobs.macro_panel(spark, data_dir).collect()]
    assert keys == sorted(keys)


def test_as_of_join_excludes_future_observations(spark, states):
    observations = economy.select_series(
        series(spark, NYUR=make_monthly_values(2014, 5.0, None, 7.0)), states
    )
    days = [date(2013, 12, 31), date(2014, 2, 28), date(2014, 3, 1), None]
    left_df = create_small_dataframe(
        spark, [("NY", day) for day in days], "state string, day date"
    )
    joined_df = economy.join_measures_as_of(left_df, "state", "day", observations)
    assert collect_sorted_rows(joined_df, "day", "unemp", "unemp_date") == [
        (None, None, None),
        (days[0], None, None),
        (days[1], 5, date(2014, 1, 1)),
        (days[2], 7, days[2]),
    ]


def test_builds_features_for_finished_loans_only(spark):
    loan = {"title": " é😀 ", "loan_amnt": 1e3}
    loan |= {"issue_d": "Jan-2014", "earliest_cr_line": "Jan-2004"}
    income_by_status = {
        "Fully Paid": 5e4,
        "Charged Off": 0.0,
        "Other: Fully Paid": 1.0,
        None: 1.0,
    }
    rows = [
        loan | {"loan_status": status, "annual_inc": income}
        for status, income in income_by_status.items()
    ]
    features = loans.build_finished_features(make_staged_df(spark, "loans", rows))
    assert collect_sorted_rows(
        features, "paid", "len_title", "len_cr_history", "lfrac_inc"
    ) == [
        (0, 4, 3653, None),
        (1, 4, 3653, 0.02),
    ]


def test_complete_cases_require_only_selected_predictors(spark):
    rows = [(1, 1, "", 0.0, None), (2, 1, "a", math.inf, 1.0), (3, 0, None, 1.0, 1.0)]
    schema = "loan_id bigint, paid int, term string, dti double, tone double"
    df = create_small_dataframe(spark, rows, schema)
    assert collect_sorted_rows(
        modelling.select_complete_cases(df, ["dti", "term"])
    ) == [(1, 1, 0.0, "")]
    assert modelling.select_complete_cases(df).isEmpty()
