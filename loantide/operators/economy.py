"""Regional economic time series: lags, the monthly panel, coverage and as-of joins.

A region is a state or a local area, identified by the `key` column of a regions table. A series has
at most one observation per date, so window partition sizes are bounded by the number of dates,
regardless of the number of regions.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loantide.functions.dates import month_number, month_starts_in_period
from loantide.functions.numbers import finite
from loantide.functions.sql import array, with_expr_columns, aliased_columns
from loantide.runtime import broadcast_if_small
from loantide.scope import PANEL_PERIOD, Period

# Number of observations to lag by, since statistics are published after their reference date.
PUBLICATION_LAG = 2


@dataclass(frozen=True)
class Measure:
    """An economic measure, whose series id for region R is `id_prefix + R + id_suffix`."""

    name: str
    lag_prefix: str
    date_column: str
    id_prefix: str
    id_suffix: str
    months_per_step: int

    @property
    def panel_columns(self) -> dict[str, str]:
        """A mapping from each of the measure's panel columns to its `with_lags` source column."""
        return {
            self.name: "obs_value",
            f"{self.lag_prefix}_d1_l2": "d1_l2",
            f"{self.lag_prefix}_d3_l2": "d3_l2",
            f"{self.lag_prefix}_l2": "level_l2",
        }


# Unemployment rate, house price index and median household income.
MEASURES = (
    Measure("unemp", "unemp", "unemp_date", "", "UR", months_per_step=1),
    Measure("hpi", "hpi", "hpi_date", "", "STHPI", months_per_step=3),
    Measure(
        "median_income", "inc", "income_date", "MEHOINUS", "A672N", months_per_step=12
    ),
)
PANEL_COLUMNS = tuple(
    column for measure in MEASURES for column in measure.panel_columns
)


def build_series_ids(regions: DataFrame, key: str = "state_code") -> DataFrame:
    """Return the expected `series_id` and `months_per_step` for each region and `measure`."""
    series_structs = array(
        f"struct('{m.name}' AS measure, concat('{m.id_prefix}', {key}, '{m.id_suffix}') "
        f"AS series_id, {m.months_per_step} AS months_per_step)"
        for m in MEASURES
    )
    return regions.selectExpr(key, f"inline({series_structs})")


def select_series(
    series: DataFrame, regions: DataFrame, key: str = "state_code"
) -> DataFrame:
    """Select observations for `regions`, parsing the region and `measure` from `series_id`."""
    when_clauses = " ".join(
        f"WHEN series_id LIKE '{m.id_prefix}%{m.id_suffix}' THEN struct('{m.name}' AS measure, "
        f"substr(series_id, {len(m.id_prefix) + 1}, "
        f"length(series_id) - {len(m.id_prefix + m.id_suffix)}) AS region)"
        for m in MEASURES
    )
    tagged = with_expr_columns(series, tag=f"CASE {when_clauses} END").selectExpr(
        f"tag.region AS {key}",
        "tag.measure",
        "obs_date",
        f"{finite('obs_value')} AS obs_value",
    )
    return tagged.join(regions, key, "left_semi")


def with_lags(
    series: DataFrame, keys: Sequence[str] = ("series_id",), lag: int = PUBLICATION_LAG
) -> DataFrame:
    """Add the value lagged by `lag` observations, and its one-step and three-step differences.

    Offsets count observations, including null ones, rather than calendar months.
    """

    def lag_sql(offset: int) -> str:
        return f"lag(obs_value, {offset}) OVER (PARTITION BY {', '.join(keys)} ORDER BY obs_date)"

    return with_expr_columns(
        with_expr_columns(series, obs_value=finite("obs_value")),
        **{
            f"level_l{lag}": lag_sql(lag),
            f"d1_l{lag}": f"{lag_sql(lag)} - {lag_sql(lag + 1)}",
            f"d3_l{lag}": f"{lag_sql(lag)} - {lag_sql(lag + 3)}",
        },
    )


def forward_fill(
    df: DataFrame, key: str, order_by: str, columns: Iterable[str]
) -> DataFrame:
    """Replace each null in `columns` with the last preceding non-null value for the same key."""
    window_spec = f"PARTITION BY {key} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return with_expr_columns(
        df,
        **{column: f"last({column}, true) OVER ({window_spec})" for column in columns},
    )


def align_series(
    series: DataFrame,
    regions: DataFrame,
    key: str = "state_code",
    period: Period = PANEL_PERIOD,
) -> DataFrame:
    """Pivot each region's measures over all calendar months and observed dates, without filling."""
    pivot_exprs = {m.name: _pivot_measure(m, "obs_value") for m in MEASURES}
    return (
        _add_calendar_rows(series, regions, key, period)
        .groupBy(key, "obs_date")
        .agg(*aliased_columns(on_calendar="bool_or(measure IS NULL)", **pivot_exprs))
    )


def build_macro_panel(
    series: DataFrame,
    regions: DataFrame,
    key: str = "state_code",
    period: Period = PANEL_PERIOD,
) -> DataFrame:
    """Build one row per region and `month_start`, with each measure's level and lagged columns.

    Lags are computed over the full series, then quarterly and yearly columns are forward-filled.
    Pre-period and mid-month dates are dropped last, so they still contribute to lags and fills.
    Months observed after the period ends are retained. All steps share one shuffle by region.
    """
    by_region = _add_calendar_rows(series, regions, key, period).repartition(key)
    pivot_exprs = {
        column: _pivot_measure(m, source)
        for m in MEASURES
        for column, source in m.panel_columns.items()
    }
    aligned = (
        with_lags(by_region, (key, "measure"))
        .groupBy(key, "obs_date")
        .agg(*aliased_columns(**pivot_exprs))
    )
    low_frequency_columns = [
        column for m in MEASURES if m.months_per_step > 1 for column in m.panel_columns
    ]
    return (
        forward_fill(aligned, key, "obs_date", low_frequency_columns)
        .filter(f"day(obs_date) = 1 AND obs_date >= DATE '{period.first}'")
        .withColumnRenamed("obs_date", "month_start")
    )


def series_coverage(
    series: DataFrame, regions: DataFrame, key: str = "state_code"
) -> DataFrame:
    """Report the date range, missing values and date gaps for each region and measure."""
    expected_series = build_series_ids(regions, key)
    interval_clauses = " ".join(
        f"WHEN '{m.name}' THEN {m.months_per_step}" for m in MEASURES
    )
    is_on_schedule = f"day(obs_date) = 1 AND {month_number('obs_date')} % CASE measure {interval_clauses} END = 0"
    observed_stats = (
        select_series(series, regions, key)
        .groupBy(key, "measure")
        .agg(
            *aliased_columns(
                observations="count(*)",
                missing_values="count_if(obs_value IS NULL)",
                mid_month="count_if(day(obs_date) > 1)",
                first_date="min(obs_date)",
                last_date="max(obs_date)",
                on_schedule=f"count_if({is_on_schedule})",
            )
        )
    )
    first_month = f"{month_number('first_date')} + if(day(first_date) > 1, 1, 0)"
    expected_count = (
        f"floor({month_number('last_date')} / months_per_step) "
        f"- ceil(({first_month}) / months_per_step) + 1"
    )
    return (
        with_expr_columns(
            expected_series.join(observed_stats, [key, "measure"], "left"),
            gaps=f"{expected_count} - on_schedule",
        )
        .drop("months_per_step", "on_schedule")
        .fillna(0)
    )


def join_measures_as_of(
    df: DataFrame,
    region_column: str,
    date_column: str,
    observations: DataFrame,
    key: str = "state_code",
) -> DataFrame:
    """Add each measure's latest value and date for the row's region, on or before `date_column`.

    `observations` is the output of `select_series`. Only the distinct region and date pairs of `df`
    enter the window sort, which avoids skew when one region has most of the rows.
    """
    lookup_keys = (
        df.selectExpr(f"{region_column} AS {key}", f"{date_column} AS obs_date")
        .dropna()
        .distinct()
    )
    timeline = observations.filter("obs_value IS NOT NULL").unionByName(
        lookup_keys, allowMissingColumns=True
    )
    measure_exprs = {
        column: f"if(measure = '{m.name}', {source}, NULL)"
        for m in MEASURES
        for column, source in ((m.name, "obs_value"), (m.date_column, "obs_date"))
    }
    as_of_lookup = (
        forward_fill(
            with_expr_columns(timeline, **measure_exprs),
            key,
            "obs_date, measure NULLS LAST",
            measure_exprs,
        )
        .filter("measure IS NULL")
        .selectExpr(
            f"{key} AS {region_column}", f"obs_date AS {date_column}", *measure_exprs
        )
    )
    joined = df.join(
        broadcast_if_small(as_of_lookup), [region_column, date_column], "left"
    )
    return joined.select(*df.columns, *measure_exprs)


def _add_calendar_rows(
    series: DataFrame, regions: DataFrame, key: str, period: Period
) -> DataFrame:
    """Union the regions' observations with a monthly date spine whose `measure` is null."""
    calendar = regions.selectExpr(
        key, f"explode({month_starts_in_period(period)}) AS obs_date"
    )
    return select_series(series, regions, key).unionByName(
        calendar, allowMissingColumns=True
    )


def _pivot_measure(measure: Measure, column: str) -> str:
    return f"max(if(measure = '{measure.name}', {column}, NULL))"
