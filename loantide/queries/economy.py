"""Economic time series and panels for states and local areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loantide.functions.dates import parse_loan_date
from loantide.operators import economy
from loantide.plans import refresh
from loantide.scope import PANEL_PERIOD, Period
from loantide.sources.saved_table import get_output_table
from loantide.sources.tables import read_table, build_state_dimension


def macro_panel(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] | None = None,
    period: Period = PANEL_PERIOD,
) -> DataFrame:
    """Return monthly unemployment, house prices and income with lags, ordered by state and date.

    `states` lists postal abbreviations and defaults to the study states in `data_dir`.
    """
    series, study_states = read_series_and_states(spark, data_dir)
    regions = study_states if states is None else build_state_dimension(spark, states)
    return economy.build_macro_panel(series, regions, period=period).orderBy(
        "state_code", "month_start"
    )


def state_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each state's three series are missing or have gaps, which misalign lags."""
    return economy.series_coverage(*read_series_and_states(spark, data_dir))


def loans_asof_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan to its state's latest observations as of the issue date, even mid-month."""
    loans = read_table(spark, data_dir, "loans").selectExpr(
        "loan_id", "addr_state", f"{parse_loan_date('issue_d')} AS issue_d"
    )
    observations = economy.select_series(*read_series_and_states(spark, data_dir))
    return economy.join_measures_as_of(loans, "addr_state", "issue_d", observations)


def series_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area observation with its lagged level and one- and three-step differences."""
    return economy.with_lags(read_table(spark, data_dir, "area_series"))


def align_area_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each area's monthly, quarterly and yearly series by date, without forward-filling."""
    return economy.align_series(*_read_series_and_areas(spark, data_dir), "area_code")


def area_macro_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lagged, forward-filled monthly panel for each local area, with its state code."""
    series, areas = _read_series_and_areas(spark, data_dir)
    panel = economy.build_macro_panel(series, areas, "area_code").join(
        areas, "area_code", "left"
    )
    return panel.selectExpr(
        "area_code", "month_start", "state_code", *economy.PANEL_COLUMNS
    )


def merge_series_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the area series table if it doesn't exist, then upsert the refetched observations."""
    table = get_output_table(spark, output, "series")
    if not table.exists():
        refresh.save_series(table, read_table(spark, data_dir, "area_series"))
    revisions = read_table(spark, data_dir, "series_revisions")
    refresh.merge_revisions(
        table, get_output_table(spark, output, "fetch_log"), revisions
    )
    return table.read()


def refresh_area_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the area panel table if it doesn't exist, apply revisions and return changed rows."""
    series, areas = _read_series_and_areas(spark, data_dir)
    table = get_output_table(spark, output, "area_panel")
    if not table.exists():
        refresh.save_panel(
            table, economy.build_macro_panel(series, areas, "area_code"), "area_code"
        )
    revisions = read_table(spark, data_dir, "series_revisions")
    return refresh.refresh_panel(table, series, revisions, areas, "area_code")


def read_series_and_states(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the staged `state_series` and `study_states` tables."""
    return read_table(spark, data_dir, "state_series"), read_table(
        spark, data_dir, "study_states"
    )


def _read_series_and_areas(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "area_series"), read_table(
        spark, data_dir, "study_areas"
    )
