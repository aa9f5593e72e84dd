"""Ingest downloaded archives and raw files into the daily tone and loan staging tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loantide.functions.sql import with_expr_columns, aliased_columns
from loantide.operators import loans as loan_ops
from loantide.operators import tone
from loantide.runtime import materialize_columnar
from loantide.scope import NEWS_PERIOD, Period
from loantide.sources import archives, loan_files, news_files, text_files, unpacking
from loantide.sources.saved_table import SavedTable


def unpack_news(
    spark: SparkSession, source_dir: str, target_dir: str, period: Period = NEWS_PERIOD
) -> DataFrame:
    """Extract the period's daily news archives into `target_dir` and return the report."""
    select_archives = partial(archives.news_archives, period=period)
    return select_archives(
        unpacking.unpack(
            archives.list_archives(spark, source_dir, select_archives), target_dir
        )
    )


def unpack_loans(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    cohorts: Sequence[str] = loan_files.COHORTS,
) -> DataFrame:
    """Extract the loan archives for `cohorts` into `target_dir` and return the report."""
    select_archives = partial(archives.loan_archives, cohorts=cohorts)
    return select_archives(
        unpacking.unpack(
            archives.list_archives(spark, source_dir, select_archives), target_dir
        )
    )


def split_totals_and_bad_lines(checked_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return totals of valid lines per file split and region, and the lines that failed validation.

    Both outputs share one scan of the raw text, and valid lines are aggregated before any write.
    """
    error_struct = "struct(position, verdict, field_count, line_text)"
    mentions = with_expr_columns(
        tone.locate(checked_lines),
        fault=f"if({news_files.IS_BAD}, {error_struct}, NULL)",
    )
    regions = "if(verdict = 'good', array_distinct(regions), NULL)"
    aggregated = materialize_columnar(
        mentions.selectExpr(
            "*", f"posexplode_outer({regions}) AS (mention, state_code)"
        )
        .groupBy("file_path", "file_name", "split_start", *tone.STATE_DAY_KEYS, "fault")
        .agg(
            *aliased_columns(
                records="count(score)",
                score_sum="sum(score)",
                lines="count_if(coalesce(mention, 0) = 0)",
                first_position="min(position)",
            )
        )
    )
    totals = aggregated.filter("state_code IS NOT NULL").drop(
        "fault", "lines", "first_position"
    )
    bad_lines = aggregated.filter("fault IS NOT NULL").select(
        "file_path", "file_name", "split_start", "fault.*"
    )
    return totals, text_files.number_lines(bad_lines, aggregated)


def read_news_folder(
    spark: SparkSession,
    source_dir: str,
    quarantine_table: SavedTable,
    period: Period = NEWS_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Read the daily news files and return `records` and `score_sum` per file split and region.

    Bad lines are written to `quarantine_table`. Strict mode then raises `BadNewsLineError` if any
    were found.
    """
    totals, bad_lines = split_totals_and_bad_lines(
        news_files.check_folder(spark, source_dir, period)
    )
    news_files.quarantine(bad_lines, quarantine_table, strict)
    return totals


def save_daily_tone(
    totals: DataFrame,
    states: DataFrame,
    table: SavedTable,
    period: Period = NEWS_PERIOD,
) -> DataFrame:
    """Overwrite `table` with the tone for every state and day, and return the saved rows."""
    table.replace(
        tone.fill_missing_days(
            tone.compute_mean_tone(tone.sum_daily_totals(totals)), states, period
        )
    )
    return table.read()


def has_tone(daily_tone: DataFrame | None) -> bool:
    """Return whether any news has been loaded. If not, the study omits tone."""
    return daily_tone is not None and not daily_tone.isEmpty()


def build_loan_stage(
    loans: DataFrame, daily_tone: DataFrame | None = None
) -> DataFrame:
    """Add the label and features to finished loans, and outer-join monthly tone if available."""
    labelled_loans = loan_ops.with_features(loan_ops.filter_finished_loans(loans))
    if not has_tone(daily_tone):
        return loan_ops.with_state_month(labelled_loans)
    return loan_ops.join_tone(labelled_loans, tone.monthly_tone(daily_tone))


def save_loan_stage(
    loans: DataFrame, daily_tone: DataFrame | None, table: SavedTable
) -> DataFrame:
    """Overwrite `table` with the loan stage (see `build_loan_stage`) and return the saved rows.

    Months without loans are derived from the rows just written, to avoid parsing the loans twice.
    """
    if has_tone(daily_tone):
        tone_lookup = loan_ops.build_tone_lookup(tone.monthly_tone(daily_tone))
        find_unmatched_tone = partial(loan_ops.tone_without_loans, tone=tone_lookup)
        table.replace(
            loan_ops.with_tone(build_loan_stage(loans), tone_lookup),
            supplement=find_unmatched_tone,
        )
    else:
        table.replace(build_loan_stage(loans))
    return table.read()


def reload_loan_stage(table: SavedTable, daily_tone: DataFrame | None) -> DataFrame:
    """Read the saved loans, drop any stored tone and join the given tone if available."""
    loans = table.read().filter("paid IS NOT NULL").drop("tone", "side")
    if not has_tone(daily_tone):
        return loans
    return loan_ops.join_tone(loans, tone.monthly_tone(daily_tone))
