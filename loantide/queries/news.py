"""Queries for news records, raw lines, archives and state-level news tone."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loantide.operators import tone
from loantide.plans import refresh
from loantide.sources import archives, news_files
from loantide.sources.saved_table import get_output_table
from loantide.sources.tables import read_table


def us_news_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and first three locations of records where any of the three is in the US."""
    return tone.extract_us_slots(read_table(spark, data_dir, "news_records"))


def state_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per US record and mentioned state, flagging foreign region code matches."""
    return tone.extract_state_mentions(*read_news_and_states(spark, data_dir))


def daily_state_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score for every state and study day, or null if there are no mentions."""
    news, states = read_news_and_states(spark, data_dir)
    return tone.fill_missing_days(tone.compute_daily_tone(news, states), states)


def monthly_state_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily tone for every state and study month."""
    news, states = read_news_and_states(spark, data_dir)
    return tone.fill_missing_months(
        tone.monthly_tone(tone.compute_daily_tone(news, states)), states
    )


def daily_tone_all_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily tone from all locations in each record, counting only those in the US."""
    news, states = read_news_and_states(spark, data_dir)
    return tone.compute_mean_tone(
        tone.daily_totals(tone.locate_everywhere(news), states)
    )


def tone_weighting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly tone weighted by day (as in the study), by record and by article count."""
    return tone.compare_weightings(*read_news_and_states(spark, data_dir))


def tone_map_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save daily tone as one map per day, then reload it as rows ordered by day and state."""
    table = get_output_table(spark, output, "tone_maps")
    table.replace(tone.pack_tone_maps(daily_state_tone(spark, data_dir)))
    return tone.flatten_tone_maps(table.read())


def upsert_daily_tone(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2014, 11, 15),
) -> DataFrame:
    """Save daily tone for news that arrived before `cutoff`, then merge in the later arrivals."""
    news, states = read_news_and_states(spark, data_dir)
    table = get_output_table(spark, output, "daily_totals")
    before_cutoff = f"arrived_at < TIMESTAMP_NTZ '{cutoff}'"
    refresh.merge_news(
        table, news.filter(before_cutoff), states, run=f"before {cutoff}"
    )
    refresh.merge_news(
        table, news.filter(f"NOT {before_cutoff}"), states, run=f"since {cutoff}"
    )
    return refresh.read_merged_daily_tone(table, run=f"since {cutoff}")


def quarantine_news_lines(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine invalid news lines with a reason; if `strict`, then raise if any were found."""
    validated_lines = news_files.check_line_table(
        read_table(spark, data_dir, "news_lines")
    )
    table = get_output_table(spark, output, "quarantine")
    return news_files.quarantine(
        news_files.bad_lines(validated_lines), table, strict
    ).drop("file_path")


def news_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file availability, arrival lag and valid and invalid line counts per study day."""
    lines = read_table(spark, data_dir, "news_lines")
    return news_files.day_coverage(news_files.check_line_table(lines))


def read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text lines from all staged archives, with one error row per unreadable archive."""
    staged_archives = read_table(spark, data_dir, "source_archives").select(
        "archive_id", "payload"
    )
    return archives.archive_lines(staged_archives).drop("member_no")


def read_news_and_states(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the staged `news_records` and `study_states` tables."""
    return read_table(spark, data_dir, "news_records"), read_table(
        spark, data_dir, "study_states"
    )
