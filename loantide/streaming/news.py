"""Streaming jobs that compute news tone from files, archives and records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loantide.functions.dates import is_daily_filename, parse_date_prefix
from loantide.functions.sql import with_expr_columns, aliased_columns
from loantide.operators import tone
from loantide.plans.ingest import split_totals_and_bad_lines
from loantide.runtime import broadcast_if_small, cached, materialize
from loantide.scope import NEWS_PERIOD, Period
from loantide.sources import archives, news_files, text_files
from loantide.sources.saved_table import SavedTable
from loantide.streaming import progress

_TOTALS_SCHEMA = "file_date date, state_code string, records bigint, score_sum double"
_MONTHLY_SCHEMA = (
    "ym string, state_code string, days_with_tone bigint, records bigint, tone double"
)


@dataclass(frozen=True)
class _ToneJob:
    """Base class for tone jobs, holding the output directory, study states and period."""

    output: str
    states: DataFrame
    period: Period = NEWS_PERIOD

    def saved(self, name: str) -> SavedTable:
        """Return the table `name` stored under `output`."""
        return SavedTable(self.states.sparkSession, f"{self.output}/{name}")

    def _start(
        self, writer: DataStreamWriter, trigger_interval: str | None
    ) -> StreamingQuery:
        return progress.start(
            self.states.sparkSession, writer, self.output, trigger_interval
        )

    def _add_totals(self, totals: DataFrame, run_id: str, *count_cols: str) -> None:
        """Merge totals into the saved table (bounded by the calendar) as a batch's last step."""
        table = self.saved("daily_totals")
        totals = totals.join(self.states, "state_code", "left_semi")
        if table.exists():
            totals = totals.unionByName(table.read(), allowMissingColumns=True)
        table.replace(tone.sum_daily_totals(totals, *count_cols), run=run_id)

    def _pooled_tone(self, *count_cols: str) -> DataFrame:
        """Compute daily tone from the totals of all completed batches."""
        schema = ", ".join([_TOTALS_SCHEMA, *(f"{name} bigint" for name in count_cols)])
        return tone.compute_mean_tone(
            self.saved("daily_totals").read_or_empty(schema), *count_cols
        )


class DailyToneFileJob(_ToneJob):
    """Updates daily tone as daily news files arrive. Invalid lines go to the `quarantine` table."""

    def start(
        self,
        path: str,
        files_per_batch: int | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Process the files under `path` that no previous run has read."""
        reader = progress.build_file_stream_reader(
            self.states.sparkSession, files_per_batch
        )
        lines = news_files.daily_lines(text_files.read_lines(reader, path), self.period)
        return self._start(
            lines.writeStream.foreachBatch(self.add_batch), trigger_interval
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's invalid lines and totals, skipping replays of completed batches."""
        if self.saved("daily_totals").has_run(run_id := f"batch-{batch_id}"):
            return
        with cached(batch_df):
            lines = text_files.with_positions(batch_df)
            headers = news_files.first_lines(
                lines.filter("split_start = 0"), "position"
            )
            totals, bad_lines = split_totals_and_bad_lines(
                news_files.check_lines(lines, headers)
            )
        self.saved("quarantine").append(news_files.quarantine_rows(bad_lines), run_id)
        self._add_totals(totals, run_id)

    def daily_tone(self) -> DataFrame:
        """Return `records` and `tone` for each day and state with news so far."""
        return self._pooled_tone()


class DailyToneArchiveJob(_ToneJob):
    """Computes daily tone from downloads, logging each id and its `failed` flag in `archives`.

    Payloads are decompressed and aggregated in the task that reads them. Only ids and totals
    are shuffled, and the stream itself is stateless.
    """

    def start(
        self, downloads: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process a stream of archive rows, deduplicating by `archive_id`."""
        archives_df = archives.news_archives(downloads, self.period).select(
            "archive_id", "payload"
        )
        return self._start(
            archives_df.writeStream.foreachBatch(self.add_batch), trigger_interval
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's new ids and their totals, skipping replays of completed batches."""
        if self.saved("daily_totals").has_run(run_id := f"batch-{batch_id}"):
            return
        archive_log = self.saved("archives")
        if archive_log.exists():
            seen_ids = (
                archive_log.read().filter(f"batch_id < {batch_id}").select("archive_id")
            )
            duplicate_ids = seen_ids.join(
                batch_df.select("archive_id"), "archive_id", "left_semi"
            )
            batch_df = batch_df.join(
                broadcast_if_small(duplicate_ids), "archive_id", "left_anti"
            )
        copy_totals = materialize(self._totals_per_copy(batch_df))
        is_first_copy = "copy = min(copy) OVER (PARTITION BY archive_id)"
        deduped_df = with_expr_columns(copy_totals, is_first=is_first_copy).filter(
            "is_first"
        )
        status_df = deduped_df.selectExpr(
            "archive_id", "failed", f"{batch_id}L AS batch_id"
        )
        archive_log.append(status_df.distinct(), run_id)
        self._add_totals(
            with_expr_columns(deduped_df, archives="1L"), run_id, "archives"
        )

    def _totals_per_copy(self, df: DataFrame) -> DataFrame:
        """Aggregate by delivered archive `copy`, day and region, with at least one row per copy."""
        file_name = "substring_index(member_name, '/', -1)"
        is_in_scope = is_daily_filename(file_name, news_files.FILE_SUFFIX, self.period)
        chunks = with_expr_columns(
            archives.text_chunks(
                with_expr_columns(df, copy="monotonically_increasing_id()")
            ),
            file_date=f"if({is_in_scope}, {parse_date_prefix(file_name)}, NULL)",
            text=f"if({is_in_scope}, text, NULL)",
        )
        checked_df = news_files.check_laid_out(
            archives.chunk_lines(news_files.with_layout(chunks))
        )
        region_expr = (
            "explode_outer(if(verdict = 'good', array_distinct(regions), NULL))"
        )
        return (
            with_expr_columns(tone.locate(checked_df), state_code=region_expr)
            .groupBy("archive_id", "copy", "failed", *tone.STATE_DAY_KEYS)
            .agg(*aliased_columns(records="count(score)", score_sum="sum(score)"))
        )

    def failed_archives(self) -> DataFrame:
        """Return the ids of the archives that could not be processed."""
        log_df = self.saved("archives").read_or_empty(
            "archive_id bigint, failed boolean"
        )
        return log_df.filter("failed").select("archive_id")

    def daily_tone(self) -> DataFrame:
        """Return `records`, `tone` and the `archives` count per day and state with news so far."""
        return self._pooled_tone("archives")


class MonthlyToneJob(_ToneJob):
    """Updates monthly tone from a stream of news records, revising past months for late data.

    Streaming state is a sum and count per day and state: bounded by the period, not input volume.
    """

    def start(
        self, news: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process a stream of news records."""
        totals = tone.aggregate_region_totals(tone.locate(news), self.period)
        writer = totals.writeStream.outputMode("complete").foreachBatch(self.publish)
        return self._start(writer, trigger_interval)

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        """Overwrite the monthly table from the running totals. Idempotent on replay."""
        daily = tone.compute_mean_tone(
            totals.join(self.states, "state_code", "left_semi")
        )
        self.saved("monthly_tone").replace(
            tone.monthly_tone(daily), run=f"batch-{batch_id}"
        )

    def monthly_tone(self) -> DataFrame:
        """Return the mean of the daily means for each month and state with news so far."""
        return self.saved("monthly_tone").read_or_empty(_MONTHLY_SCHEMA)
