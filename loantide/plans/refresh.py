"""Incrementally refresh saved tables.

Each job rewrites only the partitions affected by its input. Jobs are idempotent, so they can be
rerun after either a completed or an interrupted run.
"""

import math

from pyspark.sql import DataFrame

from loantide.functions.dates import month_key
from loantide.functions.numbers import finite
from loantide.functions.sql import with_expr_columns, literal, aliased_columns
from loantide.operators import economy, tone
from loantide.operators.loans import build_finished_features
from loantide.runtime import materialize, materialize_with_count, create_small_dataframe
from loantide.scope import NEWS_PERIOD, PANEL_PERIOD, Period
from loantide.sources.loan_files import read_cohorts
from loantide.sources.saved_table import SavedTable

_OBSERVATION_KEYS = ["series_id", "obs_date"]
_MIN_ROWS_PER_PARTITION = 500


def merge_news(
    table: SavedTable,
    news: DataFrame,
    states: DataFrame,
    run: str,
    period: Period = NEWS_PERIOD,
) -> None:
    """Merge a batch of records, including late-arriving ones, into the saved daily totals.

    `run` identifies the batch, which is skipped if already applied. Rows for days without new
    records are unchanged, and files for months without new records are not rewritten.
    """
    if table.has_run(run):
        return
    totals = tone.daily_totals(tone.locate(news), states, period)
    incoming = with_expr_columns(totals, first_run=literal(run), last_run=literal(run))
    if not table.exists():
        table.replace(incoming, part_by=month_key("file_date"), run=run)
        return
    incoming = materialize(incoming)
    is_incoming = f"last_run = {literal(run)}"
    merged = (
        table.read_parts_of(incoming)
        .unionByName(incoming)
        .groupBy(*tone.STATE_DAY_KEYS)
        .agg(
            *aliased_columns(
                records="sum(records)",
                score_sum="sum(score_sum)",
                first_run=f"min_by(first_run, {is_incoming})",
                last_run=f"max_by(last_run, {is_incoming})",
            )
        )
    )
    table.replace_parts(merged, run=run)


def read_merged_daily_tone(table: SavedTable, run: str) -> DataFrame:
    """Read the daily tone maintained by `merge_news`, with the latest `run`'s `merge_action`."""
    action_expr = (
        f"CASE {literal(run)} WHEN first_run THEN 'inserted' WHEN last_run THEN 'updated' "
        "ELSE 'unchanged' END"
    )
    return tone.compute_mean_tone(table.read(), f"{action_expr} AS merge_action")


def save_loan_features(table: SavedTable, loans: DataFrame) -> None:
    """Save the features of all finished loans, partitioned by cohort."""
    table.replace(build_finished_features(loans), part_by="cohort")


def replace_cohort(table: SavedTable, source_dir: str, cohort: str) -> None:
    """Overwrite one cohort's loan feature partition from its extracts in `source_dir`.

    An empty download is treated as a failed download and leaves the table unchanged.
    """
    cohort_loans = read_cohorts(table.spark, source_dir, [cohort])
    if not cohort_loans.isEmpty():
        partitions_to_clear = create_small_dataframe(
            table.spark, [(cohort,)], "cohort string"
        )
        table.replace_parts(
            build_finished_features(cohort_loans), cleared=partitions_to_clear
        )


def save_series(table: SavedTable, series: DataFrame) -> None:
    """Save staged observations with the schema and partitioning that `merge_revisions` expects."""
    staged = with_expr_columns(
        series, obs_value=finite("obs_value"), fetches="0L", merge_action="'kept'"
    )
    table.replace(staged, part_by=_bucket_sql("series_id", series.count()))


def merge_revisions(
    table: SavedTable, fetch_log: SavedTable, revisions: DataFrame
) -> None:
    """Upsert refetched observations using the latest fetch, even if its value is null.

    New fetches are first appended to `fetch_log`, which shares the table's partitioning.
    Observations are then recomputed from all their logged fetches, and only changed partitions are
    rewritten. The merge is therefore order-independent and idempotent: rerunning a completed merge
    writes nothing, and rerunning an interrupted one completes it.
    """
    revisions = materialize(
        revisions.select(*_OBSERVATION_KEYS, "obs_value", "fetched_at").distinct()
    )
    if not fetch_log.exists():
        fetch_log.replace(revisions, part_by=table.part_rule())
    else:
        new_fetches, new_fetch_count = materialize_with_count(
            revisions.subtract(fetch_log.read_parts_of(revisions))
        )
        if new_fetch_count:
            fetch_log.replace_parts(
                fetch_log.read_parts_of(new_fetches).union(new_fetches)
            )
    latest_fetches = get_latest_fetches(fetch_log.read_parts_of(revisions))
    changes = _find_refetched_observations(
        table.read_parts_of(revisions), latest_fetches
    )
    action_expr = "if(merge_action IN ('kept', 'updated'), 'updated', 'inserted')"
    _upsert_changes(table, changes, _OBSERVATION_KEYS, merge_action=action_expr)


def get_latest_fetches(revisions: DataFrame) -> DataFrame:
    """Return each observation's latest fetched value and its count of distinct `fetches`."""
    deduplicated = revisions.groupBy(*_OBSERVATION_KEYS, "fetched_at").agg(
        *aliased_columns(obs_value=f"max({finite('obs_value')})")
    )
    return deduplicated.groupBy(*_OBSERVATION_KEYS).agg(
        *aliased_columns(obs_value="max_by(obs_value, fetched_at)", fetches="count(*)")
    )


def apply_revisions(series: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the observations with `revisions` applied, without saving them.

    The window is partitioned by `series_id` to avoid reshuffling `series` after a join on that key.
    """
    # Deduplicate first to limit each series to one revision per date, regardless of fetch count.
    fetch_order = "coalesce(fetched_at, TIMESTAMP_NTZ '0000-01-01 00:00:00')"
    latest_fetches = revisions.groupBy(*_OBSERVATION_KEYS).agg(
        *aliased_columns(
            obs_value=f"max_by(obs_value, {fetch_order})", is_revision="true"
        )
    )
    staged = series.selectExpr(*_OBSERVATION_KEYS, "obs_value", "false AS is_revision")
    series_window = "OVER (PARTITION BY series_id ORDER BY obs_date, is_revision)"
    is_superseded = f"lead(true, 1, false) {series_window} AND lead(obs_date) {series_window} <=> obs_date"
    versions = with_expr_columns(
        staged.unionByName(latest_fetches.repartition("series_id")),
        superseded=is_superseded,
    )
    return versions.filter("NOT superseded").select(*_OBSERVATION_KEYS, "obs_value")


def save_panel(table: SavedTable, panel: DataFrame, key: str) -> None:
    """Save an economic panel with the partitioning that `refresh_panel` expects."""
    panel, row_count = materialize_with_count(panel)
    table.replace(panel, part_by=_bucket_sql(key, row_count))


def refresh_panel(
    table: SavedTable,
    series: DataFrame,
    revisions: DataFrame,
    regions: DataFrame,
    key: str,
    period: Period = PANEL_PERIOD,
) -> DataFrame:
    """Rebuild the saved panel for regions with revisions, and return the changed rows.

    `series` must already include any earlier revisions that aren't passed again in `revisions`.
    `merge_action` indicates whether a returned row was 'inserted' or 'updated'.
    """
    affected_regions = materialize(
        economy.select_series(revisions, regions, key).select(key).distinct()
    )
    affected_series = series.join(
        economy.build_series_ids(affected_regions, key), "series_id", "left_semi"
    )
    rebuilt = economy.build_macro_panel(
        apply_revisions(affected_series, revisions), affected_regions, key, period
    )
    changes = _find_changed_months(table.read_parts_of(affected_regions), rebuilt, key)
    return _upsert_changes(table, changes, [key, "month_start"])


def _find_changed_months(
    existing: DataFrame, rebuilt: DataFrame, key: str
) -> DataFrame:
    """Return the new or changed rows of the rebuilt panel, with their `merge_action`.

    A lag window compares each rebuilt row with its existing version, if any. Unlike a join on
    region and month, this keeps a region's months in one shuffle partition, so forward-filled
    values compress well.
    """
    columns = [key, "month_start", *economy.PANEL_COLUMNS]
    versions = existing.selectExpr(*columns, "false AS is_rebuilt").union(
        rebuilt.selectExpr(*columns, "true AS is_rebuilt")
    )
    region_window = f"OVER (PARTITION BY {key} ORDER BY month_start, is_rebuilt)"
    compared = with_expr_columns(
        versions,
        is_saved=f"lag(month_start) {region_window} <=> month_start",
        is_same=" AND ".join(
            f"lag({c}) {region_window} <=> {c}" for c in economy.PANEL_COLUMNS
        ),
    )
    action_expr = "if(is_saved, 'updated', 'inserted') AS merge_action"
    changes = compared.filter("is_rebuilt AND NOT (is_saved AND is_same)")
    return changes.selectExpr(key, "month_start", action_expr, *economy.PANEL_COLUMNS)


def _upsert_changes(
    table: SavedTable,
    changes: DataFrame,
    key_columns: list[str],
    /,
    **update_exprs: str,
) -> DataFrame:
    """Upsert `changes` on `key_columns` and return them, rewriting only the affected partitions."""
    changes, change_count = materialize_with_count(changes)
    if change_count:
        table.upsert(changes, key_columns, **update_exprs)
    return changes


def _find_refetched_observations(
    existing: DataFrame, latest_fetches: DataFrame
) -> DataFrame:
    """Return fetched observations whose saved row is missing or stale, marked as inserts.

    Existing rows with no fetches are always stale, so they are filtered out before the join.
    """
    previously_fetched = existing.filter("fetches > 0").selectExpr(
        *_OBSERVATION_KEYS, "struct(obs_value, fetches) AS saved"
    )
    changes = latest_fetches.join(previously_fetched, _OBSERVATION_KEYS, "left").filter(
        "NOT (saved <=> struct(obs_value, fetches))"
    )
    return with_expr_columns(changes, merge_action="'inserted'").drop("saved")


def _bucket_sql(column: str, row_count: int) -> str:
    """Return a SQL expression that hash-partitions a table of `row_count` rows by `column`.

    An update lists every partition and rewrites some of them. Scaling both partition count and
    partition size with the square root of the row count keeps both costs low.
    """
    num_partitions = max(
        min(math.isqrt(row_count) // 2, row_count // _MIN_ROWS_PER_PARTITION), 1
    )
    return f"pmod(xxhash64({column}), {num_partitions})"
