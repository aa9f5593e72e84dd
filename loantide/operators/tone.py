"""Aggregate news records into daily and monthly tone per state.

Records are pre-aggregated to a sum and count per day and state before any shuffle or join, so
high-volume days and states don't cause skew.
"""

from pyspark.sql import DataFrame

from loantide.functions.dates import (
    day_key,
    days_in_period,
    month_key,
    month_starts_in_period,
    next_month_key,
    parse_day_key,
    in_period,
)
from loantide.functions.locations import (
    HOME_COUNTRY,
    home_regions,
    location_tokens,
    location_country,
    location_region,
)
from loantide.functions.numbers import first_number
from loantide.functions.sql import (
    array,
    with_pushdown_barrier,
    with_expr_columns,
    aliased_columns,
)
from loantide.scope import NEWS_PERIOD, Period

NUM_LOCATION_SLOTS = 3

STATE_DAY_KEYS = ["file_date", "state_code"]
STATE_MONTH_KEYS = ["ym", "state_code"]


def extract_us_slots(news: DataFrame, slots: int = NUM_LOCATION_SLOTS) -> DataFrame:
    """Extract the score and first `slots` locations of records with a US location among them."""
    tokenized = with_pushdown_barrier(
        with_expr_columns(news, tokens=location_tokens("locations", slots)), "tokens"
    )
    return tokenized.filter(_any_us_slot_sql(slots)).selectExpr(
        "record_id",
        "file_date",
        f"{first_number('tone')} AS score",
        *(
            f"{location_country('tokens', slot)} AS country_{slot + 1}"
            for slot in range(slots)
        ),
        *(
            f"{location_region('tokens', slot)} AS region_{slot + 1}"
            for slot in range(slots)
        ),
    )


def extract_state_mentions(
    news: DataFrame, states: DataFrame, slots: int = NUM_LOCATION_SLOTS
) -> DataFrame:
    """Return one row per US record and state from `states` in its first `slots` regions.

    `same_slot` is false when the only match is a foreign region with the same code as the state.
    """
    slot_numbers = range(1, slots + 1)
    regions = array(f"region_{n}" for n in slot_numbers)
    same_slot_conditions = (
        f"(region_{n} <=> state_code AND country_{n} <=> '{HOME_COUNTRY}')"
        for n in slot_numbers
    )
    mentions = with_expr_columns(
        extract_us_slots(news, slots), state_code=f"explode(array_distinct({regions}))"
    )
    return mentions.join(states, "state_code", "left_semi").selectExpr(
        "record_id",
        "file_date",
        "state_code",
        "score",
        f"int(array_position({regions}, state_code)) AS first_slot",
        f"{' OR '.join(same_slot_conditions)} AS same_slot",
    )


def locate(
    news: DataFrame, slots: int = NUM_LOCATION_SLOTS, same_slot: bool = False
) -> DataFrame:
    """Add each record's `score` and the `regions` it is attributed to.

    By default, all of the first `slots` regions are included if any of those locations is in the
    US. With `same_slot`, a region is included only if its own location is in the US.
    """
    if same_slot:
        regions = array(
            f"if({_is_us_slot_sql(slot)}, {location_region('tokens', slot)}, NULL)"
            for slot in range(slots)
        )
    else:
        slot_regions = array(location_region("tokens", slot) for slot in range(slots))
        regions = f"if({_any_us_slot_sql(slots)}, {slot_regions}, NULL)"
    tokenized = with_expr_columns(news, tokens=location_tokens("locations", slots))
    return with_expr_columns(
        tokenized, score=first_number("tone"), regions=regions
    ).drop("tokens")


def locate_everywhere(news: DataFrame) -> DataFrame:
    """Add `score` and `regions` like `locate`, using every US location with no slot limit."""
    return with_expr_columns(
        news, score=first_number("tone"), regions=home_regions("locations")
    )


def aggregate_region_totals(
    located_news: DataFrame, period: Period = NEWS_PERIOD, **extra_aggs: str
) -> DataFrame:
    """Aggregate `records` and `score_sum` for each day and region with a scored record.

    Each record counts once per region. Unlike means, totals are additive across batches.
    `extra_aggs` defines additional aggregates over the same mentions, including unscored ones.
    """
    mentions = with_expr_columns(
        located_news.filter(in_period("file_date", period)),
        state_code="explode(array_distinct(regions))",
    )
    totals = mentions.groupBy(*STATE_DAY_KEYS).agg(
        *aliased_columns(records="count(score)", score_sum="sum(score)", **extra_aggs)
    )
    return totals.filter("records > 0")


def daily_totals(
    located_news: DataFrame,
    states: DataFrame,
    period: Period = NEWS_PERIOD,
    **extra_aggs: str,
) -> DataFrame:
    """Return the result of `aggregate_region_totals`, filtered to `states`."""
    return aggregate_region_totals(located_news, period, **extra_aggs).join(
        states, "state_code", "left_semi"
    )


def sum_daily_totals(totals: DataFrame, *count_columns: str) -> DataFrame:
    """Sum `records`, `score_sum` and any additional `count_columns` by day and state."""
    sum_exprs = {
        column: f"sum({column})" for column in ("records", "score_sum", *count_columns)
    }
    return totals.groupBy(*STATE_DAY_KEYS).agg(*aliased_columns(**sum_exprs))


def compute_mean_tone(totals: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the keys, `records`, mean `tone` and any `extra_exprs` from daily totals."""
    return totals.selectExpr(
        *STATE_DAY_KEYS, "records", "score_sum / records AS tone", *extra_exprs
    )


def fill_missing_days(
    daily: DataFrame, states: DataFrame, period: Period = NEWS_PERIOD
) -> DataFrame:
    """Return a row for every state and day, filling gaps with zero records and null tone."""
    date_spine = states.selectExpr(
        f"explode({days_in_period(period)}) AS file_date", "state_code"
    )
    return date_spine.join(daily, STATE_DAY_KEYS, "left").fillna({"records": 0})


def fill_missing_months(
    monthly: DataFrame, states: DataFrame, period: Period = NEWS_PERIOD
) -> DataFrame:
    """Return a row for every state and month, filling gaps with zero counts and null tone."""
    month_starts = states.selectExpr(
        f"explode({month_starts_in_period(period)}) AS month_start", "state_code"
    )
    month_spine = month_starts.selectExpr(
        f"{month_key('month_start')} AS ym", "state_code"
    )
    return month_spine.join(monthly, STATE_MONTH_KEYS, "left").fillna(
        {"days_with_tone": 0, "records": 0}
    )


def compute_daily_tone(
    news: DataFrame, states: DataFrame, period: Period = NEWS_PERIOD
) -> DataFrame:
    """Compute the unweighted mean score for each day and state with a scored record."""
    return compute_mean_tone(daily_totals(locate(news), states, period))


def monthly_tone(daily: DataFrame, **extra_aggs: str) -> DataFrame:
    """Average the daily means by month and state, weighting each day equally."""
    return (
        with_expr_columns(daily, ym=month_key("file_date"))
        .groupBy(*STATE_MONTH_KEYS)
        .agg(
            *aliased_columns(
                days_with_tone="count(tone)",
                records="sum(records)",
                tone="avg(tone)",
                **extra_aggs,
            )
        )
    )


def shift_to_next_month(monthly: DataFrame) -> DataFrame:
    """Shift each month's tone to the next month, when it is first fully available."""
    return with_expr_columns(monthly, ym=next_month_key("ym"))


def compare_weightings(
    news: DataFrame, states: DataFrame, period: Period = NEWS_PERIOD
) -> DataFrame:
    """Compute monthly tone weighted by day (`tone`), record (`pooled_tone`) and article count."""
    weight_expr = "if(score IS NOT NULL AND numarts > 0, numarts, 0)"
    totals = daily_totals(
        with_expr_columns(locate(news), weight=weight_expr),
        states,
        period,
        articles="sum(weight)",
        weighted_sum="sum(weight * score)",
    )
    monthly = monthly_tone(
        compute_mean_tone(totals, "score_sum", "articles", "weighted_sum"),
        articles="sum(articles)",
        pooled_tone="sum(score_sum) / sum(records)",
        article_tone="try_divide(sum(weighted_sum), sum(articles))",
    )
    tone_columns = ("tone", "pooled_tone", "article_tone")
    return monthly.select(*STATE_MONTH_KEYS, "records", "articles", *tone_columns)


def pack_tone_maps(daily: DataFrame) -> DataFrame:
    """Return one row per day with `day_key` and a `tones` map of state code to tone."""
    entries = "sort_array(collect_list(struct(state_code, tone)))"
    return daily.groupBy(*aliased_columns(day_key=day_key("file_date"))).agg(
        *aliased_columns(tones=f"map_from_entries({entries})")
    )


def flatten_tone_maps(tone_maps: DataFrame) -> DataFrame:
    """Explode daily tone maps into dated rows, numbered and ordered by day and state.

    Maps with an invalid day key are dropped. Row numbers come from a running total of map sizes,
    so the unpartitioned window processes only one row per day.
    """
    valid_maps = with_expr_columns(
        tone_maps, day=parse_day_key("day_key"), map_size="size(tones)"
    ).filter("day IS NOT NULL AND map_size > 0")
    offsets = valid_maps.selectExpr(
        "day", "sum(map_size) OVER (ORDER BY day) - map_size AS rows_before"
    )
    entries = valid_maps.join(offsets, "day").selectExpr(
        "*", "posexplode(sort_array(map_entries(tones))) AS (position, entry)"
    )
    return entries.selectExpr(
        "day_key",
        "entry.key AS state_code",
        "string(day) AS iso_date",
        f"{month_key('day')} AS ym",
        "entry.value AS tone",
        "map_size",
        "rows_before + position + 1 AS row_no",
    ).orderBy("row_no")


def _is_us_slot_sql(slot: int) -> str:
    return f"{location_country('tokens', slot)} = '{HOME_COUNTRY}'"


def _any_us_slot_sql(slots: int) -> str:
    return " OR ".join(_is_us_slot_sql(slot) for slot in range(slots))
