"""Revisions, version history and incremental trend updates for redelivered or late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    datediff,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    signum,
    struct,
    when,
)

from tidebook.columns import (
    CATEGORY,
    DATE,
    LINE_ID,
    LOADED_AT,
    TOTAL,
    Keys,
    amount_columns,
    column,
)
from tidebook.functions.amounts import null_to_zero
from tidebook.operators.dedupe import drop_null_dates, deduplicate_snapshots
from tidebook.operators.hot_groups import OrderedGroups
from tidebook.operators.joins import (
    bytes_in_memory,
    join_null_safe,
    choose_join_strategy,
)
from tidebook.operators.periods import cumulative_window
from tidebook.operators.trends import (
    mean_from_sum,
    rolling_sum_and_count,
    weekly_change,
)
from tidebook.settings import DEFAULT_CHART_SETTINGS


def amounts_struct(amount_cols: Sequence[str]) -> Column:
    """Pack the amount columns into a struct, so ``==`` compares all fields null-safely."""
    return struct(*map(column, amount_cols))


def find_discarded_revisions(wide: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the amounts that differ between a week's first and latest delivery."""
    amount_pairs = [
        struct(
            lit(name).alias(CATEGORY),
            min_by(column(name), LINE_ID).alias("kept_amount"),
            max_by(column(name), LINE_ID).alias("latest_amount"),
        )
        for name in amount_columns(wide, keys)
    ]
    first_amount = col("kept_amount")
    latest_amount = col("latest_amount")
    revision = (latest_amount - first_amount).alias("revision")
    return (
        drop_null_dates(wide)
        .groupBy(*keys, DATE)
        .agg(array(*amount_pairs).alias("_pairs"), count("*").alias("n_deliveries"))
        .where(col("n_deliveries") > 1)
        .select("*", inline("_pairs"))
        .where(~first_amount.eqNullSafe(latest_amount))
        .select(
            *keys, DATE, CATEGORY, first_amount, latest_amount, revision, "n_deliveries"
        )
    )


def build_version_history(wide: DataFrame, keys: Keys = ()) -> DataFrame:
    """Build an SCD Type 2 history of each week's amounts, with a validity interval per version.

    A delivery creates a new version if its amounts differ from the previous delivery's.
    """
    amount_cols = amount_columns(wide, keys)
    versions = (
        OrderedGroups.of(drop_null_dates(wide), (*keys, DATE), [LINE_ID])
        .with_previous("_before", amounts_struct(amount_cols))
        .where(~amounts_struct(amount_cols).eqNullSafe(col("_before")))
        .with_position("version_no")
        .with_next("valid_to", col(LOADED_AT))
        .result()
    )
    return versions.select(
        *keys,
        DATE,
        col("version_no").cast("int"),
        LINE_ID,
        *map(column, amount_cols),
        col(LOADED_AT).alias("valid_from"),
        "valid_to",
    )


def compare_snapshots(old: DataFrame, new: DataFrame, keys: Keys = ()) -> DataFrame:
    """Diff two tables by series and date. Both must be unique on those columns."""
    amount_cols = amount_columns(old, keys)
    old_amounts = col("_old")
    new_amounts = col("_new")
    change_type = (
        when(old_amounts.isNull(), "added")
        .when(new_amounts.isNull(), "removed")
        .when(old_amounts != new_amounts, "revised")
        .otherwise("unchanged")
    )
    return (
        old.select(*keys, DATE, amounts_struct(amount_cols).alias("_old"))
        .join(
            new.select(*keys, DATE, amounts_struct(amount_cols).alias("_new")),
            [*keys, DATE],
            "full",
        )
        .select(
            *keys,
            DATE,
            change_type.alias("change"),
            old_amounts[TOTAL].alias("old_total"),
            new_amounts[TOTAL].alias("new_total"),
        )
    )


def get_first_totals(wide: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the first delivered total and its line ID per series and date. Null totals become 0."""
    totals = wide.select(*keys, DATE, LINE_ID, null_to_zero(col(TOTAL)).alias(TOTAL))
    return deduplicate_snapshots(totals, keys)


def build_trend_table(
    totals: DataFrame, keys: Keys = (), window: int = DEFAULT_CHART_SETTINGS.window
) -> DataFrame:
    """Build the weekly trend, keeping the exact rolling sum and count for incremental updates."""
    rolling_sum, n_changes = rolling_sum_and_count(keys, window)
    metrics = {
        "weekly_change": weekly_change(keys),
        "rolling_sum": rolling_sum,
        "rolling_rows": n_changes,
    }
    rolling_mean = mean_from_sum(col("rolling_sum"), col("rolling_rows"))
    return totals.withColumns(metrics).withColumn("rolling_change", rolling_mean)


def compute_trend_updates(
    trend: DataFrame,
    totals: DataFrame,
    keys: Keys = (),
    window: int = DEFAULT_CHART_SETTINGS.window,
    same_feed: bool = False,
) -> DataFrame:
    """Compute the rows to upsert into a :func:`build_trend_table` result for incoming totals.

    Only rows near the incoming dates are recomputed. An existing date keeps its total unless
    ``same_feed`` is true and the incoming row has a lower line ID. ``totals`` is read more than
    once.
    """
    old, new = col("_old"), col("_new")
    surrounding_rows = get_surrounding_rows(trend, totals, keys, window)
    existing = surrounding_rows.select(
        *keys, DATE, struct(*trend.drop(*keys, DATE).columns).alias("_old")
    )
    incoming = totals.select(*keys, DATE, struct(LINE_ID, TOTAL).alias("_new"))
    joined = existing.join(incoming, [*keys, DATE], "full")
    use_incoming = old.isNull() | (lit(same_feed) & (new[LINE_ID] < old[LINE_ID]))
    merge_exprs = {
        name: when(use_incoming, new[name]).otherwise(old[name])
        for name in (LINE_ID, TOTAL)
    }
    # Cross-multiply to compare the two means without floating-point error.
    same_mean = col("rolling_sum") * old.rolling_rows == old.rolling_sum * col(
        "rolling_rows"
    )
    same_change = col("weekly_change").eqNullSafe(old.weekly_change)
    action = when(old.isNull(), "inserted").otherwise("updated")
    return (
        build_trend_table(joined.withColumns(merge_exprs), keys, window)
        .withColumn(
            "_follows_arrival", bool_or(new.isNotNull()).over(cumulative_window(keys))
        )
        .where(col("_follows_arrival") & (use_incoming | ~same_change | ~same_mean))
        .select(*trend.columns, action.alias("action"))
    )


def get_surrounding_rows(
    existing: DataFrame, incoming: DataFrame, keys: Keys, n_rows: int
) -> DataFrame:
    """Return existing rows in each series' incoming date range, plus ``n_rows`` on either side.

    Spark applies the limit within each task first, which avoids sorting the remaining history by
    series.
    """
    date_ranges = incoming.groupBy(*keys).agg(
        F.min(DATE).alias("_first"), F.max(DATE).alias("_last")
    )
    join_strategy = choose_join_strategy(
        date_ranges.agg(bytes_in_memory(date_ranges.columns)).first()[0]
    )
    clamped_date = least(greatest(DATE, "_first"), "_last")
    day_offset = datediff(DATE, clamped_date)
    distance_window = Window.partitionBy(
        *keys, clamped_date, signum(day_offset)
    ).orderBy(F.abs(day_offset))
    return (
        join_null_safe(existing, date_ranges.hint(join_strategy), keys)
        .withColumn("_steps", row_number().over(distance_window))
        .where(col("_steps") <= n_rows)
        .select(*existing.columns)
    )
