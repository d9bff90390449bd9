"""Series composition: component levels, shares and stacked bands."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    when,
)

from tidebook.columns import (
    AMOUNT,
    CATEGORY,
    DATE,
    LINE_ID,
    TOTAL,
    Keys,
    column,
    component_columns,
)
from tidebook.functions.amounts import null_to_zero, safe_divide, row_sum
from tidebook.functions.names import is_total, label, to_literal_array
from tidebook.operators.dedupe import drop_null_dates, deduplicate_entries
from tidebook.operators.hot_groups import SaltedKeys
from tidebook.operators.periods import filter_trailing_years
from tidebook.operators.shape import unpivot_amounts
from tidebook.settings import DEFAULT_CHART_SETTINGS

_BANDS_TYPE = (
    "array<struct<position:int, category:string,"
    " level_lower:decimal(38,2), level_upper:decimal(38,2)>>"
)


def composition_levels(
    series: DataFrame, keys: Keys = (), years: int = DEFAULT_CHART_SETTINGS.years
) -> DataFrame:
    """Return each component's amount over the trailing years, with its legend label."""
    components = component_columns(series, keys)
    label_map = map_from_arrays(
        to_literal_array(components), to_literal_array(list(map(label, components)))
    )
    levels_df = unpivot_amounts(
        filter_trailing_years(series, keys, years), (*keys, DATE), components
    )
    return levels_df.select(
        *keys, DATE, CATEGORY, label_map[col(CATEGORY)].alias("label"), AMOUNT
    )


def composition_shares(
    series: DataFrame, keys: Keys = (), years: int = DEFAULT_CHART_SETTINGS.years
) -> DataFrame:
    """Return each component's share of the reported total. Shares need not sum to 1."""
    recent_df = filter_trailing_years(series, keys, years)
    levels_df = unpivot_amounts(
        recent_df, (*keys, DATE, TOTAL), component_columns(series, keys)
    )
    return levels_df.select(
        *keys, DATE, CATEGORY, safe_divide(col(AMOUNT), col(TOTAL)).alias("share")
    )


def stacked_bands(
    series: DataFrame, keys: Keys = (), years: int = DEFAULT_CHART_SETTINGS.years
) -> DataFrame:
    """Return each component's bounds when stacked in column order, as levels and shares."""
    components = component_columns(series, keys)
    bounds = [row_sum([])]
    for name in components:
        bounds.append(bounds[-1] + column(name))
    bands = [
        struct(lit(index + 1), lit(name), bounds[index], bounds[index + 1])
        for index, name in enumerate(components)
    ]
    stacked_df = filter_trailing_years(series, keys, years).select(
        *keys, DATE, TOTAL, inline(array(*bands).cast(_BANDS_TYPE))
    )
    shares = {
        f"share_{bound}": safe_divide(col(f"level_{bound}"), col(TOTAL))
        for bound in ("lower", "upper")
    }
    return stacked_df.withColumns(shares).drop(TOTAL)


def compute_category_shares(
    long: DataFrame, keys: Keys = (), years: int = DEFAULT_CHART_SETTINGS.years
) -> DataFrame:
    """Compute each category's amount and share over the trailing years from raw long records.

    Category cardinality is unbounded, so the window runs over only one row per series and date.
    Oversized snapshots are salted by category in the join with their totals.
    """
    valid_df = drop_null_dates(long).where(col(CATEGORY).isNotNull())
    is_total_row = is_total(col(CATEGORY))
    totals_df = valid_df.groupBy(*keys, DATE).agg(
        min_by(AMOUNT, when(is_total_row, col(LINE_ID))).alias(TOTAL)
    )
    amount = null_to_zero(col(AMOUNT))
    entries_df = deduplicate_entries(valid_df.where(~is_total_row), keys)
    recent_df = filter_trailing_years(totals_df, keys, years)
    joined_df = SaltedKeys.of(long, (*keys, DATE)).join(
        entries_df, recent_df, spread_by=CATEGORY
    )
    share = safe_divide(amount, col(TOTAL)).alias("share")
    return joined_df.select(*keys, DATE, CATEGORY, amount.alias(AMOUNT), share)


def compute_change_attribution(
    series: DataFrame, keys: Keys = (), anchor: date = DEFAULT_CHART_SETTINGS.anchor
) -> DataFrame:
    """Compute each component's contribution to the change since the baseline.

    The ``residual`` category holds the change not explained by the components, so a series' changes
    sum to the change in its total.
    """
    components = component_columns(series, keys)
    amounts = {name: column(name) for name in components}
    amounts["residual"] = col(TOTAL) - row_sum(components)

    def get_baseline(value: Column) -> Column:
        anchor_value = min_by(value, when(col(DATE) >= anchor, col(DATE)))
        return coalesce(anchor_value, min_by(value, DATE))

    def compute_change(value: Column) -> Column:
        return (max_by(value, DATE) - get_baseline(value)).alias("change")

    changes = [
        struct(lit(name).alias(CATEGORY), compute_change(value))
        for name, value in amounts.items()
    ]
    summary_df = series.groupBy(*keys).agg(
        get_baseline(col(DATE)).alias("anchor_date"),
        F.max(DATE).alias("last_date"),
        compute_change(col(TOTAL)).alias("_total_change"),
        array(*changes).alias("_changes"),
    )
    contribution = safe_divide(col("change"), col("_total_change")).alias(
        "contribution"
    )
    return (
        summary_df.where(col("last_date").isNotNull())
        .select("*", inline("_changes"))
        .select(*keys, CATEGORY, "anchor_date", "last_date", "change", contribution)
    )
