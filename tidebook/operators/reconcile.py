"""Reconcile component sums against reported totals, and compare totals across feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, get, lit, when

from tidebook.columns import (
    AMOUNT,
    CATEGORY,
    DATE,
    LINE_ID,
    TOTAL,
    Keys,
    component_columns,
    require_no_name_conflicts,
)
from tidebook.functions.amounts import exceeds_tolerance, null_to_zero, row_sum
from tidebook.functions.names import is_total, to_literal_array
from tidebook.operators.dedupe import deduplicate_entries, deduplicate_snapshots
from tidebook.operators.periods import full_series_window
from tidebook.operators.shape import unpivot_amounts
from tidebook.settings import DEFAULT_TOLERANCE, Tolerance


def with_component_sum(wide: DataFrame, keys: Keys = ()) -> DataFrame:
    """Add ``component_sum``, treating nulls as 0, and its signed ``difference`` from the total."""
    components = component_columns(wide, keys)
    require_no_name_conflicts(components, ("component_sum", "difference", "is_off"))
    with_sum = wide.withColumn("component_sum", row_sum(components))
    return with_sum.withColumn("difference", col("component_sum") - col(TOTAL))


def reconcile_rows(
    wide: DataFrame, keys: Keys = (), tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Add the component sum and the out-of-tolerance flag ``is_off`` (null if the total is null)."""
    is_mismatch = exceeds_tolerance(col("difference"), col(TOTAL), tolerance)
    return with_component_sum(wide, keys).withColumn("is_off", is_mismatch)


def reconcile_long(
    long: DataFrame, keys: Keys = (), tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Reconcile each snapshot's category sum against its total in a long-format delivery log."""
    is_component = col(CATEGORY) != TOTAL
    amount = col(AMOUNT)
    total = col(TOTAL)
    is_mismatch = exceeds_tolerance(col("difference"), total, tolerance)
    status = when(total.isNull(), "no_total").when(is_mismatch, "off").otherwise("ok")
    return (
        deduplicate_entries(long, keys, merge_totals=True)
        .groupBy(*keys, DATE)
        .agg(
            count_if(is_component).alias("n_components"),
            null_to_zero(F.sum(when(is_component, amount))).alias("component_sum"),
            F.max(when(~is_component, amount)).alias(TOTAL),
        )
        .withColumn("difference", col("component_sum") - total)
        .withColumn("status", status)
    )


def roll_up_details(
    long: DataFrame,
    wide: DataFrame,
    keys: Keys = (),
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Aggregate detail categories by component and reconcile them against the wide table.

    A category maps to the longest component that matches it exactly or as an underscore-delimited
    prefix, falling back to ``unmapped``. ``is_off`` is null where the wide table has no amount.
    """
    components = component_columns(wide, keys)
    category = col(CATEGORY)
    prefix_matches = F.filter(
        to_literal_array(sorted(components, key=len, reverse=True)),
        lambda name: concat(category, lit("_")).startswith(concat(name, lit("_"))),
    )
    detail_sums = (
        deduplicate_entries(long.where(~is_total(category)), keys)
        .groupBy(
            *keys,
            DATE,
            coalesce(get(prefix_matches, 0), lit("unmapped")).alias("component"),
        )
        .agg(
            count("*").alias("n_categories"), null_to_zero(F.sum(AMOUNT)).alias(AMOUNT)
        )
    )
    summary = unpivot_amounts(
        deduplicate_snapshots(wide, keys), (*keys, DATE), components
    )
    reported = summary.withColumnsRenamed(
        {CATEGORY: "component", AMOUNT: "summary_amount"}
    )
    expected = col("summary_amount")
    is_mismatch = exceeds_tolerance(col(AMOUNT) - expected, expected, tolerance)
    return detail_sums.join(reported, [*keys, DATE, "component"], "left").withColumn(
        "is_off", is_mismatch
    )


def find_total_mismatches(
    wide: DataFrame, long: DataFrame, keys: Keys = ()
) -> DataFrame:
    """Find missing or mismatched totals where the wide and long feeds' date ranges overlap."""
    long_totals = long.where(is_total(col(CATEGORY))).withColumnRenamed(AMOUNT, TOTAL)
    wide_side, long_side = (
        deduplicate_snapshots(rows.select(*keys, DATE, LINE_ID, TOTAL), keys).select(
            *keys,
            DATE,
            col(TOTAL).alias(f"{side}_total"),
            col(DATE).alias(f"_{side}_date"),
        )
        for side, rows in (("wide", wide), ("long", long_totals))
    )
    series_window = full_series_window(keys)
    in_wide_range, in_long_range = (
        col(DATE).between(
            F.min(date_col).over(series_window), F.max(date_col).over(series_window)
        )
        for date_col in ("_wide_date", "_long_date")
    )
    mismatch_type = (
        when(col("_long_date").isNull(), "wide_only")
        .when(col("_wide_date").isNull(), "long_only")
        .when(~col("wide_total").eqNullSafe(col("long_total")), "differs")
    )
    return (
        wide_side.join(long_side, [*keys, DATE], "full")
        .withColumn("finding", when(in_wide_range & in_long_range, mismatch_type))
        .where(col("finding").isNotNull())
        .select(*keys, DATE, "finding", "wide_total", "long_total")
    )
