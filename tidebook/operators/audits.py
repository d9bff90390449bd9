"""Data quality audits that list the rows, cells and categories needing manual review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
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
    amount_columns,
    column,
)
from tidebook.functions.cells import is_blank, parse_amount
from tidebook.functions.names import is_total
from tidebook.operators.hot_groups import OrderedGroups, SaltedKeys, with_group_sum
from tidebook.operators.rules import (
    DATES,
    NEGATIVE_COMPONENT,
    NEGATIVE_TOTAL,
    NUMERIC,
    prepare_long_checks,
)
from tidebook.operators.shape import coerce_wide, typed_amount, typed_date
from tidebook.session import materialize


def audit_dates(rows: DataFrame, keys: Keys = ()) -> DataFrame:
    """Count invalid, duplicate and out-of-order dates per series, taking rows in arrival order.

    Only invalid dates fail a series, since loading sorts and deduplicates it anyway.
    """
    date_col = col(DATE)
    dates_df = rows.select(*keys, LINE_ID, typed_date(rows, DATE).alias(DATE))
    lagged_df = (
        OrderedGroups.of(dates_df, keys, [LINE_ID])
        .with_previous("_previous", date_col)
        .result()
    )
    return lagged_df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count_if(date_col.isNull()).alias("n_invalid"),
        (count(date_col) - count_distinct(date_col)).alias("n_repeated"),
        count_if(date_col < col("_previous")).alias("n_out_of_order"),
        (count_if(date_col.isNull()) == 0).alias("passed"),
    )


def find_non_numeric_cells(
    wide: DataFrame, long: DataFrame, keys: Keys = ()
) -> DataFrame:
    """Return every non-numeric amount cell, with the count for its series and column."""
    wide_cells_df, long_cells_df = (
        df.withColumns({name: column(name).cast("string") for name in names})
        .unpivot([LINE_ID, *keys], list(map(column, names)), "column_name", "cell")
        .withColumn("layout", lit(layout))
        for layout, df, names in (
            ("wide", wide, amount_columns(wide, keys)),
            ("long", long, [AMOUNT]),
        )
    )
    text = col("cell")
    invalid_df = materialize(
        wide_cells_df.unionByName(long_cells_df).where(parse_amount(text).isNull())
    )
    group_keys = ("layout", *keys, "column_name")
    reason = when(is_blank(text), "blank").otherwise("not_numeric")
    return with_group_sum(
        invalid_df, "n_in_column", lit(1), group_keys, spread_by=LINE_ID
    ).select(
        "layout",
        LINE_ID,
        "column_name",
        *keys,
        "cell",
        reason.alias("reason"),
        "n_in_column",
    )


def find_failing_cells(rows: DataFrame, layout: str, keys: Keys = ()) -> DataFrame:
    """Return every cell of a ``'wide'`` or ``'long'`` table that violates a hard rule.

    Each row has the ``rule``, the ``column_name``, the ``cell`` as text, the date if it is valid,
    and the total for negative-total violations.
    """
    is_long = layout == "long"
    amount_names = [AMOUNT] if is_long else amount_columns(rows, keys)
    total_name = AMOUNT if is_long else TOTAL
    total = typed_amount(rows, total_name)
    is_negative = (total < 0) & is_total(col(CATEGORY)) if is_long else total < 0

    def build_violation(
        rule: str, name: str, is_violated: Column, value: Column | None = None
    ) -> Column:
        text = nullif(column(name).cast("string"), lit(""))
        fields = {"rule": rule, "column_name": name, "cell": text, TOTAL: value}
        return when(
            is_violated,
            struct(*(lit(field).alias(alias) for alias, field in fields.items())),
        )

    violations = array(
        build_violation(DATES, DATE, typed_date(rows, DATE).isNull()),
        *(
            build_violation(NUMERIC, name, typed_amount(rows, name).isNull())
            for name in amount_names
        ),
        build_violation(NEGATIVE_TOTAL, total_name, is_negative, total),
    )
    violations_df = rows.select(
        *keys, typed_date(rows, DATE).alias(DATE), inline(array_compact(violations))
    )
    id_columns = (*keys, lit(layout).alias("layout"), "rule", "column_name")
    return violations_df.select(*id_columns, "cell", DATE, TOTAL)


def build_failure_report(
    wide: DataFrame, long: DataFrame, verdicts_df: DataFrame, keys: Keys = ()
) -> DataFrame:
    """For each series that fails validation, return the cells that violate its first failed rule.

    ``verdicts_df`` is the output of the quality gate. A series with no rows in a layout gets one
    row with a null cell.
    """
    failed_in_wide = col("long_status") == "skipped"
    failures_df = verdicts_df.where(~col("passed")).select(
        *keys,
        when(failed_in_wide, "wide").otherwise("long").alias("layout"),
        when(failed_in_wide, col("wide_status"))
        .otherwise(col("long_status"))
        .alias("rule"),
    )
    cells_df = find_failing_cells(wide, "wide", keys).union(
        find_failing_cells(long, "long", keys)
    )
    cells_df = materialize(
        cells_df.withColumn("_cell_no", monotonically_increasing_id())
    )
    matched_df = SaltedKeys.of(cells_df, failures_df.columns).join(
        cells_df, failures_df, "_cell_no", "left_semi"
    )
    missing_df = failures_df.where(col("rule") == "missing")
    return matched_df.drop("_cell_no").unionByName(missing_df, allowMissingColumns=True)


def count_non_numeric_amounts(long: DataFrame, keys: Keys = ()) -> DataFrame:
    """Count non-numeric amounts per series of a long table, omitting series that have none."""
    checks = prepare_long_checks(long, keys)
    counts_df = checks.rows.groupBy(*keys).agg(
        count_if(checks.breaks(NUMERIC)).alias("n_rows")
    )
    return counts_df.where(col("n_rows") > 0)


def find_negative_wide_totals(wide: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the wide rows with a negative total."""
    return (
        coerce_wide(wide, keys)
        .where(col(TOTAL) < 0)
        .select(LINE_ID, *keys, DATE, TOTAL)
    )


def find_negative_long_totals(long: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the long rows that report a negative total."""
    checks = prepare_long_checks(long, keys)
    negative_df = checks.rows.where(checks.breaks(NEGATIVE_TOTAL))
    return negative_df.select(LINE_ID, *keys, DATE, col(AMOUNT).alias(TOTAL))


def find_negative_totals(
    wide: DataFrame, long: DataFrame, keys: Keys = ()
) -> DataFrame:
    """Return the negative totals of both tables, tagged with their ``layout``."""
    wide_totals_df = find_negative_wide_totals(wide, keys).select(
        lit("wide").alias("layout"), "*"
    )
    long_totals_df = find_negative_long_totals(long, keys).select(
        lit("long").alias("layout"), "*"
    )
    return wide_totals_df.unionByName(long_totals_df)


def summarize_negative_categories(long: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the count and minimum of the negative amounts per series and component."""
    checks = prepare_long_checks(long, keys)
    return (
        checks.rows.where(checks.breaks(NEGATIVE_COMPONENT))
        .groupBy(*keys, CATEGORY)
        .agg(count("*").alias("n_rows"), F.min(AMOUNT).alias("min_amount"))
    )


def rank_negative_categories(long: DataFrame, keys: Keys = ()) -> DataFrame:
    """Rank :func:`summarize_negative_categories` by count within each series. Ties share a rank."""
    counts_df = materialize(summarize_negative_categories(long, keys))
    higher_count_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("n_rows"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    ranked_df = with_group_sum(
        counts_df, "rank", lit(1), (*keys, "n_rows"), CATEGORY, over=higher_count_window
    )
    return ranked_df.withColumn("rank", coalesce("rank", lit(0)) + 1)
