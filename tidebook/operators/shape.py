"""Column name normalization, type coercion and reshaping between wide and long formats."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tidebook.columns import (
    AMOUNT,
    AMOUNT_TYPE,
    CATEGORY,
    DATE,
    LONG_REQUIRED,
    TOTAL,
    WIDE_REQUIRED,
    Keys,
    amount_columns,
    column,
    component_columns,
    require_columns,
    require_same_columns,
)
from tidebook.errors import SchemaError
from tidebook.functions.amounts import null_to_zero
from tidebook.functions.cells import parse_amount, parse_date
from tidebook.functions.dates import on_or_after
from tidebook.functions.names import is_total, normalized_name
from tidebook.operators.dedupe import deduplicate_entries, deduplicate_snapshots


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Trim and lowercase column names, and replace spaces with underscores."""
    return _rename_columns(rows, normalized_name)


def trim_columns(rows: DataFrame) -> DataFrame:
    """Trim column names, preserving case and inner spaces."""
    return _rename_columns(rows, str.strip)


def coerce_wide(wide: DataFrame, keys: Keys = ()) -> DataFrame:
    """Cast the date and all amount columns. Invalid values become null."""
    require_columns(wide, (*keys, *WIDE_REQUIRED))
    amount_exprs = {
        name: typed_amount(wide, name) for name in amount_columns(wide, keys)
    }
    return wide.withColumns({DATE: typed_date(wide, DATE), **amount_exprs})


def coerce_long(long: DataFrame, keys: Keys = ()) -> DataFrame:
    """Cast the date and amount columns. Invalid values become null."""
    require_columns(long, (*keys, *LONG_REQUIRED))
    return long.withColumns(
        {DATE: typed_date(long, DATE), AMOUNT: typed_amount(long, AMOUNT)}
    )


def typed_amount(rows: DataFrame, name: str) -> Column:
    """Cast a string or numeric column to an amount with cent precision."""
    if isinstance(rows.schema[name].dataType, NumericType):
        return column(name).try_cast(AMOUNT_TYPE)
    return parse_amount(column(name).cast("string"))


def typed_date(rows: DataFrame, name: str) -> Column:
    """Cast a string, date or timestamp column to a date."""
    if isinstance(
        rows.schema[name].dataType, (DateType, TimestampType, TimestampNTZType)
    ):
        return column(name).cast("date")
    return parse_date(column(name).cast("string"))


def load_leniently(wide: DataFrame, keys: Keys = ()) -> DataFrame:
    """Coerce a wide table for analysis, filling missing and unparseable amounts with 0."""
    amount_exprs = {
        name: null_to_zero(column(name)) for name in amount_columns(wide, keys)
    }
    return coerce_wide(wide, keys).withColumns(amount_exprs)


def prepare_chart_series(wide: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the first row per series and date for trends and charts. Null amounts become 0."""
    snapshots = deduplicate_snapshots(coerce_wide(wide, keys), keys)
    amount_exprs = [
        null_to_zero(column(name)).alias(name) for name in amount_columns(wide, keys)
    ]
    return snapshots.select(*keys, DATE, *amount_exprs)


def select_components(
    wide: DataFrame, keys: Keys = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep``, key, date and component columns, excluding the total."""
    return wide.select(*keep, *keys, DATE, *map(column, component_columns(wide, keys)))


def unpivot_amounts(
    wide: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``value_cols``, preserving nulls. Return no rows if ``value_cols`` is empty."""
    if not value_cols:
        category = lit(None).cast("string")
        amount = lit(None).cast(AMOUNT_TYPE)
        return wide.where(lit(False)).select(
            *id_cols, category.alias(CATEGORY), amount.alias(AMOUNT)
        )
    return wide.unpivot(
        list(id_cols), [column(name) for name in value_cols], CATEGORY, AMOUNT
    )


def wide_to_long(
    wide: DataFrame, keys: Keys = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot all amount columns. The total becomes a category, so summing all rows double-counts."""
    return unpivot_amounts(wide, (*keep, *keys, DATE), amount_columns(wide, keys))


def long_to_wide(
    long: DataFrame, components: Sequence[str], keys: Keys = ()
) -> DataFrame:
    """Pivot to one row per series and date, with columns for ``components`` and the reported total.

    All other categories are summed in ``unmapped`` and counted in ``n_unmapped``.
    """
    category, amount = col(CATEGORY), col(AMOUNT)
    pivot_values = [*components, TOTAL]
    is_unmapped = ~category.isin(pivot_values)
    return (
        deduplicate_entries(long, keys, merge_totals=True)
        .groupBy(*keys, DATE)
        .agg(
            *(
                F.max(when(category == name, amount)).alias(name)
                for name in pivot_values
            ),
            null_to_zero(F.sum(when(is_unmapped, amount))).alias("unmapped"),
            count_if(is_unmapped).alias("n_unmapped"),
        )
    )


def roll_up_weekly(
    transactions: DataFrame,
    date_col: str,
    amount_col: str,
    components: dict[str, Column],
    keys: Keys = (),
) -> DataFrame:
    """Aggregate transactions into a wide table by week ending Wednesday.

    ``components`` maps each output column name to the condition that selects its transactions.
    """
    amount = col("_value")
    component_sums = [
        null_to_zero(F.sum(when(condition, amount))).alias(name)
        for name, condition in components.items()
    ]
    return (
        transactions.withColumn(DATE, on_or_after(typed_date(transactions, date_col)))
        .withColumn("_value", typed_amount(transactions, amount_col))
        .where(col(DATE).isNotNull())
        .groupBy(*keys, DATE)
        .agg(*component_sums, null_to_zero(F.sum(amount)).alias(TOTAL))
    )


def flag_totals(long: DataFrame) -> DataFrame:
    """Add ``is_total`` to distinguish reported totals from components."""
    return long.withColumn("is_total", is_total(col(CATEGORY)))


def append_by_name(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union two tables by column name, raising an error on extra or missing columns."""
    require_same_columns(batch.columns, history.columns)
    return history.unionByName(batch)


def _rename_columns(rows: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    new_names = [rename_fn(name) for name in rows.columns]
    collisions = sorted({name for name in new_names if new_names.count(name) > 1})
    if collisions:
        raise SchemaError(f"several of {rows.columns} would be named {collisions}")
    return rows.toDF(*new_names)
