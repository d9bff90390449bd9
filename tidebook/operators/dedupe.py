"""Deduplication to one row per key, by arrival order.

These functions use aggregations rather than windows, so partial aggregation removes duplicates
before the shuffle, however skewed a key is. That takes memory for every distinct key in a task's
input, so where a compact file has very high key cardinality, only hot keys are deduplicated first
and the rest are deduplicated in partitions of bounded size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tidebook.columns import (
    CATEGORY,
    DATE,
    LINE_ID,
    TOTAL,
    Keys,
    column,
    quoted,
    require_columns,
)
from tidebook.errors import SchemaError
from tidebook.functions.names import is_total
from tidebook.operators.hot_groups import in_oversized_group
from tidebook.session import estimate_partition_count


def get_available_key_columns(rows: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the key columns present in the table, so one key works for wide and long tables."""
    available = [name for name in key if name in rows.columns]
    if not available:
        raise SchemaError(
            f"none of the key columns {list(key)} is among {rows.columns}"
        )
    return available


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = (LINE_ID,)
) -> DataFrame:
    """Return the earliest row per key, including its null values. Key comparison is null-safe."""
    return _keep(rows, key, order, min_by)


def keep_last(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = (LINE_ID,)
) -> DataFrame:
    """Return the latest row per key, including its null values. Key comparison is null-safe."""
    return _keep(rows, key, order, max_by)


def keep_first_range_partitioned(
    rows: DataFrame, key: Sequence[str], partition_exprs: Mapping[str, str]
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, reusing the shuffle needed to write a sorted table.

    The result is range-partitioned by the table's ``partition_exprs``, which are SQL expressions,
    and then by the key. Expressions that use non-key columns can send duplicates to different
    partitions, and so cost a second shuffle. The input is read more than once.
    """
    partition_columns = {name: F.expr(expr) for name, expr in partition_exprs.items()}
    deduplicate = (
        _deduplicate_hot_keys
        if _are_determined_by_key(rows, key, partition_columns)
        else keep_first
    )
    prepared_df = deduplicate(rows, key).withColumns(partition_columns)
    order = (column(name).asc_nulls_last() for name in (*partition_exprs, *key))
    partitioned_df = prepared_df.repartitionByRange(
        estimate_partition_count(rows), *order
    )
    return keep_first(partitioned_df, (*partition_exprs, *key)).select(
        *map(column, rows.columns)
    )


def drop_null_dates(rows: DataFrame) -> DataFrame:
    """Drop rows with a null date."""
    return rows.where(col(DATE).isNotNull())


def deduplicate_snapshots(wide: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the first wide row per series and date, dropping rows with a null date."""
    return keep_first(drop_null_dates(wide), (*keys, DATE))


def deduplicate_entries(
    long: DataFrame, keys: Keys = (), merge_totals: bool = False
) -> DataFrame:
    """Return the first row per series, date and category, dropping null dates and categories.

    With ``merge_totals``, all spellings of the total are normalized to the category ``total``. The
    input is read more than once, so pass a table scan or a materialized DataFrame.
    """
    category = col(CATEGORY)
    valid_df = drop_null_dates(long).where(category.isNotNull())
    if merge_totals:
        valid_df = valid_df.withColumn(
            CATEGORY, when(is_total(category), TOTAL).otherwise(category)
        )
    key = (*keys, DATE, CATEGORY)
    partitioned_df = _deduplicate_hot_keys(valid_df, key).repartition(
        estimate_partition_count(long), *map(column, key)
    )
    return keep_first(partitioned_df, key)


def _deduplicate_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row of each key with too many rows for one task; pass other keys through."""
    require_columns(rows, (*key, LINE_ID))
    is_hot = in_oversized_group(rows, [quoted(name) for name in key])
    if is_hot is None:
        return rows
    return rows.where(~is_hot).union(keep_first(rows.where(is_hot), key))


def _are_determined_by_key(
    rows: DataFrame, key: Sequence[str], exprs: dict[str, Column]
) -> bool:
    try:
        rows.select(*map(column, key)).withColumns(exprs)
    except AnalysisException:
        return False
    return True


def _keep(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    require_columns(rows, (*key, *order))
    sort_key = _arrival_sort_key(rows, order)
    agg_exprs = [
        agg_func(column(name), sort_key).alias(name)
        for name in rows.columns
        if name not in key
    ]
    deduplicated_df = rows.groupBy(*map(column, key)).agg(
        *agg_exprs, count("*").alias("_n_rows")
    )
    if not key:
        deduplicated_df = deduplicated_df.where(col("_n_rows") > 0)
    return deduplicated_df.select(*map(column, rows.columns))


def _arrival_sort_key(rows: DataFrame, order: Sequence[str]) -> Column:
    """Build a non-null sort key, since ``min_by`` skips rows with a null one. Nulls sort first.

    A numeric key allows hash aggregation; a struct forces sort-based aggregation.
    """
    if len(order) == 1 and isinstance(rows.schema[order[0]].dataType, IntegralType):
        return coalesce(column(order[0]), lit(-(2**63)))
    return struct(*map(column, order))
