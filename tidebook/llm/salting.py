"""Salted group aggregation for skewed data, where one key may hold a third of all rows."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tidebook.session import get_shuffle_partitions

_SALT = "_salt"


class TwoPhaseAggregate(NamedTuple):
    """A partial aggregate per salt bucket and the final aggregate that merges the results."""

    of_part: Column
    merge: Callable[[str], Column]


def min_aggregate(col_name: str) -> TwoPhaseAggregate:
    """Return a two-phase aggregate for the minimum of a column."""
    return TwoPhaseAggregate(F.min(col_name), F.min)


def salt_column(df: DataFrame, *salt_by: str) -> Column:
    """Return a salt that hashes rows into as many buckets as there are shuffle partitions."""
    return pmod(xxhash64(*salt_by), lit(get_shuffle_partitions(df.sparkSession)))


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    salt_by: str,
    aggregates: dict[str, TwoPhaseAggregate],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping the groups that satisfy ``having``.

    Rows with equal ``salt_by`` share a salt bucket. The final aggregation sees one row per bucket,
    and its result is joined back on the salted key. ``df`` is read twice, so materialize it first.
    """
    salted = df.withColumn(_SALT, salt_column(df, salt_by))
    group_window = Window.partitionBy(*group_cols)
    merged = (
        salted.groupBy(*group_cols, _SALT)
        .agg(*(agg.of_part.alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {
                name: agg.merge(name).over(group_window)
                for name, agg in aggregates.items()
            }
        )
    )
    filtered = merged if having is None else merged.where(having)
    return salted.join(filtered, [*group_cols, _SALT]).drop(_SALT)
