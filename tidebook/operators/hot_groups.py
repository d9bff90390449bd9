"""Skew-aware window functions and joins for groups that may be too large for one task.

A deduplicated series has at most one row per day, so a plain window is safe. Raw deliveries and
category lists are unbounded: one portfolio can account for a third of a table. These helpers
return the same results as plain windows and joins while distributing skewed groups across tasks.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    isnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidebook.operators.joins import join_null_safe
from tidebook.session import materialize, get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.tidebook.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = "20000"
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 32

_SLICE = "_slice"
_IS_CUT = "_is_cut"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_last_non_null = partial(last, ignorenulls=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within groups, with each skewed group range-partitioned into slices.

    Window functions run within each slice. A slice needs only one carry value from the preceding
    slices, so the carry table has one row per slice. The slice count is capped at a multiple of
    the shuffle partition count regardless of data size, which bounds the broadcast.
    """

    rows: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedGroups:
        """Create groups sorted in ascending order with nulls last.

        ``order_cols`` must uniquely identify each row within its group. ``df`` is read more than
        once, so pass a table scan or a materialized DataFrame.
        """
        return cls(
            _assign_slices(df, group_cols, order_cols),
            tuple(group_cols),
            tuple(order_cols),
        )

    def with_position(self, output_col: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        slice_row_number = row_number().over(self._window()).cast("long")
        return self._add(output_col, slice_row_number, count("*"), F.sum, operator.add)

    def with_previous(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the last non-null value from the preceding rows in the group."""
        previous_in_slice = last(value, ignorenulls=True).over(
            self._window().rowsBetween(*_PRECEDING_FRAME)
        )
        last_in_slice = max_by(value, when(value.isNotNull(), _place(self.order)))
        return self._add(
            output_col, previous_in_slice, last_in_slice, _last_non_null, coalesce
        )

    def with_next(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the value from the next row in the group. ``value`` must not be null."""
        next_in_slice = lead(value).over(self._window())
        first_in_slice = min_by(value, _place(self.order))
        return self._add(
            output_col,
            next_in_slice,
            first_in_slice,
            _last_non_null,
            coalesce,
            backwards=True,
        )

    def with_highest_before(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the running maximum over the preceding rows in the group."""
        slice_running_max = F.max(value).over(
            self._window().rowsBetween(*_PRECEDING_FRAME)
        )
        return self._add(output_col, slice_running_max, F.max(value), F.max, greatest)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows, materializing if sliced so later carry values avoid recomputation."""
        filtered_df = self.rows.where(condition)
        return replace(
            self, rows=materialize(filtered_df) if self._is_sliced else filtered_df
        )

    def result(self) -> DataFrame:
        """Return the DataFrame with the added columns, dropping the internal slice columns."""
        return self.rows.drop(_SLICE, _IS_CUT)

    @property
    def slice_key(self) -> tuple[str, ...]:
        """Columns of ``rows`` that identify a slice. Grouping within one needs no extra shuffle."""
        return (*self.group, _IS_CUT, _SLICE) if self._is_sliced else self.group

    @property
    def _is_sliced(self) -> bool:
        return _SLICE in self.rows.columns

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_key).orderBy(
            *map(asc_nulls_last, self.order)
        )

    def _add(
        self,
        output_col: str,
        window_expr: Column,
        slice_agg: Column,
        carry_agg: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
        backwards: bool = False,
    ) -> OrderedGroups:
        """Add a per-slice window column and combine it with the carry value from other slices.

        ``slice_agg`` reduces each slice to one value. ``carry_agg`` aggregates these over all
        preceding slices (following slices if ``backwards``) into the carry value, which
        ``combine`` merges with the result of ``window_expr``.
        """
        df = self.rows.withColumn(output_col, window_expr)
        if not self._is_sliced:
            return replace(self, rows=df)
        slice_order = desc(_SLICE) if backwards else asc(_SLICE)
        carry_window = (
            Window.partitionBy(*self.group)
            .orderBy(slice_order)
            .rowsBetween(*_PRECEDING_FRAME)
        )
        carry_df = (
            self.rows.where(_IS_CUT)
            .groupBy(*self.group, _SLICE)
            .agg(slice_agg.alias("_carry"))
            .withColumn("_carry", carry_agg("_carry").over(carry_window))
        )
        slice_value = col(output_col)
        carry = col("_carry")
        df = join_null_safe(df, broadcast(carry_df), (*self.group, _SLICE), "left")
        combined_value = when(carry.isNull(), slice_value).otherwise(
            combine(slice_value, carry)
        )
        return replace(
            self, rows=df.withColumn(output_col, combined_value).drop("_carry")
        )


@dataclass(frozen=True)
class SaltedKeys:
    """Salted joins that distribute each skewed join key across several tasks.

    ``salts`` has one row per skewed key, so its size is bounded by a multiple of the shuffle
    partition count.
    """

    key: tuple[str, ...]
    salts: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> SaltedKeys:
        """Estimate salt counts by sampling a table scan. Estimates do not affect join results."""
        if not (rows_per_slice := _slice_row_threshold(df)):
            return cls(tuple(key), None)
        samples_per_slice = int(min(_SAMPLES_PER_SLICE, rows_per_slice))
        n_salts = ceil(count("*") / samples_per_slice).alias("_n_salts")
        grouped_sample = df.sample(samples_per_slice / rows_per_slice, seed=0).groupBy(
            _group_hash(key).alias("_group")
        )
        return cls(
            tuple(key),
            materialize(grouped_sample.agg(n_salts).where(col("_n_salts") > 1)),
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``df``, salted by the hash of ``spread_by``, to ``lookup_df``.

        ``lookup_df`` has one row per key, which is replicated for each salt value.
        """
        if self.salts is None:
            return join_null_safe(df, lookup_df, self.key, how)
        n_salts = coalesce("_n_salts", lit(1))
        join_sides = (
            (df, pmod(xxhash64(spread_by), n_salts)),
            (lookup_df, explode(sequence(lit(0), n_salts - 1))),
        )
        left, right = (
            side_df.join(
                broadcast(self.salts), _group_hash(self.key) == col("_group"), "left"
            )
            .withColumn("_salt", salt)
            .drop(*self.salts.columns)
            for side_df, salt in join_sides
        )
        return join_null_safe(left, right, (*self.key, "_salt"), how).drop("_salt")


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Add a skew-safe, 1-based row number per group, in ascending order with nulls last."""
    return (
        OrderedGroups.of(df, group_cols, order_cols).with_position(output_col).result()
    )


def in_oversized_group(df: DataFrame, group_cols: Sequence[str]) -> Column | None:
    """Return a predicate matching rows in skewed groups, or None if sampling finds no skew."""
    salts_df = SaltedKeys.of(df, group_cols).salts
    skewed_hashes = (
        [] if salts_df is None else salts_df.agg(collect_list("_group")).first()[0]
    )
    return _group_hash(group_cols).isin(skewed_hashes) if skewed_hashes else None


def with_group_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    spread_by: str,
    over: WindowSpec | None = None,
) -> DataFrame:
    """Add the group sum of ``value`` to every row without shuffling a whole group to one task.

    Rows are salted by the hash of ``spread_by``, and the window runs only on per-salt subtotals.
    ``over`` overrides that window with another on the group columns, e.g. for a running sum.
    ``df`` is read twice, so pass a table scan or a materialized DataFrame.
    """
    salt = pmod(xxhash64(spread_by), lit(_max_slices(df)))
    salted_df = df.withColumn("_salt", salt)
    sums_df = (
        salted_df.groupBy(*group_cols, "_salt")
        .agg(F.sum(value).alias(output_col))
        .withColumn(
            output_col, F.sum(output_col).over(over or Window.partitionBy(*group_cols))
        )
    )
    return join_null_safe(salted_df, sums_df, (*group_cols, "_salt")).drop("_salt")


def _max_slices(df: DataFrame) -> int:
    return _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _slice_row_threshold(df: DataFrame) -> float | None:
    """Return the row count above which a group is skewed, or None if ``df`` is too small."""
    min_slice_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, _DEFAULT_MIN_SLICE_ROWS)
    )
    n_rows = df.count()
    return (
        max(min_slice_rows, n_rows / _max_slices(df))
        if n_rows > min_slice_rows
        else None
    )


def _group_hash(group_cols: Sequence[str]) -> Column:
    """Hash the group key for boundary lookups. Colliding groups simply share slice boundaries."""
    return xxhash64(lit(0), *group_cols)


def _place(order_cols: Sequence[str]) -> Column:
    """Build a struct sort key that orders rows ascending with nulls last."""
    fields = [field for name in order_cols for field in (isnull(name), col(name))]
    return struct(*(field.alias(f"_{index}") for index, field in enumerate(fields)))


def _assign_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Assign a slice index to each row, or return ``df`` unchanged if no group is skewed."""
    if not (rows_per_slice := _slice_row_threshold(df)):
        return df
    keyed_df = df.withColumns(
        {"_group": _group_hash(group_cols), "_place": _place(order_cols)}
    )
    bounds_df = materialize(_estimate_slice_bounds(keyed_df, rows_per_slice))
    max_bound_count = bounds_df.agg(F.max(size("_cuts"))).first()[0]
    if max_bound_count is None:
        return df

    # Binary search for the number of boundaries at or below the row's sort key. Chained projections
    # stay in the join's generated code, which avoids copying the boundary array into each row.
    slice_index = col(_SLICE)
    sliced_df = keyed_df.join(broadcast(bounds_df), "_group", "left")
    sliced_df = sliced_df.withColumns(
        {_IS_CUT: col("_cuts").isNotNull(), _SLICE: lit(0)}
    )
    for power in reversed(range(max_bound_count.bit_length())):
        candidate_index = slice_index + 2**power
        reaches_bound = get("_cuts", candidate_index - 1) <= col("_place")
        sliced_df = sliced_df.withColumn(
            _SLICE, when(reaches_bound, candidate_index).otherwise(slice_index)
        )
    return sliced_df.drop("_group", "_place", "_cuts")


def _estimate_slice_bounds(keyed_df: DataFrame, rows_per_slice: float) -> DataFrame:
    """Return sorted boundaries that split skewed groups into slices of about ``rows_per_slice``.

    Boundaries are estimated from a sample. They affect task balance but not results.
    """
    samples_per_slice = int(min(_SAMPLES_PER_SLICE, rows_per_slice))
    return (
        keyed_df.sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn(
            "_rank", row_number().over(Window.partitionBy("_group").orderBy("_place"))
        )
        .where(col("_rank") % samples_per_slice == 0)
        .groupBy("_group")
        .agg(sort_array(collect_list("_place")).alias("_cuts"))
    )
