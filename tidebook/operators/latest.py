"""Latest amount per key, as summaries that merge incrementally without rereading past lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, when

from tidebook.columns import AMOUNT, DATE, LINE_ID
from tidebook.operators.hot_groups import OrderedGroups


def to_summaries(lines: DataFrame) -> DataFrame:
    """Convert each dated line to a single-line summary."""
    return lines.withColumns(
        {"last_line_id": col(LINE_ID), "n_rows": lit(1), "n_late": lit(0)}
    )


def merge_summaries(summaries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge summaries per key, keeping the latest date's first line and total and late row counts.

    A line is late if a preceding line with the same key has a later date. For each key, the input
    may contain single-line summaries and at most one merged summary, whose lines must precede them.
    """
    ordered_groups = OrderedGroups.of(summaries, key, [LINE_ID]).with_highest_before(
        "_newest", col(DATE)
    )
    # The first line with the latest date is the last one to increase the running maximum date.
    new_max_line_id = when(
        col("_newest").isNull() | (col(DATE) > col("_newest")), col(LINE_ID)
    )
    return (
        ordered_groups.result()
        .groupBy(*key)
        .agg(
            F.max(new_max_line_id).alias(LINE_ID),
            F.max(DATE).alias(DATE),
            max_by(AMOUNT, new_max_line_id).alias(AMOUNT),
            F.max("last_line_id").alias("last_line_id"),
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_late") + count_if(col(DATE) < col("_newest"))).alias("n_late"),
        )
    )
