"""Arithmetic on amounts. Sums and comparisons are exact; only division uses doubles."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, try_divide

from tidebook.columns import AMOUNT_TYPE, column
from tidebook.settings import DEFAULT_TOLERANCE, Tolerance


def null_to_zero(amount: Column) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def row_sum(column_names: Sequence[str]) -> Column:
    """Sum the given columns row-wise, treating nulls as 0. Return 0 if no columns are given."""
    if not column_names:
        return lit(0).cast(AMOUNT_TYPE)
    if len(column_names) == 1:
        return null_to_zero(column(column_names[0]))
    # Each level of addition uses a digit of decimal precision, so sum as a balanced tree.
    midpoint = len(column_names) // 2
    return row_sum(column_names[:midpoint]) + row_sum(column_names[midpoint:])


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning 0 if the denominator is 0 or either operand is null."""
    quotient = try_divide(numerator.cast("double"), denominator.cast("double"))
    # Adding 0.0 normalizes the -0.0 produced by dividing zero by a negative number.
    return coalesce(quotient, lit(0.0)) + 0.0


def exceeds_tolerance(
    difference: Column, total: Column, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> Column:
    """Check whether the absolute difference from the total strictly exceeds the tolerance."""
    absolute = Decimal(str(tolerance.absolute))
    relative = Decimal(str(tolerance.relative))
    threshold = lit(absolute) + lit(relative) * F.abs(total)
    # Differences are whole cents, so flooring preserves the result and avoids a rounding cast.
    return F.abs(difference) > floor(threshold, 2)
