"""Strict parsing of string cells into amounts and dates.

Spark's casts are too permissive for data files (they accept non-ASCII digits, ``2025-1`` and dates
with trailing text), so each cast is guarded by a regex. Invalid values become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tidebook.columns import AMOUNT_TYPE

_SIGNED_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = rf"\A\s*+{_SIGNED_DIGITS}\s*+\z"
_NUMBER_WITH_EXPONENT = rf"\A\s*+{_SIGNED_DIGITS}[eE][+-]?\d++\s*+\z"
_ISO_DATE = r"\A\s*+(?!0000)\d{4}-\d{2}-\d{2}\s*+\z"
_BLANK = r"\A\s*+\z"


def parse_amount(text: Column) -> Column:
    """Parse an amount below 1e22 in magnitude, rounding to cents (half away from zero)."""
    amount = text.try_cast(AMOUNT_TYPE)
    # Check the magnitude first: as decimals, extreme exponents would expand to millions of digits.
    magnitude = F.abs(text.try_cast("double"))
    bounded_amount = when(magnitude < 1e-3, lit(0).cast(AMOUNT_TYPE)).when(
        magnitude < 1e23, amount
    )
    return when(text.rlike(_PLAIN_NUMBER), amount).when(
        text.rlike(_NUMBER_WITH_EXPONENT), bounded_amount
    )


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null unless it is a valid calendar date."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def is_blank(text: Column) -> Column:
    """Check whether the cell is null, empty or contains only ASCII whitespace."""
    return text.isNull() | text.rlike(_BLANK)
