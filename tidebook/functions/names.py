"""Helpers for header names, categories and chart labels."""

from pyspark.sql import Column
from pyspark.sql.functions import array, btrim, lit, lower, replace

from tidebook.columns import TOTAL

# All Unicode whitespace characters; the ideographic space has the highest code point.
_WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def trim_name(name: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from a name."""
    return btrim(name, lit(_WHITE_SPACE))


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a name, replacing each space with an underscore."""
    return replace(lower(trim_name(name)), lit(" "), lit("_"))


def normalized_name(name: str) -> str:
    """Normalize a schema field name in Python, using the same rules as :func:`normalize_name`."""
    return "_".join(name.strip().lower().split(" "))


def is_total(category: Column) -> Column:
    """Check whether a category is the total, ignoring case. Null and padded values do not match."""
    return lower(category).eqNullSafe(TOTAL)


def label(name: str) -> str:
    """Format a column name as a chart legend label: ``notes_bonds`` becomes ``Notes Bonds``."""
    return " ".join(word.title() for word in name.split("_"))


def to_literal_array(names: list[str] | tuple[str, ...]) -> Column:
    """Convert names to a literal array of strings."""
    return array(*map(lit, names)).cast("array<string>")
