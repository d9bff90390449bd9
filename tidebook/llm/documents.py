"""Document conventions and column helpers shared by all operators.

- Null text is treated as an empty string. Text is processed in full, regardless of length.
- Documents are ranked by ``doc_id``. A null id ranks as a very large id derived from the text.
- Every input row gets a result. Rows with the same id and text count as one document and get the
  same result; rows that share only the id have equal rank but are evaluated on their own text.
- Extra columns pass through with any name, but are overwritten if they clash with an output column.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tidebook.columns import column

DOC_ID = "doc_id"
TEXT = "text"
RANK = "rank"
VARIANT = "variant"

_LARGEST_ID = 2**63 - 1


def text() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(TEXT), lit(""))


def variant() -> Column:
    """Return a hash of the text, used to distinguish rows that share an id."""
    return xxhash64(text())


def rank() -> Column:
    """Return the document's non-null sort key within the corpus."""
    fallback_rank = lit(_LARGEST_ID) - shiftrightunsigned(variant(), 8)
    return coalesce(col(DOC_ID).cast("long"), fallback_rank)


def words(text_col: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text_col, lit(r"\S+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once for ``body``, so Spark does not recompute it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add columns derived from an expensive expression, evaluating it once per row.

    Exploding a one-element array stops the optimizer from inlining it into downstream filters.
    """
    temp_col = unique_column_name(df, "value")
    computed = df.withColumn(temp_col, explode(array(value)))
    return computed.withColumns(derive(column(temp_col))).drop(temp_col)


def join_results(
    docs: DataFrame, results: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join ``results`` to ``docs`` on rank and variant, as a struct column called ``name``."""
    result = column(name)
    packed = results.select(struct(*results.columns).alias(name))
    return docs.join(
        packed, (rank() == result[RANK]) & (variant() == result[VARIANT]), how
    )
