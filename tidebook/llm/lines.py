"""Deduplicate boilerplate lines across documents, such as menus, footers and licence notices."""

import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tidebook.columns import column
from tidebook.llm import documents
from tidebook.llm.documents import RANK, TEXT, VARIANT
from tidebook.llm.salting import TwoPhaseAggregate, min_aggregate, with_group_aggregates
from tidebook.session import materialize

# Use two 64-bit hashes, since a single one would collide across trillions of lines.
_HASH_COLUMNS = ("hash_high", "hash_low")


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    with_counts: bool = True,
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents from all but the first document.

    Lines are split on line feeds. The deduplication key is the line with surrounding ASCII
    whitespace trimmed and A-Z lowercased. Lines with keys shorter than ``min_chars`` are always
    kept, and the document with the smallest id keeps all its occurrences. Documents are counted by
    distinct id.

    Returns every row with ``text`` set to the remaining lines. ``with_counts`` adds ``n_lines``
    (before dropping) and ``n_dropped``. Null or empty text counts as one empty line. See
    :mod:`tidebook.llm.documents` for other edge cases.
    """
    aggs = {
        "n_documents": TwoPhaseAggregate(count_distinct(RANK), F.sum),
        "owner": min_aggregate(RANK),
    }
    hashed = materialize(_hash_lines(docs, min_chars))
    dropped = (
        with_group_aggregates(
            hashed, _HASH_COLUMNS, RANK, aggs, col("n_documents") >= min_documents
        )
        .where(col(RANK) != col("owner"))
        .groupBy(RANK, VARIANT)
        .agg(collect_set("position").alias("positions"))
    )
    temp_col = documents.unique_column_name(docs, "dropped")
    joined = documents.join_results(docs, dropped, temp_col)
    build_output = partial(
        _build_output_columns,
        dropped=column(temp_col)["positions"],
        with_counts=with_counts,
    )
    return documents.with_derived_columns(joined, _split_lines(), build_output).drop(
        temp_col
    )


def _split_lines() -> Column:
    return split(documents.text(), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and key hash of each line that meets ``min_chars``, without its text."""
    lines = docs.select(
        documents.rank().alias(RANK),
        documents.variant().alias(VARIANT),
        _split_lines().alias("lines"),
    ).select(RANK, VARIANT, posexplode("lines").alias("position", "line"))
    stripped = lines.withColumn("line", btrim("line", lit(string.whitespace)))
    keyed = stripped.where(length("line") >= min_chars).withColumn(
        "key", _ascii_lower("line")
    )
    hashes = (
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    )
    return keyed.select(RANK, VARIANT, "position", *hashes)


def _ascii_lower(name: str) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but would also change non-ASCII letters."""
    translated = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(name) == length(name), lower(name)).otherwise(translated)


def _build_output_columns(
    lines: Column, dropped: Column, with_counts: bool
) -> dict[str, Column]:
    positions = array_except(sequence(lit(0), size(lines) - 1), dropped)
    reassembled = array_join(
        transform(positions, lambda position: lines[position]), "\n"
    )
    columns = {TEXT: when(dropped.isNull(), documents.text()).otherwise(reassembled)}
    counts = {
        "n_lines": size(lines).cast("long"),
        "n_dropped": coalesce(array_size(dropped), lit(0)).cast("long"),
    }
    return columns | counts if with_counts else columns
