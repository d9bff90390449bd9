"""Join helpers: null-safe joins, range joins, Bloom filtering and join strategy hints."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    unix_date,
    xxhash64,
)

from tidebook.columns import column

BROADCAST = "broadcast"
MERGE = "merge"
MAX_BROADCAST_BYTES = 32 * 2**20

# Hash table overhead per row and per field, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 48
_FIELD_OVERHEAD_BYTES = 24

_BLOOM_WORDS = 2**20
_BLOOM_BITS_PER_KEY = 4


def bytes_in_memory(col_names: Sequence[str]) -> Column:
    """Return an aggregate expression that estimates the columns' broadcast size in bytes.

    Spark's own estimate uses file size, which can be 100 times too low for sorted keys.
    """
    value_bytes = octet_length(
        concat_ws("", *(column(name).cast("string") for name in col_names))
    )
    overhead_bytes = _ROW_OVERHEAD_BYTES + _FIELD_OVERHEAD_BYTES * len(col_names)
    return coalesce(F.sum(value_bytes + overhead_bytes), lit(0))


def choose_join_strategy(n_bytes: int) -> str:
    """Return the hint for a join side of the given size: broadcast if small, else sort-merge."""
    return BROADCAST if n_bytes <= MAX_BROADCAST_BYTES else MERGE


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on the named columns using null-safe equality.

    If ``on`` is empty, both sides must describe a single series and ``right`` must have one row.
    """
    aliases = {name: f"_right_{index}" for index, name in enumerate(on)}
    conditions = [
        column(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(aliases), conditions or None, how)
    return joined_df.drop(*aliases.values())


def filter_by_keys(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], key_bytes: int, how: str
) -> DataFrame:
    """Semi or anti join against ``lookup_df``, with ``key_bytes`` from :func:`bytes_in_memory`."""
    keys_df = lookup_df.select(*map(column, key)).hint(choose_join_strategy(key_bytes))
    return join_null_safe(rows, keys_df, key, how)


def probably_among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter built from ``keys``, without shuffling ``rows``.

    The filter has at most 2^20 words, which bounds the broadcast regardless of key count. The
    false positive rate is about 1 in 1,000 at one million keys and 1 in 16 at ten million.
    """
    row_types = dict(rows.dtypes)
    key_types = {
        name: row_types[name] if dtype == "string" else dtype
        for name, dtype in keys.dtypes
    }
    key_hash = xxhash64(
        *(column(name).try_cast(dtype) for name, dtype in key_types.items())
    )
    word_index = pmod(key_hash, lit(_BLOOM_WORDS))
    bit_positions = (
        shiftrightunsigned(key_hash, 58 - 6 * n) % 64
        for n in range(_BLOOM_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    key_mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")


def join_days_within(
    spans: DataFrame,
    days: DataFrame,
    start: str,
    end: str,
    date_col: str,
    bin_days: int,
) -> DataFrame:
    """Range join each span to the dates between its start and end, inclusive.

    Both sides are bucketed into date bins so that Spark can use a hash join instead of a nested
    loop join. Set ``bin_days`` close to the typical span length.
    """
    start_bin, end_bin, date_bin = (
        floor(unix_date(name) / bin_days) for name in (start, end, date_col)
    )
    return (
        spans.withColumn("_block", explode(sequence(start_bin, end_bin)))
        .join(days.withColumn("_block", date_bin), "_block")
        .where(col(date_col).between(col(start), col(end)))
        .drop("_block")
    )
