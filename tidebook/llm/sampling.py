"""Deterministic fixed-size sampling that is independent of partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def sample_by_hash(df: DataFrame, key_col: str, n_rows: int) -> DataFrame:
    """Return the ``n_rows`` rows with the smallest hash of ``key_col``. ``df`` is read twice.

    The input is prefiltered to about twice that many rows, since every task would otherwise send
    its own top ``n_rows`` to a single partition.
    """
    key_hash = xxhash64(key_col)
    fraction = (2 * n_rows + 100) / max(df.count(), 1)
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *df.columns)
        .limit(n_rows)
    )
