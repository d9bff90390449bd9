"""Physical table layout: primary key, partitioning and file format."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tidebook.columns import BUCKET, DATE, YEAR, quoted
from tidebook.session import get_shuffle_partitions

KEY_BUCKETS_SETTING = "spark.tidebook.keyBuckets"

_PARTITIONS_PER_BUCKET = 128


@dataclass(frozen=True)
class Layout:
    """A table's storage layout. ``key`` is the primary key and the sort order within files.

    ``partitions`` maps each partition column to the SQL expression that computes it. Partition
    values must be plain words or numbers, and in a keyed table may depend only on key columns.
    """

    key: Sequence[str] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"


def partition_by_year(date_col: str = DATE) -> dict[str, str]:
    """Return a partition spec on the year of a date column. Null dates map to year 0."""
    return {YEAR: f"coalesce(year({quoted(date_col)}), 0)"}


def partition_by_bucket(
    spark: SparkSession, bucket_cols: Sequence[str]
) -> dict[str, str]:
    """Return a hash bucket partition spec, which limits rewrites when only a few series change.

    A new table gets one bucket per 128 shuffle partitions, unless ``spark.tidebook.keyBuckets``
    is set.
    """
    default_buckets = get_shuffle_partitions(spark) // _PARTITIONS_PER_BUCKET
    n_buckets = int(spark.conf.get(KEY_BUCKETS_SETTING, str(default_buckets)))
    if n_buckets < 2 or not bucket_cols:
        return {}
    return {
        BUCKET: f"pmod(xxhash64({', '.join(map(quoted, bucket_cols))}), {n_buckets})"
    }
