"""The system of record: the wide table, its audit tables and an optional long-format table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tidebook.columns import (
    CATEGORY,
    DATE,
    LINE_ID,
    ORIGIN,
    YEAR,
    Keys,
    amount_columns,
    column,
)
from tidebook.errors import MissingStoreError, SchemaError
from tidebook.operators.shape import wide_to_long
from tidebook.sources.layout import Layout, partition_by_bucket, partition_by_year
from tidebook.sources.table import Table

# Values of the ``_origin`` column, which records how a row was ingested.
ORIGIN_STORED = "stored"
ORIGIN_FETCHED = "fetched"
ORIGIN_INCOMING = "incoming"
ORIGIN_REVISED = "revised"
ORIGIN_STREAMED = "streamed"


class Store:
    """Wide-format snapshots, keyed and sorted by series and date, partitioned by year and bucket.

    Each row holds the amount columns, its ``_origin`` and the ``line_id`` of its source record.
    The long table, if enabled, is written first: jobs determine pending work from the wide table,
    so a run that fails between the two writes repeats both on retry.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Keys = ()) -> None:
        """Initialize the store at ``folder``. If none exists, the first write creates it."""
        existing_key = Table(spark, f"{folder}/wide").layout.key
        if existing_key and list(existing_key) != [*keys, DATE]:
            raise SchemaError(
                f"the store at {folder} has the key {existing_key}, not {[*keys, DATE]}"
            )
        self.spark = spark
        self.folder = str(folder)
        self.keys = tuple(keys)
        partitions = partition_by_year() | partition_by_bucket(spark, keys)
        self.wide = Table(spark, f"{folder}/wide", Layout((*keys, DATE), partitions))
        self.long = Table(
            spark, f"{folder}/long", Layout((*keys, DATE, CATEGORY), partitions)
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Store:
        """Open an existing store using the keys it was created with."""
        wide_table = Table(spark, f"{folder}/wide")
        if not wide_table.is_own():
            raise MissingStoreError(
                f"there is no store at {folder}; backfill or import one first"
            )
        return cls(
            spark, folder, [name for name in wide_table.layout.key if name != DATE]
        )

    def has_rows(self) -> bool:
        """Return whether the store contains any snapshots."""
        return self.wide.exists() and not self.wide.read().isEmpty()

    def amounts(self) -> list[str]:
        """Return the amount column names, which all incoming data must match."""
        return amount_columns(self.wide.read(), self.keys)

    def snapshots(self) -> DataFrame:
        """Read the wide table without its metadata columns."""
        return self.wide.read().drop(ORIGIN, LINE_ID)

    def contents(self) -> DataFrame:
        """Return the row count and date range for each origin."""
        by_origin = self.wide.read().groupBy(col(ORIGIN).alias("origin"))
        return by_origin.agg(
            count("*").alias("n_rows"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
        )

    def between(self, start: date, end: date) -> DataFrame:
        """Read the wide rows in an inclusive date range, pruning partitions by year."""
        return self.wide.read(_years(start, end)).where(col(DATE).between(start, end))

    def audit(self, name: str, layout: Layout | None = None) -> Table:
        """Return an audit table of skipped or rejected records. Writers supply the layout."""
        return Table(self.spark, f"{self.folder}/audit/{name}", layout)

    def as_rows(
        self,
        rows: DataFrame,
        amount_cols: Sequence[str],
        origin: Column | str,
        line_id_col: str = LINE_ID,
    ) -> DataFrame:
        """Project typed rows onto the store's schema, adding the metadata columns."""
        metadata_cols = lit(origin).alias(ORIGIN), col(line_id_col).cast("long").alias(
            LINE_ID
        )
        return rows.select(*self.keys, DATE, *map(column, amount_cols), *metadata_cols)

    def keep_long_form(self) -> None:
        """Create the long table if it does not exist. Subsequent writes keep it in sync."""
        if not self.long.exists():
            self.long.replace(self._long_form(self.wide.read()))

    def add(self, rows: DataFrame) -> None:
        """Append rows. The caller must ensure their (series, date) keys are not already stored."""
        if self.long.exists():
            self.long.upsert(self._long_form(rows))
        self.wide.append(rows)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows by series and date."""
        if self.long.exists():
            self.long.upsert(self._long_form(rows))
        self.wide.upsert(rows)

    def replace(self, rows: DataFrame, in_ranges: bool = False) -> None:
        """Overwrite the store's data and schema; see :meth:`Table.replace`."""
        if self.long.exists():
            self.long.replace(self._long_form(rows))
        self.wide.replace(rows, in_ranges)

    def replace_range(self, rows: DataFrame, start: date, end: date) -> None:
        """Overwrite an inclusive date range with the given rows, pruning partitions by year."""
        date_filter = col(DATE).between(start, end)
        partition_filter = _years(start, end)
        if self.long.exists():
            self.long.replace_where(
                self._long_form(rows), date_filter, partition_filter
            )
        self.wide.replace_where(rows, date_filter, partition_filter)

    def _long_form(self, rows: DataFrame) -> DataFrame:
        return wide_to_long(rows, self.keys, keep=[ORIGIN])


def _years(start: date, end: date) -> Column:
    return col(YEAR).cast("int").between(start.year, end.year)
