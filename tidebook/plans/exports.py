"""CSV and Parquet conversion jobs. A failed write leaves the previous output readable."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tidebook.columns import DATE, Keys, amount_columns, column
from tidebook.operators.archives import (
    extract_file_entries,
    parse_files,
    get_rejected_files,
)
from tidebook.operators.shape import coerce_long, coerce_wide, flag_totals, wide_to_long
from tidebook.session import materialize, run_concurrently
from tidebook.sources.inputs import Input, read_archive, read_in_order, read_input
from tidebook.sources.layout import Layout, partition_by_year
from tidebook.sources.store import Store
from tidebook.sources.table import Table

CSV = Layout(file_format="csv")
PARQUET_LAYOUT = Layout(partitions=partition_by_year())

_MAX_COLUMN_GROUPS = 8


def export_store(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> dict[str, Table]:
    """Export the store in wide and long formats as CSV and Parquet, overwriting fixed paths.

    ``output_dir`` defaults to the store's ``exports`` directory. The wide CSV is globally sorted by
    series and date for readability. The other exports need no shuffle.
    """
    store = Store.open(spark, store_dir)
    wide = store.snapshots()
    long = wide_to_long(wide, store.keys)
    exports = {
        "wide_csv": (wide, Layout((*store.keys, DATE), file_format="csv")),
        "wide_parquet": (wide, PARQUET_LAYOUT),
        "long_csv": (long, CSV),
        "long_parquet": (_long_by_column_group(wide, store.keys), PARQUET_LAYOUT),
    }
    output_dir = output_dir or f"{store_dir}/exports"
    write_actions = (
        partial(Table(spark, f"{output_dir}/{name}", layout).replace, rows)
        for name, (rows, layout) in exports.items()
    )
    return dict(zip(exports, run_concurrently(spark, *write_actions), strict=True))


def replace_csv(spark: SparkSession, rows: Input, path: str) -> Table:
    """Overwrite the CSV store at ``path``. Empty strings are read back as null."""
    return Table(spark, path, CSV).replace(read_in_order(spark, rows))


def append_csv(spark: SparkSession, rows: Input, path: str) -> Table:
    """Append rows by column name to a CSV store, which may be new or written by another tool."""
    return Table(spark, path, CSV).append(read_in_order(spark, rows))


def convert_wide(spark: SparkSession, wide: Input, path: str, keys: Keys = ()) -> Table:
    """Convert a raw wide table to typed Parquet. All rows are kept; invalid values become null."""
    return Table(spark, path, PARQUET_LAYOUT).replace(
        coerce_wide(read_input(spark, wide), keys)
    )


def convert_long(spark: SparkSession, long: Input, path: str, keys: Keys = ()) -> Table:
    """Convert a raw long table to typed Parquet, adding ``is_total`` to avoid double counting."""
    rows = flag_totals(coerce_long(read_input(spark, long), keys))
    return Table(spark, path, PARQUET_LAYOUT).replace(rows)


def load_archive(
    spark: SparkSession,
    archive: Input,
    output_dir: str,
    keys: Keys = (),
    layout: str = "wide",
) -> Table:
    """Parse CSV files into ``entries`` using per-file headers, and list invalid files in ``rejected``.

    ``archive`` is a table of files, or a directory of files that all have the given ``layout``.
    """
    parsed = materialize(parse_files(read_archive(spark, archive, layout)))
    entries, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/entries").replace(
            extract_file_entries(parsed, keys)
        ),
        lambda: Table(spark, f"{output_dir}/rejected").replace(
            get_rejected_files(parsed, keys)
        ),
    )
    return entries


def append_archive(
    spark: SparkSession,
    archive: Input,
    path: str,
    staging_dir: str,
    keys: Keys = (),
    layout: str = "wide",
) -> Table:
    """Load an archive into ``staging_dir`` and append its amounts in order to a long CSV store."""
    sort_cols = ("file_id", "row_no", "column_no")
    entries = load_archive(spark, archive, staging_dir, keys, layout).read()
    return append_csv(spark, entries.orderBy(*sort_cols).drop(*sort_cols), path)


def _long_by_column_group(wide: DataFrame, keys: Keys) -> DataFrame:
    """Unpivot a Parquet table using a separate scan for each group of amount columns.

    In a partitioned write, each task first sorts its rows by partition. Splitting the columns limits
    that sort to a subset of the input cells; a single scan would give the task a row for every cell.
    """
    amount_cols = [column(name) for name in amount_columns(wide, keys)]
    n_groups = min(len(amount_cols), _MAX_COLUMN_GROUPS)
    column_groups = (
        wide.select(*keys, DATE, *amount_cols[offset::n_groups])
        for offset in range(n_groups)
    )
    return reduce(
        DataFrame.union, (wide_to_long(group, keys) for group in column_groups)
    )
