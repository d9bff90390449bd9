"""Constants, loaders and result formatting for the portfolio dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from tidebook.columns import ORIGIN, TOTAL, column
from tidebook.operators.shape import prepare_chart_series
from tidebook.plans.loading import import_history
from tidebook.session import new_scratch_path
from tidebook.sources.recorded import RecordedSource
from tidebook.sources.store import Store

PORTFOLIO = "portfolio_id"
KEYS = (PORTFOLIO,)

# Amount columns reported by the source. Tables with their own amount columns use those instead.
COMPONENTS = ("bills", "notes_bonds", "tips", "mbs", "agency_debt", "other_assets")
AMOUNTS = (*COMPONENTS, TOTAL)

# Queries run as of the end of the dataset's last full year so that results are reproducible.
YEAR_START = date(2025, 1, 1)
TODAY = date(2025, 12, 31)


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load wide holdings for charting: the first row per portfolio and date, with nulls as 0."""
    return prepare_chart_series(table(spark, data_dir, "holdings_wide"), KEYS)


def recorded_source(spark: SparkSession, data_dir: str) -> RecordedSource:
    """Create a source that replays the logged responses."""
    return RecordedSource(table(spark, data_dir, "fetch_responses"))


def create_holdings_store(spark: SparkSession, data_dir: str) -> Store:
    """Import the wide holdings into a scratch store that jobs can modify."""
    history_df = table(spark, data_dir, "holdings_wide")
    return import_history(spark, new_scratch_path(spark, "store"), history_df, KEYS)


def format_for_display(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default), casting decimals to doubles for display."""
    decimal_columns = {
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    }
    return df.select(
        *(
            column(name).cast("double") if name in decimal_columns else column(name)
            for name in columns or df.columns
        )
    ).withColumnRenamed(ORIGIN, "origin")
