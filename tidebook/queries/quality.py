"""Data quality queries: full validation runs, individual rule checks and row-level reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidebook.columns import DATE, LINE_ID, TOTAL
from tidebook.operators import audits, deliveries, profiles, reconcile
from tidebook.operators.findings import wide_findings
from tidebook.operators.rules import NEGATIVE_COMPONENT, NUMERIC, RECONCILE
from tidebook.plans import validation
from tidebook.queries.dataset import KEYS, format_for_display, table
from tidebook.session import new_scratch_path

_SUMS = (LINE_ID, *KEYS, DATE, TOTAL, "component_sum", "difference")


def validate_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return findings for the raw wide table, up to each portfolio's first failed rule."""
    wide_df = table(spark, data_dir, "wide_text")
    output_dir = new_scratch_path(spark, "checks")
    return format_for_display(
        validation.validate_wide(spark, wide_df, output_dir, KEYS)
    )


def validate_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return findings for the raw long table, up to each portfolio's first failed rule."""
    long_df = table(spark, data_dir, "long_text")
    output_dir = new_scratch_path(spark, "checks")
    return format_for_display(
        validation.validate_long(spark, long_df, output_dir, KEYS)
    )


def validate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw wide and long tables and return one status row per portfolio."""
    return validation.validate_all(spark, *_read_text_tables(spark, data_dir), KEYS)


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw wide and long cells that cause a portfolio to fail validation."""
    wide_df, long_df = (df.drop(LINE_ID) for df in _read_text_tables(spark, data_dir))
    return format_for_display(
        validation.validate_delivery(
            spark, wide_df, long_df, new_scratch_path(spark, "gate"), KEYS
        )
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived CSV file for required columns and report its row count and components."""
    return validation.check_archive(spark, table(spark, data_dir, "csv_files"))


def check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and out-of-order dates per portfolio."""
    return audits.audit_dates(table(spark, data_dir, "wide_text"), KEYS)


def check_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-numeric cell in the raw wide and long tables so it can be corrected."""
    return audits.find_non_numeric_cells(*_read_text_tables(spark, data_dir), KEYS)


def check_numeric_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-numeric cells in the raw wide table per portfolio and column."""
    findings_df = _evaluate_wide_rule(spark, data_dir, NUMERIC)
    return findings_df.select(*KEYS, col("subject").alias("column_name"), "n_rows")


def check_numeric_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-numeric amounts in the raw long table per portfolio."""
    return audits.count_non_numeric_amounts(table(spark, data_dir, "long_text"), KEYS)


def negative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all negative totals in the raw wide and long tables, even if an earlier rule failed."""
    return format_for_display(
        audits.find_negative_totals(*_read_text_tables(spark, data_dir), KEYS)
    )


def check_total_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored wide rows with a negative total."""
    return format_for_display(
        audits.find_negative_wide_totals(table(spark, data_dir, "holdings_wide"), KEYS)
    )


def check_total_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored long rows that report a negative total."""
    return format_for_display(
        audits.find_negative_long_totals(table(spark, data_dir, "holdings_long"), KEYS)
    )


def negative_components_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and minimum of negative amounts per portfolio and wide component."""
    findings_df = _evaluate_wide_rule(spark, data_dir, NEGATIVE_COMPONENT)
    renamed_df = findings_df.withColumnsRenamed(
        {"subject": "category", "worst": "min_amount"}
    )
    return format_for_display(renamed_df, *KEYS, "category", "n_rows", "min_amount")


def negative_components_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and minimum of negative amounts per portfolio and long category."""
    return format_for_display(
        audits.summarize_negative_categories(table(spark, data_dir, "long_text"), KEYS)
    )


def rank_negative_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each portfolio's stored categories by their number of negative amounts."""
    return format_for_display(
        audits.rank_negative_categories(table(spark, data_dir, "holdings_long"), KEYS)
    )


def component_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incoming wide row's component sum and its difference from the reported total."""
    incoming_df = table(spark, data_dir, "wide_incoming")
    return format_for_display(reconcile.with_component_sum(incoming_df, KEYS), *_SUMS)


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored wide row's components sum to its total within tolerance."""
    reconciled_df = reconcile.reconcile_rows(
        table(spark, data_dir, "holdings_wide"), KEYS
    )
    return format_for_display(reconciled_df, *_SUMS, "is_off")


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and largest difference of unreconciled wide rows per portfolio."""
    findings_df = _evaluate_wide_rule(spark, data_dir, RECONCILE).withColumnRenamed(
        "worst", "worst_difference"
    )
    return format_for_display(findings_df, *KEYS, "n_rows", "worst_difference")


def reconcile_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the categories of each long snapshot sum to its reported total."""
    return format_for_display(
        reconcile.reconcile_long(table(spark, data_dir, "holdings_long"), KEYS)
    )


def detail_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the long feed's buckets and pools by component and compare with the reported summary."""
    long_df, wide_df = (
        table(spark, data_dir, name) for name in ("holdings_long", "holdings_wide")
    )
    return format_for_display(reconcile.roll_up_details(long_df, wide_df, KEYS))


def wide_long_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which a portfolio's total differs between the wide and long feeds."""
    wide_df = table(spark, data_dir, "holdings_wide")
    long_df = table(spark, data_dir, "holdings_long")
    return format_for_display(reconcile.find_total_mismatches(wide_df, long_df, KEYS))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from snapshot date to first load per portfolio and year."""
    return deliveries.compute_delivery_lag(
        table(spark, data_dir, "holdings_wide"), KEYS
    )


def frozen_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more snapshots with identical amounts, which indicate a stale feed."""
    return format_for_display(
        deliveries.find_stale_periods(table(spark, data_dir, "holdings_wide"), KEYS)
    )


def wide_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and column names of the raw wide table per portfolio."""
    return profiles.profile_wide(table(spark, data_dir, "wide_text"), KEYS)


def long_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row and distinct category counts for each portfolio's long feed."""
    return profiles.profile_long(table(spark, data_dir, "holdings_long"), KEYS)


def approx_long_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count long rows and estimate distinct portfolios, categories and series, by year and overall."""
    return profiles.profile_long_approx(table(spark, data_dir, "holdings_long"), KEYS)


def _read_text_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "wide_text"), table(spark, data_dir, "long_text")


def _evaluate_wide_rule(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    return wide_findings(table(spark, data_dir, "wide_text"), KEYS, rules=[rule])
