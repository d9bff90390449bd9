"""Jobs that validate data without modifying it.

A missing required column always fails the job before any values are read. Other failures are
reported; with ``strict`` they also raise a ``ValidationError`` after the report is written.
Warnings never fail a job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tidebook.columns import LONG_REQUIRED, WIDE_REQUIRED, Keys, require_columns
from tidebook.errors import ValidationError
from tidebook.functions.names import to_literal_array
from tidebook.operators.archives import profile_files, parse_files
from tidebook.operators.audits import find_failing_cells, build_failure_report
from tidebook.operators.findings import gate, long_findings, wide_findings
from tidebook.operators.payloads import get_successful_payloads, schema_drift
from tidebook.session import run_concurrently
from tidebook.settings import DEFAULT_TOLERANCE, Tolerance
from tidebook.sources.inputs import Input, read_archive, read_input
from tidebook.sources.table import Table

_MAX_ERROR_EXAMPLES = 5


def validate_wide(
    spark: SparkSession,
    wide: Input,
    folder: str,
    keys: Keys = (),
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    strict: bool = False,
) -> DataFrame:
    """Validate a wide table, write ``wide_findings`` and ``wide_columns``, and return the findings."""
    df = read_input(spark, wide)
    findings = wide_findings(df, keys, tolerance)
    exploded_names = posexplode(to_literal_array(df.columns)).alias(
        "position", "column_name"
    )
    columns_df = spark.range(1, numPartitions=1).select(exploded_names)
    findings_table, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{folder}/wide_findings").replace(findings),
        lambda: Table(spark, f"{folder}/wide_columns").replace(columns_df),
    )
    return _raise_if_strict(
        findings_table.read(),
        "severity = 'fail'",
        "the wide table breaks a rule",
        strict,
    )


def validate_long(
    spark: SparkSession, long: Input, folder: str, keys: Keys = (), strict: bool = False
) -> DataFrame:
    """Validate a long table, then write and return ``long_findings``."""
    findings = long_findings(read_input(spark, long), keys)
    findings_table = Table(spark, f"{folder}/long_findings").replace(findings)
    return _raise_if_strict(
        findings_table.read(),
        "severity = 'fail'",
        "the long table breaks a rule",
        strict,
    )


def validate_all(
    spark: SparkSession,
    wide: Input,
    long: Input,
    keys: Keys = (),
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    strict: bool = False,
) -> DataFrame:
    """Validate the wide table, then the long table, and return one verdict per series."""
    results = gate(read_input(spark, wide), read_input(spark, long), keys, tolerance)
    return _raise_if_strict(results, "NOT passed", "a series does not pass", strict)


def list_failing_cells(
    spark: SparkSession, data: Input, layout: str, folder: str, keys: Keys = ()
) -> DataFrame:
    """Write the cells that violate a rule to ``wide_failures`` or ``long_failures`` and return them."""
    data = read_input(spark, data)
    require_columns(
        data, (*keys, *(LONG_REQUIRED if layout == "long" else WIDE_REQUIRED))
    )
    failing_cells = find_failing_cells(data, layout, keys)
    return Table(spark, f"{folder}/{layout}_failures").replace(failing_cells).read()


def validate_delivery(
    spark: SparkSession,
    wide: Input,
    long: Input,
    folder: str,
    keys: Keys = (),
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    strict: bool = False,
) -> DataFrame:
    """Write per-series ``verdicts``; write and return ``failures``, the cells that failed a series."""
    wide = read_input(spark, wide)
    long = read_input(spark, long)
    verdicts = (
        Table(spark, f"{folder}/verdicts")
        .replace(gate(wide, long, keys, tolerance))
        .read()
    )
    report = Table(spark, f"{folder}/failures").replace(
        build_failure_report(wide, long, verdicts, keys)
    )
    _raise_if_strict(
        verdicts, "NOT passed", f"a series does not pass (all are in {folder})", strict
    )
    return report.read()


def check_archive(
    spark: SparkSession, archive: Input, layout: str = "wide", strict: bool = False
) -> DataFrame:
    """Check that each CSV file in an archive is readable and has the required columns."""
    profiles = profile_files(parse_files(read_archive(spark, archive, layout)))
    return _raise_if_strict(
        profiles, "status != 'ok'", "a file is unreadable or lacks columns", strict
    )


def check_drift(
    spark: SparkSession,
    responses: Input,
    amount_cols: Sequence[str],
    keys: Keys = (),
    strict: bool = False,
    report: Table | None = None,
) -> DataFrame:
    """Return responses with schema drift from ``amount_cols``, writing them to ``report`` if given."""
    drift_df = schema_drift(
        get_successful_payloads(read_input(spark, responses)), amount_cols, keys
    )
    if report:
        drift_df = report.replace(drift_df).read()
    return _raise_if_strict(
        drift_df, "true", "a payload's columns differ from the store's", strict
    )


def _raise_if_strict(
    report: DataFrame, failure_condition: str, message: str, strict: bool
) -> DataFrame:
    examples = (
        report.where(failure_condition).take(_MAX_ERROR_EXAMPLES) if strict else []
    )
    if examples:
        lines = (f"  {example.asDict()}" for example in examples)
        raise ValidationError("\n".join([f"{message}, for example:", *lines]))
    return report
