"""Tests for the validation jobs on CSV input. The invalid values are synthetic."""

import pytest

from tests.builders import RESPONSES_SCHEMA, read_all_files, create_df, values
from tidebook.errors import SchemaError, ValidationError
from tidebook.plans import validation
from tidebook.settings import Tolerance
from tidebook.sources.table import Table

WARNING_WIDE = """as_of_date,mbs,tips,other_assets,total
2025-01-08,606001,300000,100000,1000000
2025-01-01,606000,300000,100000,1000000
2025-01-15,700000,-50,300050,1000000
2025-01-22,700000,-200,280200,1000000
2025-01-29,500,0,-10,0
2025-02-05,6040000,3000000,1000000,10000000
"""
FAILING_WIDE = """as_of_date,mbs,tips,other_assets,total
2025-01-01,abc,300,100,1000
2025-01-08,,300,100,1e3
2025-01-15,600,"1,000",100
2025-01-22,600,300,NaN,-5
"""
WARNING_LONG = """as_of_date,category,amount
2025-01-08,tips,-7
2025-01-01,tips,-3
2025-01-01,mbs,-1
2025-01-01,total,0
2025-01-08,TOTAL,2
2025-01-15,,-9
"""
FINDING_COLUMNS = ("rule", "subject", "n_rows", "worst")


@pytest.fixture
def csv_file(tmp_path):
    def write(text, name="input"):
        (tmp_path / "in").mkdir(exist_ok=True)
        path = tmp_path / "in" / f"{name}.csv"
        path.write_text(text)
        return str(path)

    return write


def test_strict_mode_writes_warnings_without_raising(spark, csv_file, tmp_path):
    path = csv_file(WARNING_WIDE)
    files_before = read_all_files(tmp_path / "in")
    validation.validate_wide(spark, path, tmp_path, strict=True)
    assert values(
        Table(spark, tmp_path / "wide_findings").read(), *FINDING_COLUMNS
    ) == [
        ("negative_component", "other_assets", 1, -10),
        ("negative_component", "tips", 2, -200),
        ("profile", "", 6, None),
        ("reconcile", "", 2, 20000),
    ]
    column_names = [
        name for _, name in values(Table(spark, tmp_path / "wide_columns").read())
    ]
    assert column_names == ["as_of_date", "mbs", "tips", "other_assets", "total"]
    assert read_all_files(tmp_path / "in") == files_before


def test_tolerances_are_configurable(spark, csv_file, tmp_path):
    zero_tolerance = Tolerance(absolute=0, relative=0)
    findings_df = validation.validate_wide(
        spark, csv_file(WARNING_WIDE), tmp_path, tolerance=zero_tolerance
    )
    assert ("reconcile", "", 5, 40000) in values(findings_df, *FINDING_COLUMNS)


def test_strict_mode_writes_first_failed_rule_then_raises(spark, csv_file, tmp_path):
    with pytest.raises(ValidationError, match="numeric"):
        validation.validate_wide(spark, csv_file(FAILING_WIDE), tmp_path, strict=True)
    assert values(
        Table(spark, tmp_path / "wide_findings").read(), *FINDING_COLUMNS
    ) == [
        ("numeric", "mbs", 2, None),
        ("numeric", "other_assets", 1, None),
        ("numeric", "tips", 1, None),
        ("numeric", "total", 1, None),
    ]


def test_long_warnings_exclude_null_categories(spark, csv_file, tmp_path):
    findings_df = validation.validate_long(
        spark, csv_file(WARNING_LONG), tmp_path, strict=True
    )
    assert values(findings_df, *FINDING_COLUMNS, "n_categories") == [
        ("negative_component", "mbs", 1, -1, None),
        ("negative_component", "tips", 2, -7, None),
        ("profile", "", 6, None, 4),
    ]


def test_negative_long_total_fails_and_suppresses_warnings(spark, csv_file, tmp_path):
    path = csv_file(WARNING_LONG + "2025-01-22,Total,-2\n")
    with pytest.raises(ValidationError):
        validation.validate_long(spark, path, tmp_path, strict=True)
    findings_df = Table(spark, tmp_path / "long_findings").read()
    assert values(findings_df, *FINDING_COLUMNS) == [("negative_total", "", 1, -2)]


@pytest.mark.parametrize("job", [validation.validate_wide, validation.validate_long])
def test_missing_column_raises_before_any_write(spark, csv_file, tmp_path, job):
    with pytest.raises(SchemaError):
        job(spark, csv_file("as_of_date,category,Amount,Total\n"), tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_validate_all_skips_long_validation_after_wide_failure(spark, csv_file):
    long_path = csv_file(WARNING_LONG, "long")
    passing_path = csv_file(WARNING_WIDE, "passing")
    failing_path = csv_file(FAILING_WIDE, "failing")
    assert values(
        validation.validate_all(spark, passing_path, long_path, strict=True)
    ) == [("warn", "warn", True)]
    assert values(validation.validate_all(spark, failing_path, long_path)) == [
        ("numeric", "skipped", False)
    ]
    with pytest.raises(ValidationError):
        validation.validate_all(spark, failing_path, long_path, strict=True)


def test_strict_archive_check_reports_missing_columns(spark, csv_file, tmp_path):
    csv_file(WARNING_WIDE, "good")
    validation.check_archive(spark, tmp_path / "in", strict=True)
    csv_file("date,Total\n", "bad")
    with pytest.raises(ValidationError, match=r"bad\.csv.*as_of_date\|total"):
        validation.check_archive(spark, tmp_path / "in", strict=True)


def test_schema_drift_is_checked_against_expected_amount_columns(spark):
    responses_df = create_df(
        spark, RESPONSES_SCHEMA, (1, 1, "2025-01-01", 200, "Total,Gold\n2,2")
    )
    assert validation.check_drift(
        spark, responses_df, ["gold", "total"], strict=True
    ).isEmpty()
    with pytest.raises(ValidationError, match="'missing_columns': 'mbs'"):
        validation.check_drift(spark, responses_df, ["mbs", "total"], strict=True)
