"""End-to-end CLI tests, from initial backfill to chart data. All input files are synthetic."""

import shlex

import pytest

from tests.builders import RESPONSES_SCHEMA, create_df, write_landing_file, values
from tidebook.cli import main
from tidebook.sources.table import Table


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` with the test's temporary directory."""
    return lambda command: main(shlex.split(command.replace("@", str(tmp_path))))


@pytest.fixture
def read(spark, tmp_path):
    return lambda table_name, *columns: values(
        Table(spark, tmp_path / table_name).read(), *columns
    )


def test_single_series_end_to_end(run, read, tmp_path, capsys):
    def write_source_csv(as_of_date, mbs, total):
        (tmp_path / f"{as_of_date}.csv").write_text(
            f"As Of Date,MBS,Total\n{as_of_date},{mbs},{total}\n"
        )

    source_args = "--url file://@/{date}.csv --attempts 1 --connections 1"
    write_source_csv("2025-01-01", 10, 10)
    assert (
        run(f"backfill @/data {source_args} --start 2025-01-01 --end 2025-01-07") == 0
    )
    write_source_csv("2025-01-15", -1, 30)
    assert run(f"weekly @/data {source_args} --run-date 2025-01-16") == 0
    assert "warn" in capsys.readouterr().out
    assert read("data/summary", "verdict", "total") == [("warn", 30)]
    assert run("status @/data") == 0
    assert "no_answer" in capsys.readouterr().out
    assert read("data/exports/wide_csv") == [
        ("2025-01-01", 10, 10),
        ("2025-01-15", -1, 30),
    ]

    write_source_csv("2025-01-08", 15, 15)
    write_source_csv("2025-01-15", 35, 35)
    assert run(f"refetch @/data {source_args} --refetch-rounds 3") == 0
    assert run(f"rebuild @/data {source_args} --start 2025-01-10 --end 2025-01-20") == 0
    assert run("compact @/data/wide") == 0
    assert run(f"update @/data {source_args} --run-date 2025-01-16 --export") == 0
    assert "no_answer" not in capsys.readouterr().out
    assert run("charts @/data/exports/wide_parquet @/charts --anchor 2025-01-02") == 0
    points = read("charts/points", "series", "value")
    assert [value for series, value in points if series == "cumulative_change"] == [
        0,
        20,
    ]


def test_processes_multiple_series_from_csv_files(spark, run, read, tmp_path):
    header = "fund,as_of_date,total\n"
    history = "1,2025-01-01,5\n1,2025-01-01,6\n2,2025-01-01,x\n"
    (tmp_path / "history.csv").write_text(header + history)
    (tmp_path / "batch.csv").write_text(header + "1,2025-01-01,7\n2,2025-01-01,8\n")
    (tmp_path / "funds.csv").write_text("fund,end_date\n1,2025-01-02\n2,\n")
    responses = [(fund, fund, "2025-01-08", 200, "Total\n9") for fund in (1, 2)]
    write_landing_file(
        tmp_path / "log", "responses", create_df(spark, RESPONSES_SCHEMA, *responses)
    )

    assert run("import @/data @/history.csv --keys fund --quarantine") == 0
    quarantined_rows = read("data/audit/quarantine", "total", "reason")
    assert quarantined_rows == [("6", "duplicate"), ("x", "not_numeric")]
    assert run("merge @/data @/batch.csv --latest-wins") == 0
    source_args = "--responses @/log --portfolios @/funds.csv"
    assert run(f"update @/data {source_args} --run-date 2025-01-08") == 0
    assert run("drift @/data @/log --strict") == 0
    assert read("data/wide", "fund", "total") == [("1", 7), ("2", 8), ("2", 9)]
    for name in ("history", "batch"):
        assert run(f"trend @/{name}.csv @/trend --keys fund") == 0
    assert read("trend", "fund", "total") == [("1", 5), ("2", 0)]
    assert run("convert @/batch.csv @/typed --keys fund") == 0
    assert read("typed") == [("1", "2025-01-01", 7), ("2", "2025-01-01", 8)]


def test_failed_command_reports_reason_and_returns_exit_code_1(
    run, read, tmp_path, capsys
):
    (tmp_path / "wide.csv").write_text("as_of_date,total\n2025-01-01,-1\n")
    assert run("validate @/checks --wide @/wide.csv") == 0
    assert run("validate @/checks --wide @/wide.csv --strict") == 1
    assert "negative_total" in capsys.readouterr().err
    assert read("checks/wide_failures", "as_of_date", "total") == [("2025-01-01", -1)]
    (tmp_path / "long.csv").write_text(
        "as_of_date,category,amount\n2025-01-01,total,1\n"
    )
    assert run("gate @/wide.csv @/long.csv @/gate") == 1
    assert "skipped" in capsys.readouterr().err
    assert run("import @/data @/nothing.csv") == 1
    assert run("charts @/wide.csv @/charts --window 0") == 1
    assert run("export @/nowhere") == 1
    assert "no store" in capsys.readouterr().err


def test_gate_writes_all_failing_series_and_invalid_values(run, read, tmp_path):
    funds = [f"{i:03}" for i in range(100)]
    csv_rows = "".join(f"{fund},2025-01-01,5\n{fund},2025-01-08,-2\n" for fund in funds)
    (tmp_path / "wide.csv").write_text(
        f"fund,as_of_date,total\n{csv_rows}lone,2025-01-01,1\n"
    )
    (tmp_path / "long.csv").write_text(
        "fund,as_of_date,category,amount\n000,never,total,x\n"
    )
    assert run("gate @/wide.csv @/long.csv @/gate --keys fund") == 1
    assert read("gate/verdicts", "fund", "passed") == [
        (fund, False) for fund in (*funds, "lone")
    ]
    assert read("gate/failures") == [
        *(
            (fund, "wide", "negative_total", "total", "-2", "2025-01-08", -2)
            for fund in funds
        ),
        ("lone", "long", "missing", None, None, None, None),
    ]


def test_records_all_schema_drift_and_migrates_idempotently(spark, run, read, tmp_path):
    (tmp_path / "history.csv").write_text(" As Of Date ,MBS,Total\n2025-01-01,1,1\n")
    bodies_by_day = {
        1: "M.B.S.,Total\n9,9",
        2: "Gold,Total,MBS\n2,5,3",
        3: "M.B.S.,Total\n4,4",
    }
    responses = [
        (day, 1, f"2025-01-{day:02}", 200, bodies_by_day.get(day, "Total\n0"))
        for day in range(1, 31)
    ]
    write_landing_file(
        tmp_path / "log", "responses", create_df(spark, RESPONSES_SCHEMA, *responses)
    )
    assert run("import @/data @/history.csv --headers normalize") == 0
    assert run("drift @/data @/log --strict") == 1
    assert len(read("data/audit/drifted_responses")) == 30
    for _ in range(2):
        assert run("migrate @/data @/log --add gold --rename m.b.s. mbs") == 0
        assert read("data/wide", "as_of_date", "mbs", "gold", "total") == [
            ("2025-01-01", 1, None, 1),
            ("2025-01-02", 3, 2, 5),
            ("2025-01-03", 4, None, 4),
        ]
        assert len(read("data/audit/unmigrated_responses")) == 27


def test_charts_include_labels_baseline_and_marker(run, read, tmp_path):
    csv_text = "as_of_date,gold_bars,total\n2022-01-05,1,1\n2025-01-01,2,2\n"
    (tmp_path / "wide.csv").write_text(csv_text)
    assert (
        run("charts @/wide.csv @/charts --anchor 2023-06-01 --window 8 --years 1") == 0
    )
    first_date = "2022-01-05"
    last_date = "2025-01-01"
    marker = ("2023-06-01", "QT start")
    assert [row[2:] for row in read("charts/annotations")] == [
        (3, "Gold Bars", last_date, last_date, None, None),
        (4, "Gold Bars", last_date, last_date, None, None),
        (2, "Cumulative Δ", last_date, last_date, last_date, "Anchor: 2025-01-01"),
        (5, "Total", last_date, last_date, None, None),
        (1, "Rolling 8-week", first_date, last_date, *marker),
        (1, "Weekly Δ (WoW)", first_date, last_date, *marker),
    ]


def test_invalid_rows_do_not_fail_csv_stream(run, read, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(
        'as_of_date,total\n2025-01-01,-1\nx\n,"1\n2"\n'
    )
    schema = "as_of_date string, total string"
    assert (
        run(f"stream quality @/landing @/monitor --format csv --schema '{schema}'") == 0
    )
    assert read("monitor/rule_counts") == [(3, 2, 2, 1, 0, 0, None)]


def test_writes_version_history_from_csv_log(run, read, tmp_path):
    (tmp_path / "log.csv").write_text(
        "loaded_at,as_of_date,total\n2025-01-02,2025-01-01,5\n2025-01-03,2025-01-01,5.0\n"
        "2025-01-04,2025-01-01,6\n"
    )
    assert run("versions @/log.csv @/versions") == 0
    assert read("versions", "total", "valid_to") == [(5, "2025-01-04"), (6, None)]


def test_writes_named_query_result(spark, run, tmp_path, awkward_dir):
    assert run(f"query date_bounds {awkward_dir} --output @/result") == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 9
