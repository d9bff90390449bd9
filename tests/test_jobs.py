"""Tests for batch job outputs, input validation and crash recovery, using synthetic payloads."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    MONEY,
    RESPONSES_SCHEMA,
    read_all_files,
    create_df,
    crash_before_commit,
    values,
)
from tidebook.errors import (
    EmptyStoreError,
    MissingStoreError,
    SchemaError,
    SourceOutageError,
)
from tidebook.operators.revisions import get_surrounding_rows
from tidebook.operators.shape import wide_to_long
from tidebook.plans import ingest, loading, upkeep, weekly
from tidebook.plans.exports import export_store
from tidebook.settings import ChartSettings, Tolerance
from tidebook.sources.recorded import LatestRecordedSource, RecordedSource
from tidebook.sources.store import Store
from tidebook.sources.table import Table

KEYS = ["fund"]
WIDE_SCHEMA = (
    f"line_id bigint, fund int, as_of_date date, `m.b.s` {MONEY}, total {MONEY}"
)
RAW_WIDE_SCHEMA = (
    "line_id bigint, fund int, as_of_date string, `m.b.s` string, total string"
)
START, END = date(2025, 1, 1), date(2025, 2, 5)
HISTORY = [
    (1, 1, "2024-12-25", 1, 1),
    (2, 1, "2025-01-01", None, 2),
    (3, 1, "2025-01-15", 4, 4),
]


@pytest.fixture
def store(spark, tmp_path):
    return loading.import_history(
        spark, tmp_path, create_df(spark, WIDE_SCHEMA, *HISTORY), KEYS
    )


@pytest.fixture
def responses(spark):
    return create_df(
        spark,
        RESPONSES_SCHEMA,
        (1, 1, "2025-01-01", 200, "M.B.S,Total\n20,20"),
        (2, 1, "2025-01-08", 200, "Total,M.B.S\n3,n/a"),
        (
            3,
            1,
            "2025-01-22",
            200,
            "As Of Date,Total,M.B.S\n2025-01-21,5,5\n,6,6\n2025-01-15,7,7",
        ),
        (4, 1, "2025-01-29", 200, "Total,M.B.S,Gold\n8,8,0"),
    )


def totals(store):
    return dict(values(store.wide.read(), "as_of_date", "total"))


def skipped(store):
    return values(
        store.audit(ingest.SKIPPED_WEEKS).read(), "requested_date", "row_no", "reason"
    )


def test_backfill_resumes_after_crash_without_data_loss_or_duplicates(
    spark, store, responses
):
    def run_backfill():
        series = create_df(spark, "fund int", (1,), (1,))
        ingest.backfill(
            spark, store.folder, RecordedSource(responses), START, END, series
        )

    with crash_before_commit("wide"):
        run_backfill()
    assert len(totals(store)) == 3
    run_backfill()
    run_backfill()
    assert values(store.wide.read(), "as_of_date", "m.b.s", "total", "_origin") == [
        ("2024-12-25", 1, 1, "stored"),
        ("2025-01-01", None, 2, "stored"),
        ("2025-01-08", None, 3, "fetched"),
        ("2025-01-15", 4, 4, "stored"),
        ("2025-01-22", 5, 5, "fetched"),
    ]
    assert skipped(store) == [
        ("2025-01-29", 0, "schema_drift"),
        ("2025-02-05", 0, "no_answer"),
    ]


def test_missing_and_empty_stores_raise_different_errors(spark, tmp_path, responses):
    source = RecordedSource(responses)
    with pytest.raises(MissingStoreError):
        ingest.update(spark, tmp_path, source, END)
    unknown_series = create_df(spark, "fund int", (9,))
    store = ingest.backfill(
        spark, tmp_path, source, START, END, unknown_series, ["mbs", "total"]
    )
    expected_dtypes = {
        "fund": "int",
        "as_of_date": "date",
        "mbs": MONEY,
        "total": MONEY,
    }
    assert dict(store.snapshots().dtypes) == expected_dtypes
    with pytest.raises(EmptyStoreError):
        ingest.update(spark, tmp_path, source, END)


def test_empty_store_infers_schema_from_source(spark, tmp_path, responses):
    for fund in (9, 1):
        series = create_df(spark, "fund int", (fund,))
        store = ingest.backfill(
            spark, tmp_path, RecordedSource(responses), START, END, series
        )
    assert sorted(store.amounts()) == ["m.b.s", "total"]
    assert len(totals(store)) == 3


def test_store_rejects_mismatched_key_columns(spark, store):
    with pytest.raises(SchemaError, match="fund"):
        Store(spark, store.folder, ["desk"])


def test_update_preserves_payload_dates_and_audits_skipped_rows(
    spark, store, responses
):
    with crash_before_commit("wide"):
        ingest.update(spark, store.folder, RecordedSource(responses), END)
    for _ in range(2):
        ingest.update(spark, store.folder, RecordedSource(responses), END)
    assert store.wide.read().count() == 4
    assert totals(store) == {
        "2024-12-25": 1,
        "2025-01-01": 2,
        "2025-01-15": 4,
        "2025-01-21": 5,
    }
    assert skipped(store) == [
        ("2025-01-22", 2, "invalid_date"),
        ("2025-01-29", 0, "schema_drift"),
        ("2025-02-05", 0, "no_answer"),
    ]


def test_update_prefers_earlier_request_and_keeps_long_table_in_sync(spark, store):
    header = "As Of Date,Total,M.B.S\n"
    responses = create_df(
        spark,
        RESPONSES_SCHEMA,
        (1, 1, "2025-01-29", 200, header + "2025-01-29,9,9"),
        (
            2,
            1,
            "2025-01-22",
            200,
            header + "2025-01-22,5,5\n2025-01-29,6,6\n2025-01-29,7,7",
        ),
    )
    store.keep_long_form()
    ingest.update(spark, store.folder, RecordedSource(responses), END)
    assert totals(store)["2025-01-29"] == 6
    long_df = store.long.read().drop("_origin")
    assert values(long_df) == values(wide_to_long(store.snapshots(), KEYS))


def test_second_import_adds_only_new_weeks_and_wide_csv_export_is_sorted(spark, store):
    batch = create_df(
        spark, WIDE_SCHEMA, (1, 1, "2025-01-01", 9, 9), (2, 1, "2025-01-08", 3, 3)
    )
    loading.import_history(spark, store.folder, batch, KEYS)
    export_dir = export_store(spark, store.folder)["wide_csv"].path
    files = [
        path.read_text().splitlines() for path in sorted(Path(export_dir).glob("*.csv"))
    ]
    assert {lines[0] for lines in files} == {"fund,as_of_date,m.b.s,total"}
    assert [line for lines in files for line in lines[1:]] == [
        "1,2024-12-25,1.00,1.00",
        "1,2025-01-01,,2.00",
        "1,2025-01-08,3.00,3.00",
        "1,2025-01-15,4.00,4.00",
    ]


def test_import_writes_raw_rows_with_invalid_dates_to_audit_table(spark, tmp_path):
    raw_df = create_df(
        spark,
        RAW_WIDE_SCHEMA,
        (1, 1, "01/08/2025", "3", "3"),
        (2, 1, "2025-01-15", "4", "4"),
    )
    store = loading.import_history(spark, tmp_path, raw_df, KEYS)
    assert totals(store) == {"2025-01-15": 4}
    assert values(store.audit(loading.UNDATED_ROWS).read()) == [
        (1, 1, "01/08/2025", "3", "3")
    ]


def test_refresh_without_pending_weeks_rewrites_only_exports(
    spark, store, responses, tmp_path
):
    before = read_all_files(tmp_path / "wide")
    source = RecordedSource(responses)
    exports = weekly.refresh_outputs(spark, store.folder, source, date(2025, 1, 21))
    assert read_all_files(tmp_path / "wide") == before
    expected_by_format = {
        "wide": store.snapshots(),
        "long": wide_to_long(store.snapshots(), KEYS),
    }
    assert len(exports) == 4
    for name, table in exports.items():
        expected = expected_by_format[name.partition("_")[0]]
        assert (table.read().dtypes, values(table.read())) == (
            expected.dtypes,
            values(expected),
        )


def test_rebuild_overwrites_only_its_date_range_in_wide_and_long_tables(
    spark, store, responses
):
    def run_rebuild():
        source = LatestRecordedSource(responses)
        return ingest.rebuild(spark, store.folder, source, START, date(2025, 1, 10))

    store.keep_long_form()
    partition_2024 = read_all_files(f"{store.folder}/wide/as_of_year=2024")
    with crash_before_commit("wide"):
        run_rebuild()
    assert totals(store)["2025-01-01"] == 2
    assert values(run_rebuild()) == [
        (1, "2025-01-01", "revised", 2, 20),
        (1, "2025-01-08", "added", None, 3),
    ]
    assert totals(store) == {
        "2024-12-25": 1,
        "2025-01-01": 20,
        "2025-01-08": 3,
        "2025-01-15": 4,
    }
    long_df = store.long.read().drop("_origin")
    assert values(long_df) == values(wide_to_long(store.snapshots(), KEYS))
    assert (
        partition_2024
        and read_all_files(f"{store.folder}/wide/as_of_year=2024") == partition_2024
    )


def test_rebuild_during_outage_deletes_rows_only_with_accept_losses(spark, store):
    failing_source = LatestRecordedSource(
        create_df(spark, RESPONSES_SCHEMA, (1, 1, "2025-01-01", 503))
    )
    with pytest.raises(SourceOutageError, match="2 stored weeks"):
        ingest.rebuild(spark, store.folder, failing_source, START, END)
    assert len(totals(store)) == 3
    ingest.rebuild(spark, store.folder, failing_source, START, END, accept_losses=True)
    assert totals(store) == {"2024-12-25": 1}


def test_component_names_do_not_collide_with_internal_columns(spark, tmp_path):
    names = ["origin", "difference", "records", "total"]
    schema = ", ".join(
        ["line_id int", "as_of_date date", *(f"{name} int" for name in names)]
    )
    loading.import_history(
        spark, tmp_path, create_df(spark, schema, (1, "2025-01-01", 1, 2, 3, 6))
    )
    response = (1, 1, "2025-01-08", 200, ",".join(names) + "\n4,5,6,15")
    source = RecordedSource(create_df(spark, RESPONSES_SCHEMA, response))
    assert (
        weekly.run_weekly_pipeline(spark, tmp_path, source, date(2025, 1, 8))
        .first()
        .verdict
        == "ok"
    )
    long_df = spark.read.parquet(f"{tmp_path}/exports/long_parquet").where(
        "as_of_date = '2025-01-08'"
    )
    assert dict(values(long_df, "category", "amount")) == dict(
        zip(names, [4, 5, 6, 15])
    )


def test_refetch_fills_gaps_idempotently(spark, store, responses):
    source = RecordedSource(responses)
    with crash_before_commit("wide"):
        ingest.refetch_gaps(spark, store.folder, source)
    gaps = ingest.refetch_gaps(spark, store.folder, source)
    assert values(gaps) == [(1, "2025-01-08", "filled", 1, 2, 3)]
    assert ingest.refetch_gaps(spark, store.folder, source).isEmpty()
    assert values(store.wide.read(), "total") == [(1,), (2,), (3,), (4,)]


def test_weekly_pipeline_is_restartable_and_writes_all_outputs(
    spark, store, responses, tmp_path
):
    source = RecordedSource(responses)
    with crash_before_commit("long_csv"):
        weekly.run_weekly_pipeline(spark, store.folder, source, END)
    summary = weekly.run_weekly_pipeline(spark, store.folder, source, END)
    assert values(summary) == [(1, 4, 1, "2025-01-21", "fail", 5, 1, 4 / 3, 4)]
    for table_name in ("wide", "long"):
        findings = Table(spark, tmp_path / "checks" / f"{table_name}_findings").read()
        assert values(findings, "fund", "rule", "n_rows") == [(1, "numeric", 1)]
    assert sorted(path.name for path in tmp_path.glob("charts/points/chart=*")) == [
        "chart=composition_levels",
        "chart=composition_shares",
        "chart=cumulative_change",
        "chart=total_recent",
        "chart=weekly_trend",
    ]


def test_weekly_pipeline_applies_custom_settings(spark, tmp_path):
    history = create_df(
        spark,
        WIDE_SCHEMA,
        *((line, 1, day, 0, total) for line, _, day, _, total in HISTORY),
    )
    loading.import_history(spark, tmp_path, history, KEYS)
    summary = weekly.run_weekly_pipeline(
        spark,
        tmp_path,
        RecordedSource(create_df(spark, RESPONSES_SCHEMA)),
        date(2025, 1, 15),
        settings=ChartSettings(anchor=START, window=1),
        tolerance=Tolerance(absolute=1),
    )
    assert values(summary, "verdict", "rolling_change", "cumulative_change") == [
        ("warn", 2, 2)
    ]


@pytest.fixture
def incoming(spark):
    rows = [
        (1, 1, "2025-01-01", 5, 5),
        (2, 1, "2025-01-08", 6, 6),
        (3, 1, "2025-01-08", 7, None),
    ]
    undated_row = (4, 1, None, 8, 8)
    batch = create_df(spark, WIDE_SCHEMA, *rows, undated_row, undated_row)
    return batch.select("total", "`m.b.s`", "as_of_date", "fund", "line_id")


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (loading.merge_incoming, [1, 2, 6, 4]),
        (loading.upsert_revisions, [1, 5, None, 4]),
    ],
)
def test_batch_merge_is_idempotent_and_audits_undated_rows(
    spark, store, incoming, job, expected
):
    with crash_before_commit("wide"):
        job(spark, store.folder, incoming)
    assert list(totals(store).values()) == [1, 2, 4]
    for _ in range(2):
        job(spark, store.folder, incoming)
    assert [
        total for _, total in values(store.wide.read(), "as_of_date", "total")
    ] == expected
    assert values(store.audit(loading.UNDATED_ROWS).read(), "line_id", "total") == [
        (4, "8.00")
    ]


@pytest.mark.parametrize("job", [loading.merge_incoming, loading.upsert_revisions])
def test_batch_with_schema_mismatch_is_rejected_before_any_write(
    spark, store, incoming, job
):
    before = read_all_files(store.folder)
    extra_col_df = incoming.withColumn("gold", incoming.total)
    for batch in (
        extra_col_df,
        *(incoming.drop(name) for name in ("m.b.s", "fund", "as_of_date")),
    ):
        with pytest.raises(SchemaError):
            job(spark, store.folder, batch)
    assert read_all_files(store.folder) == before


def test_quarantine_load_preserves_raw_values_and_is_idempotent(spark, store):
    raw_df = create_df(
        spark,
        RAW_WIDE_SCHEMA,
        (1, 1, "2025-01-08", " n/a", "3"),
        (2, 1, "2025-01-01", "9", "9"),
        (3, 1, " 2025-01-08", "-1", "3e0"),
        (4, 1, "2025-01-08", "3", "3"),
        (5, 1, "soon", "3", "-3"),
    )
    with crash_before_commit("quarantine"):
        loading.quarantine_load(spark, store.folder, raw_df, KEYS)
    for _ in range(2):
        loading.quarantine_load(spark, store.folder, raw_df, KEYS)
    assert values(store.wide.read(), "total") == [(1,), (2,), (3,), (4,)]
    assert values(store.audit(loading.QUARANTINE).read().drop("fund")) == [
        (1, "2025-01-08", " n/a", "3", "not_numeric"),
        (2, "2025-01-01", "9", "9", "duplicate"),
        (4, "2025-01-08", "3", "3", "duplicate"),
        (5, "soon", "3", "-3", "bad_date"),
    ]


def test_quarantine_load_writes_nothing_when_required_columns_are_missing(
    spark, tmp_path
):
    with pytest.raises(SchemaError):
        loading.quarantine_load(
            spark, tmp_path, create_df(spark, RAW_WIDE_SCHEMA).drop("total"), KEYS
        )
    assert read_all_files(tmp_path) == {}


def test_incremental_trend_refresh_matches_full_recompute(spark, tmp_path):
    days = [date.fromordinal(START.toordinal() + 7 * week) for week in range(12)]
    rows = [(week, 1, day, 0, week**2) for week, day in enumerate(days)]
    late_df = create_df(spark, WIDE_SCHEMA, rows[2], (-1, 1, days[9], 0, 777))
    history_with_gap = create_df(spark, WIDE_SCHEMA, *rows[:2], *rows[3:])
    table = upkeep.write_trend(spark, history_with_gap, tmp_path / "a", KEYS)
    with crash_before_commit("a"):
        upkeep.refresh_trend(spark, late_df, table.path, KEYS)
    updates = upkeep.refresh_trend(spark, late_df, table.path, KEYS)
    # The late-arriving week starts or falls within the rolling windows of the next four rows.
    assert values(updates, "as_of_date", "action") == [
        (str(days[2]), "inserted"),
        *((str(day), "updated") for day in days[3:7]),
    ]
    assert upkeep.refresh_trend(spark, late_df, table.path, KEYS).isEmpty()
    recomputed = upkeep.write_trend(
        spark, create_df(spark, WIDE_SCHEMA, *rows), tmp_path / "b", KEYS
    )
    assert values(table.read()) == values(recomputed.read())


def test_get_surrounding_rows_returns_only_rows_adjacent_to_new_week(spark):
    weeks = spark.range(520).selectExpr(
        "1 fund", "DATE '2015-01-07' + int(id * 7) as_of_date"
    )
    stored_df = weeks.where("year(as_of_date) NOT BETWEEN 2017 AND 2020")

    def get_surrounding_dates(day):
        new_df = create_df(spark, "fund int, as_of_date date", (1, day), (2, day))
        return [
            as_of
            for _, as_of in values(get_surrounding_rows(stored_df, new_df, KEYS, 2))
        ]

    assert get_surrounding_dates("2025-01-01") == ["2024-12-11", "2024-12-18"]
    assert get_surrounding_dates("2019-01-02") == [
        "2016-12-21",
        "2016-12-28",
        "2021-01-06",
        "2021-01-13",
    ]


def test_trend_refresh_ignores_floating_point_error_in_rolling_mean(spark, tmp_path):
    # As doubles, 0.30 / 3 differs from 0.40 / 4.
    days = ["2025-01-01", "2025-01-08", "2025-01-15", "2025-01-22", "2025-01-29"]
    rows = [(week, 1, day, 0, f"0.{week}") for week, day in enumerate(days)]
    upkeep.write_trend(spark, create_df(spark, WIDE_SCHEMA, *rows[1:]), tmp_path, KEYS)
    updates = upkeep.refresh_trend(
        spark, create_df(spark, WIDE_SCHEMA, rows[0]), tmp_path, KEYS
    )
    assert values(updates, "as_of_date", "action") == [
        (days[0], "inserted"),
        (days[1], "updated"),
    ]
