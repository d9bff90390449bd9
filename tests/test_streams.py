"""Check that streaming results match batch results regardless of batching, order or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    MONEY,
    create_df,
    write_landing_file,
    crash_before_commit,
    values,
)
from tests.comparison import assert_same_rows, run_sql
from tidebook.errors import SchemaError
from tidebook.operators.shape import wide_to_long
from tidebook.plans.loading import import_history
from tidebook.queries import streams_sql
from tidebook.queries.dataset import AMOUNTS, KEYS, format_for_display, table
from tidebook.queries.streams import LANDING_SCHEMAS
from tidebook.sources.store import Store
from tidebook.sources.table import Table
from tidebook.streaming import ingest, monitors, views
from tidebook.streaming.landing import LandingZone


@pytest.fixture(params=["in_order", "shuffled"])
def deliver(request, awkward_dir, tmp_path):
    """Return a helper that splits a table into three landing files and runs a job after each.

    The second run simulates a crash before commit.
    """

    def run(table_name, start_query, crash_table):
        arrow_table = pq.read_table(Path(awkward_dir) / f"{table_name}.parquet")
        arrow_table = arrow_table.sort_by(arrow_table.column_names[0])
        if request.param == "shuffled":
            arrow_table = arrow_table.take(
                random.Random(3).sample(range(len(arrow_table)), len(arrow_table))
            )
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        landing = LandingZone(
            landing_dir, LANDING_SCHEMAS[table_name], files_per_batch=1
        )
        rows_per_file = len(arrow_table) // 3 + 1
        for part in range(3):
            pq.write_table(
                arrow_table.slice(part * rows_per_file, rows_per_file),
                landing_dir / f"{part}.parquet",
            )
            if part == 1:
                with crash_before_commit(crash_table):
                    start_query(landing).awaitTermination()
            else:
                start_query(landing).awaitTermination()

    return run


def assert_matches_sql(df, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert_same_rows(format_for_display(df, *expected.column_names), expected)


def assert_long_matches_wide(store):
    long_df = store.long.read().drop("_origin")
    assert values(long_df) == values(wide_to_long(store.snapshots(), KEYS))


def test_ingest_responses_populates_wide_long_and_audit_tables(
    spark, deliver, tmp_path, awkward_dir
):
    def start_query(landing):
        return ingest.ingest_responses(spark, landing, tmp_path, AMOUNTS, KEYS)

    deliver("fetch_responses", start_query, crash_table="wide")
    store = Store.open(spark, tmp_path)
    wide_df = store.wide.read().withColumnRenamed("line_id", "response_id")
    assert_matches_sql(wide_df, streams_sql.STREAM_INGEST, awkward_dir)
    assert_long_matches_wide(store)
    health = run_sql(streams_sql.STREAM_FETCH_HEALTH, awkward_dir).to_pandas()
    rejected_df = store.audit(ingest.REFUSED_RESPONSES).read().where("row_no = 0")
    assert rejected_df.count() == health.n_responses.sum() - health.n_good.sum()


def test_ingest_rows_extends_existing_store(spark, deliver, tmp_path, awkward_dir):
    store = import_history(
        spark, tmp_path, table(spark, awkward_dir, "holdings_wide"), KEYS
    )
    deliver(
        "wide_incoming",
        lambda landing: ingest.ingest_rows(spark, landing, tmp_path),
        "wide",
    )
    assert_matches_sql(
        format_for_display(store.long.read()),
        streams_sql.STREAM_REFRESH_LONG,
        awkward_dir,
    )
    assert_long_matches_wide(store)


VIEWS = {
    "trend": (
        "holdings_wide",
        views.maintain_trend_view,
        KEYS,
        streams_sql.STREAM_WEEKLY_TREND,
    ),
    "latest": (
        "holdings_long",
        views.maintain_latest_view,
        KEYS,
        streams_sql.STREAM_LATEST_SNAPSHOT,
    ),
    "rule_counts": (
        "wide_text",
        monitors.monitor_quality,
        KEYS,
        streams_sql.STREAM_VALIDATION,
    ),
    "daily_health": (
        "fetch_responses",
        monitors.monitor_source,
        AMOUNTS,
        streams_sql.STREAM_FETCH_HEALTH,
    ),
}


@pytest.mark.parametrize("name", VIEWS)
def test_streaming_view_matches_batch_result(
    spark, deliver, tmp_path, awkward_dir, name
):
    source, job, columns, statement = VIEWS[name]
    deliver(
        source, lambda landing: job(spark, landing, tmp_path, columns), crash_table=name
    )
    assert_matches_sql(Table(spark, tmp_path / name).read(), statement, awkward_dir)


@pytest.mark.parametrize("name", VIEWS)
def test_micro_batch_replay_is_idempotent(
    spark, tmp_path, awkward_dir, monkeypatch, name
):
    original_start = LandingZone.start

    def start_with_replay(landing, stream, checkpoint, apply_batch, *args):
        def apply_twice(batch):
            apply_batch(batch)
            apply_batch(batch)

        return original_start(landing, stream, checkpoint, apply_twice, *args)

    monkeypatch.setattr(LandingZone, "start", start_with_replay)
    source, job, columns, statement = VIEWS[name]
    landing = LandingZone(f"{awkward_dir}/{source}.*", LANDING_SCHEMAS[source])
    job(spark, landing, tmp_path, columns).awaitTermination()
    assert_matches_sql(Table(spark, tmp_path / name).read(), statement, awkward_dir)


def test_running_stream_recomputes_single_series_trend_on_late_data(spark, tmp_path):
    schema = f"line_id bigint, as_of_date date, total {MONEY}"
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        "first",
        create_df(spark, schema, (1, "2025-01-01", 10), (2, "2025-01-15", 40)),
    )
    query = views.maintain_trend_view(
        spark, LandingZone(landing_dir, schema, interval="0 seconds"), tmp_path
    )
    try:
        query.processAllAvailable()
        trend_table = Table(spark, tmp_path / "trend")
        assert values(trend_table.read(), "total", "weekly_change") == [
            (10, None),
            (40, 30),
        ]
        write_landing_file(
            landing_dir,
            "late",
            create_df(spark, schema, (3, "2025-01-08", 15), (4, "2025-01-15", 99)),
        )
        query.processAllAvailable()
        assert values(trend_table.read(), "total", "weekly_change") == [
            (10, None),
            (15, 5),
            (40, 25),
        ]
    finally:
        query.stop()


def test_stream_fails_to_start_on_store_schema_mismatch(spark, tmp_path):
    schema = f"line_id bigint, as_of_date date, total {MONEY}"
    import_history(spark, tmp_path, create_df(spark, schema, (1, "2025-01-01", 10)))
    (tmp_path / "landing").mkdir()
    with pytest.raises(SchemaError, match="gold"):
        ingest.ingest_rows(
            spark, LandingZone(tmp_path / "landing", f"{schema}, gold int"), tmp_path
        )


def test_file_with_schema_mismatch_is_rejected_and_can_be_resubmitted(spark, tmp_path):
    schema = f"line_id bigint, as_of_date date, mbs {MONEY}, total {MONEY}"
    store = import_history(
        spark, tmp_path, create_df(spark, schema, (1, "2025-01-01", 1, 1))
    )
    week_df = create_df(spark, schema, (2, "2025-01-08", 2, 2))
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir, "renamed [1]", week_df.withColumnRenamed("mbs", "m_b_s")
    )
    write_landing_file(landing_dir, "dropped", week_df.drop("mbs"))
    write_landing_file(landing_dir, "added", week_df.withColumn("gold", week_df.mbs))
    write_landing_file(
        landing_dir, "null", create_df(spark, schema, (3, "2025-01-15", None, 3))
    )
    write_landing_file(
        landing_dir, "good", create_df(spark, schema, (4, "2025-01-22", 4, 4))
    )
    ingest.ingest_rows(
        spark, LandingZone(landing_dir, schema), tmp_path
    ).awaitTermination()
    assert values(store.wide.read(), "total", "mbs") == [(1, 1), (3, None), (4, 4)]
    assert store.audit(ingest.REFUSED_FILES).read().count() == 3

    write_landing_file(landing_dir, "corrected", week_df)
    ingest.ingest_rows(
        spark, LandingZone(landing_dir, schema), tmp_path
    ).awaitTermination()
    assert (2, 2) in values(store.wide.read(), "total", "mbs")
