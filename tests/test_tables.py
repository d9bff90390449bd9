"""Tests for atomic table writes, compaction, and reading externally written files."""

import csv
import re
import shutil
from itertools import groupby
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    raise_error,
    spark_partition_id,
)

from tests.builders import (
    MONEY,
    read_all_files,
    create_df,
    get_physical_plan,
    crash_before_commit,
    values,
)
from tidebook.errors import (
    ConcurrentWriteError,
    MissingStoreError,
    SchemaError,
    TidebookError,
)
from tidebook.operators import joins
from tidebook.plans import exports, loading
from tidebook.plans.upkeep import compact
from tidebook.sources.folders import Folder
from tidebook.sources.inputs import read_with_arrival_order, read_input
from tidebook.sources.layout import KEY_BUCKETS_SETTING, Layout, partition_by_year
from tidebook.sources.staging import StagedWrite
from tidebook.sources.table import Table

DATED_SCHEMA = "as_of_date date, total int"


@pytest.fixture
def table(spark, tmp_path):
    df = create_df(spark, DATED_SCHEMA, ("2024-01-03", 1), ("2025-01-01", 2), (None, 3))
    return Table(
        spark, tmp_path / "t", Layout(["as_of_date"], partition_by_year())
    ).replace(df)


def test_missing_table_raises_but_empty_table_is_readable(spark, tmp_path):
    table = Table(spark, tmp_path / "t", Layout(["as_of_date"], partition_by_year()))
    with pytest.raises(MissingStoreError):
        table.read()
    empty_df = table.replace(create_df(spark, DATED_SCHEMA)).read()
    assert (values(empty_df), empty_df.dtypes) == (
        [],
        [("as_of_date", "date"), ("total", "int")],
    )


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(
    spark, table, write
):
    rows_before = values(table.read())
    batch_df = create_df(spark, DATED_SCHEMA, ("2025-01-08", 9))
    with crash_before_commit("t"):
        write(table, batch_df)
    assert values(Table(spark, table.path).read()) == rows_before
    assert values(write(table, batch_df).read()).count(("2025-01-08", 9)) == 1


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
def test_write_is_atomic_on_crash_between_renames(
    spark, table, tmp_path, tmp_path_factory, monkeypatch, write
):
    def copy_and_move(*args, move=Folder.move):
        crash_states.append(
            shutil.copytree(tmp_path, tmp_path_factory.mktemp("stop") / "copy")
        )
        move(*args)

    rows_before = values(table.read())
    crash_states = []
    monkeypatch.setattr(Folder, "move", copy_and_move)
    write(table, create_df(spark, DATED_SCHEMA, ("2024-01-03", 8), ("2026-01-07", 9)))
    monkeypatch.undo()
    recovered = (
        values(Table(spark, state_dir / "t").read()) for state_dir in crash_states
    )
    assert [rows for rows, _ in groupby(recovered)] == [
        rows_before,
        values(table.read()),
    ]


def test_table_creation_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("unrelated")
    with pytest.raises(TidebookError, match="other files"):
        exports.append_csv(spark, create_df(spark, DATED_SCHEMA), tmp_path)


def test_append_uses_layout_set_by_compaction(spark, tmp_path):
    schema = f"line_id int, {DATED_SCHEMA}"
    table = Table(spark, tmp_path, Layout()).append(
        create_df(spark, schema, (1, "2024-01-03", 1))
    )
    compact(spark, tmp_path, ["as_of_date"])
    table.append(create_df(spark, schema, (2, "2025-01-01", 2)))
    assert values(table.read(col("as_of_year") == "2025")) == [(2, "2025-01-01", 2)]


def test_task_failure_during_write_leaves_table_readable(table):
    failing_df = table.read().withColumn(
        "total", raise_error("made-up failure").cast("int")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df)
    assert table.read().count() == 3


def test_self_overwrite_succeeds_and_retains_old_files(table, tmp_path):
    contents_before = set(read_all_files(tmp_path).values())
    table.replace(table.read().withColumn("total", col("total") * 10))
    assert values(table.read(), "total") == [(10,), (20,), (30,)]
    assert contents_before <= set(read_all_files(tmp_path).values())


def test_external_readers_see_only_last_committed_export(spark, tmp_path):
    def export(*rows):
        exports.convert_wide(
            spark, create_df(spark, DATED_SCHEMA, *rows), tmp_path / "parquet"
        )
        exports.replace_csv(
            spark, create_df(spark, DATED_SCHEMA, *rows), tmp_path / "csv"
        )

    export(("2023-01-04", 1), ("2025-01-01", 2))
    export(("2025-01-01", 3))
    with crash_before_commit("parquet"):
        export(("2025-01-01", 4))
    assert values(spark.read.parquet(f"{tmp_path}/parquet"), "total") == [(3,)]
    assert pd.read_parquet(tmp_path / "parquet").total.tolist() == [3]
    assert duckdb.sql(
        f"SELECT total FROM '{tmp_path}/parquet/**/*.parquet'"
    ).fetchall() == [(3,)]
    csv_df = spark.read.csv(f"{tmp_path}/csv", header=True, recursiveFileLookup=True)
    assert values(csv_df) == [("2025-01-01", "3")]
    export()
    assert spark.read.parquet(f"{tmp_path}/parquet").isEmpty()


def test_upsert_rewrites_only_affected_partitions_without_merge_on_read(spark, table):
    files_before = read_all_files(f"{table.path}/as_of_year=2024")
    for total in range(10, 30):
        as_of_date = None if total == 10 else "2025-01-01"
        table.upsert(
            create_df(spark, "total int, as_of_date date", (total, as_of_date))
        )
    table.upsert(create_df(spark, DATED_SCHEMA, ("2024-01-10", 5), ("2026-01-07", 4)))
    assert values(table.read()) == [
        ("2024-01-03", 1),
        ("2024-01-10", 5),
        ("2025-01-01", 29),
        ("2026-01-07", 4),
        (None, 10),
    ]
    assert (
        files_before.items() < read_all_files(f"{table.path}/as_of_year=2024").items()
    )
    assert not re.search("Join|Exchange", get_physical_plan(table.read()))


def test_revising_one_series_rewrites_one_bucket(spark, tmp_path):
    session = spark.newSession()
    schema = f"line_id int, fund int, {DATED_SCHEMA}"
    session.conf.set(KEY_BUCKETS_SETTING, "4")
    history_df = create_df(
        session, schema, *((fund, fund, "2025-01-01", 0) for fund in range(20))
    )
    loading.import_history(session, tmp_path, history_df, ["fund"])
    files_before = set((tmp_path / "wide").rglob("*.parquet"))
    revision_df = create_df(
        spark, schema.replace("fund int", "fund bigint"), (1, 7, "2025-01-01", 9)
    )
    store = loading.upsert_revisions(spark, tmp_path, revision_df)
    assert dict(values(store.wide.read(), "fund", "total")) == dict.fromkeys(
        range(20), 0
    ) | {7: 9}
    assert len({path.parent for path in files_before}) == 4
    assert len({path.parent for path in files_before if not path.exists()}) == 1


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_batch_is_broadcast_only_within_size_limit(
    spark, table, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    new_df = table.absent(
        create_df(spark, DATED_SCHEMA, ("2025-01-01", 7), ("2025-01-08", 8), (None, 9))
    )
    new_df.explain("formatted")
    plan = capsys.readouterr().out
    assert set(re.findall(r"\w+Join\b", plan)) == {join}
    (partition_filters,) = re.findall("PartitionFilters: .*", plan)
    assert "2025" in partition_filters and "2024" not in partition_filters
    assert values(new_df) == [("2025-01-08", 8)]


def test_replace_where_can_empty_partition(spark, table):
    table.upsert(create_df(spark, DATED_SCHEMA, ("2024-01-03", 5), ("2025-01-01", 6)))
    table.replace_where(
        create_df(spark, DATED_SCHEMA), lit(True), col("as_of_year") == "2025"
    )
    assert values(table.read()) == [("2024-01-03", 5), (None, 3)]


def test_write_is_not_committed_after_concurrent_commit(spark, table, monkeypatch):
    def append_concurrently_after_staging(staged_write, name):
        monkeypatch.undo()
        Table(spark, table.path).append(
            create_df(spark, DATED_SCHEMA, ("2025-02-05", 7))
        )

    monkeypatch.setattr(StagedWrite, "add", append_concurrently_after_staging)
    with pytest.raises(ConcurrentWriteError):
        table.append(create_df(spark, DATED_SCHEMA, ("2025-03-05", 8)))
    assert values(table.read(), "total") == [(1,), (2,), (3,), (7,)]


def test_compaction_keeps_first_row_per_key_sorts_and_is_crash_safe(spark, tmp_path):
    schema = f"line_id int, fund int, {DATED_SCHEMA}"
    log_table = Table(spark, tmp_path / "t")
    log_table.append(
        create_df(spark, schema, (1, 2, "2025-01-15", 300), (2, 1, "2025-01-08", None))
    )
    log_table.append(
        create_df(spark, schema, (3, 1, "2025-01-08", 999), (4, 1, "2025-01-01", 100))
    )
    key_columns = ["fund", "as_of_date", "category"]
    with crash_before_commit("t"):
        compact(spark, log_table.path, key_columns)
    assert log_table.read().count() == 4

    compact(spark, log_table.path, key_columns)
    (partition_dir,) = Path(compact(spark, log_table.path).path).glob("as_of_year=*")
    parts = [
        pq.ParquetFile(path).read()
        for path in sorted(Path(partition_dir).glob("*.parquet"))
    ]
    assert [total for part in parts for total in part["total"].to_pylist()] == [
        100,
        None,
        300,
    ]
    with pytest.raises(SchemaError):
        compact(spark, log_table.path, ["category"])


def test_special_characters_round_trip_through_standard_csv(spark, tmp_path):
    names = [" a ", "a,b", 'q"q', '"', "\\", '\\"', "two\nlines", "cr\r\nlf", "\r"]
    names += ["null", "#", "債券"]
    schema = f"category string, as_of_date date, amount {MONEY}"
    df = create_df(
        spark,
        schema,
        *((name, "2025-01-01", "9" * 22 + ".01") for name in names),
        ("",),
    )
    exports.replace_csv(spark, create_df(spark, schema, ("stale",)), tmp_path)
    table = exports.replace_csv(spark, df, tmp_path)
    assert table.read().exceptAll(df.replace("", None)).isEmpty()
    assert table.read().count() == len(names) + 1

    records = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += [tuple(record.values()) for record in csv.DictReader(file)]
    assert sorted(records)[1:] == sorted(
        (name, "2025-01-01", "9" * 22 + ".01") for name in names
    )


def test_csv_append_with_schema_mismatch_leaves_table_unchanged(spark, tmp_path):
    exports.append_csv(
        spark, create_df(spark, DATED_SCHEMA, ("2025-01-01", 1)), tmp_path
    )
    files_before = read_all_files(tmp_path)
    for schema in ("as_of_date date", f"{DATED_SCHEMA}, gold int"):
        with pytest.raises(SchemaError):
            exports.append_csv(
                spark, create_df(spark, schema, ("2025-01-08",)), tmp_path
            )
    assert read_all_files(tmp_path) == files_before


@pytest.fixture(params=["whole_files", "split_files"])
def csv_reader(request, spark):
    """Return an input reader, parametrized by whether files are split across tasks."""
    session = spark.newSession()
    if request.param == "split_files":
        session.conf.set("spark.sql.files.maxPartitionBytes", "20")
    return lambda path: read_with_arrival_order(session, path)


def test_csv_line_ids_are_ordered_by_file_name_and_position(csv_reader, tmp_path):
    input_dir = tmp_path / "weekly files"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "\N{BYTE ORDER MARK}as_of_date,total\r\nx,0\r\n\r\nshort\r\n"
    )
    (input_dir / "b.csv").write_text(
        "as_of_date,total\n" + "".join(f"x,{n}\n" for n in range(1, 99))
    )
    df = csv_reader(input_dir)
    totals = [total for _, total in values(df, "line_id", "total")]
    assert totals == ["0", None, *map(str, range(1, 99))]


@pytest.mark.parametrize(
    "text", ["as_of_date,total\nx,1,2\n", "total,as_of_date\n1,x\n"]
)
def test_csv_with_extra_fields_or_mismatched_header_is_rejected(
    csv_reader, tmp_path, text
):
    (tmp_path / "a.csv").write_text("as_of_date,total\n2025-01-01,1000000\n")
    (tmp_path / "b.csv").write_text(text)
    with pytest.raises(Exception, match="longer than its header|FAILED_READ_FILE"):
        values(csv_reader(tmp_path), "total")


def test_large_csv_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    cells = {"plain": 'a, "b"', "broken": "a\nb"}
    for name, cell in cells.items():
        with (tmp_path / f"{name}.csv").open("w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([["note"], *[[cell]] * 900])
    df = read_input(session, tmp_path).withColumn("task", spark_partition_id())
    multiline, single_line = values(
        df.groupBy("note").agg(count("*"), count_distinct("task"))
    )
    assert multiline == (cells["broken"], 900, 1)
    assert single_line[:2] == (cells["plain"], 900) and single_line[2] >= 9


def test_partitioned_parquet_is_detected_and_preserves_row_order(spark, tmp_path):
    df = create_df(
        spark,
        f"{DATED_SCHEMA}, fund int",
        *(("2025-01-01", total, 7) for total in range(20)),
    )
    df.coalesce(1).write.partitionBy("fund").parquet(str(tmp_path / "feed"))
    numbered_rows = values(
        read_with_arrival_order(spark, tmp_path / "feed"), "line_id", "total", "fund"
    )
    assert [row[1:] for row in numbered_rows] == [(total, 7) for total in range(20)]


def create_twenty_snapshots(spark, total):
    return create_df(
        spark, DATED_SCHEMA, *((f"2025-01-{day:02}", total) for day in range(1, 21))
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_append_order_determines_arrival_order_without_line_ids(
    spark, tmp_path, file_format
):
    log_table = Table(spark, tmp_path / "log", Layout(file_format=file_format))
    log_table.append(create_twenty_snapshots(spark, 1)).append(
        create_twenty_snapshots(spark, 2)
    )
    store = loading.import_history(spark, tmp_path / "store", log_table.path)
    assert values(store.wide.read(), "total") == [(1,)] * 20
    loading.upsert_revisions(spark, store.folder, log_table.path)
    assert values(store.wide.read(), "total") == [(2,)] * 20
    assert values(compact(spark, log_table.path, ["as_of_date"]).read()) == values(
        create_twenty_snapshots(spark, 1)
    )


def test_conflicting_duplicates_without_arrival_order_are_rejected(spark, tmp_path):
    first_df = create_twenty_snapshots(spark, 1)
    with pytest.raises(SchemaError, match="disagree"):
        loading.import_history(
            spark, tmp_path, first_df.union(create_twenty_snapshots(spark, 2))
        )
    assert (
        loading.import_history(spark, tmp_path, first_df.union(first_df))
        .wide.read()
        .count()
        == 20
    )


@pytest.mark.parametrize("file", ["store.csv", "store.csv/zähler.csv"])
def test_external_csv_store_supports_append_compact_and_replace(spark, tmp_path, file):
    store_path = tmp_path / "store.csv"
    (tmp_path / file).parent.mkdir(exist_ok=True)
    (tmp_path / file).write_text("total,as_of_date\r\n2,2025-01-08\r\n7,2025-01-08\r\n")

    def read_lines():
        lines_per_file = [
            path.read_text().splitlines() for path in sorted(store_path.glob("*.csv"))
        ]
        return [
            lines_per_file[0][0],
            *(line for file_lines in lines_per_file for line in file_lines[1:]),
        ]

    exports.append_csv(
        spark,
        create_df(spark, DATED_SCHEMA, ("2025-01-08", 8), ("2025-01-01", 1)),
        store_path,
    )
    exports.append_csv(
        spark, create_df(spark, DATED_SCHEMA, ("2025-01-01", 9)), store_path
    )
    compact(spark, store_path, ["as_of_date"])
    assert read_lines() == ["total,as_of_date", "1,2025-01-01", "2,2025-01-08"]
    exports.replace_csv(
        spark, create_df(spark, DATED_SCHEMA, ("2025-02-05", 5)), store_path
    )
    assert read_lines() == ["as_of_date,total", "2025-02-05,5"]


def test_load_archive_parses_each_file_with_its_own_header(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    file_contents = {
        "a.csv": "as_of_date,gold,total\n2025-01-01,1,2\n",
        "b.csv": "total,as_of_date\n3,2025-01-08\n",
        "c.csv": "as_of_date,total,total\n",
        "d.csv": "as_of_date,Total\n",
        "e.csv": "",
    }
    for name, text in file_contents.items():
        (archive_dir / name).write_text(text)
    entries_df = exports.load_archive(spark, archive_dir, tmp_path).read()
    assert values(entries_df, "as_of_date", "category", "amount") == [
        ("2025-01-01", "gold", 1),
        ("2025-01-01", "total", 2),
        ("2025-01-08", "total", 3),
    ]
    rejected = values(Table(spark, tmp_path / "rejected").read(), "file_id", "reason")
    assert [(Path(path).name, reason) for path, reason in rejected] == [
        ("c.csv", "repeated_columns"),
        ("d.csv", "missing_columns"),
        ("e.csv", "empty"),
    ]
