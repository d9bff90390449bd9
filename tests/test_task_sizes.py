"""Tests for rows per task and shuffle counts as tables grow."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from tidebook.operators.dedupe import deduplicate_entries
from tidebook.operators.hot_groups import MIN_SLICE_ROWS_SETTING
from tidebook.operators.shape import wide_to_long
from tidebook.operators.trends import category_trend
from tidebook.plans.exports import PARQUET_LAYOUT, export_store
from tidebook.plans.loading import import_history
from tidebook.plans.upkeep import compact
from tidebook.plans.weekly import write_charts
from tidebook.session import TASK_CELLS_SETTING, estimate_partition_count
from tidebook.sources.files import read_csv_as_text
from tidebook.sources.table import Table

KEYS = ["fund"]


@pytest.fixture
def small_tasks(spark):
    """Return a session with a target task size of 5,000 cells (1,000 rows of five columns)."""
    session = spark.newSession()
    session.conf.set(TASK_CELLS_SETTING, "5000")
    session.conf.set(MIN_SLICE_ROWS_SETTING, "500")
    return session


@pytest.fixture
def shuffles(monkeypatch):
    """Record the shuffle count of each table's latest write, keyed by table name."""
    counts, original_save = {}, DataFrameWriter.save

    def count_shuffles_and_save(writer, path, *args, **options):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        counts[re.search(r"/_(\w+)\.writes/", path)[1]] = len(
            re.findall(r"\bExchange ", plan)
        )
        original_save(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", count_shuffles_and_save)
    return counts


def create_long_df(spark, n_rows):
    """Create long-format data with ten weeks of five categories per fund; each key appears twice."""
    return spark.range(n_rows).selectExpr(
        "id AS line_id",
        "id div 100 AS fund",
        "date_add(DATE '2024-12-04', int(id % 10) * 7) AS as_of_date",
        "string(id % 50 div 10) AS category",
        "cast(id AS decimal(24,2)) AS amount",
    )


def create_wide_df(spark, n_rows, n_components=2):
    """Create wide-format data with ten weekly snapshots per fund, all in the same year."""
    return spark.range(n_rows).selectExpr(
        "id AS line_id",
        "id div 10 AS fund",
        "date_add(DATE '2025-01-01', int(id % 10) * 7) AS as_of_date",
        *(f"nullif(id % 7, {i}) AS `part.{i}`" for i in range(n_components)),
        "id AS total",
    )


def read_line_ids_in_file_order(table_path):
    parts = (
        pq.ParquetFile(path).read()
        for path in sorted(Path(table_path).rglob("part-*.parquet"))
    )
    return [line_id for part in parts for line_id in part["line_id"].to_pylist()]


def max_rows_written_per_task(table_path):
    rows_per_task = Counter()
    for path in Path(table_path).rglob("part-*.parquet"):
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    return max(rows_per_task.values())


@pytest.mark.parametrize(("n_components", "most_rows"), [(0, 200), (6, 200), (15, 400)])
def test_long_export_limits_rows_per_task(spark, tmp_path, n_components, most_rows):
    store = import_history(
        spark, tmp_path, create_wide_df(spark, 200, n_components), KEYS
    )
    export = export_store(spark, tmp_path)["long_parquet"]
    assert max_rows_written_per_task(export.path) <= most_rows
    expected_df = wide_to_long(store.snapshots(), KEYS)
    assert Counter(export.read().collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("n_rows", [10_000, 40_000])
def test_category_trend_task_size_stays_bounded_as_input_grows(
    small_tasks, capsys, n_rows
):
    trend_df = category_trend(create_long_df(small_tasks, n_rows), KEYS)
    trend_df.explain()
    assert "Aggregate" not in capsys.readouterr().out.rpartition("Exchange")[2]
    rows = trend_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) <= 1000
    assert sorted(row.amount for row in rows) == [
        n for n in range(n_rows) if n % 100 < 50
    ]


def test_skewed_key_is_partially_aggregated_before_shuffle(small_tasks, capsys):
    df = create_long_df(small_tasks, 1000)
    duplicates_df = small_tasks.range(1, 3001).selectExpr(
        "-id", "0", "DATE '2024-12-04'", "'0'", "-id"
    )
    deduplicated_df = deduplicate_entries(df.union(duplicates_df), KEYS)
    deduplicated_df.explain()
    assert "partial_min_by" in capsys.readouterr().out.rpartition("Exchange")[2]
    expected = [-3000, *(n for n in range(1, 1000) if n % 100 < 50)]
    assert sorted(row.amount for row in deduplicated_df.collect()) == expected


def test_import_history_deduplicates_and_sorts_in_one_shuffle(
    small_tasks, tmp_path, shuffles
):
    df = create_wide_df(small_tasks, 2000)
    duplicated_df = df.withColumn("line_id", col("line_id") + 2000).union(df)
    store = import_history(small_tasks, tmp_path, duplicated_df, KEYS)
    assert shuffles["wide"] == 1
    assert read_line_ids_in_file_order(store.wide.path) == list(range(2000))


def test_write_charts_limits_points_per_task(small_tasks, tmp_path):
    points = write_charts(
        small_tasks, create_wide_df(small_tasks, 2000), tmp_path, KEYS
    ).points
    assert points.read().count() == 16_000
    assert max_rows_written_per_task(points.path) <= 4000


def test_compaction_deduplicates_and_sorts_in_one_shuffle(
    small_tasks, tmp_path, shuffles
):
    table = Table(small_tasks, tmp_path / "long").append(
        create_long_df(small_tasks, 10_000)
    )
    compact(small_tasks, table.path, [*KEYS, "as_of_date", "category"])
    assert shuffles["long"] == 1
    assert max_rows_written_per_task(table.path) <= 1000
    first_line_ids = (n for n in range(10_000) if n % 100 < 50)
    ids_by_year_and_key = sorted(
        first_line_ids, key=lambda n: (n % 10 >= 4, n // 100, n % 10, n)
    )
    assert read_line_ids_in_file_order(table.path) == ids_by_year_and_key


def test_compaction_deduplicates_across_partitions(spark, tmp_path):
    table = Table(spark, tmp_path / "long", PARQUET_LAYOUT).replace(
        create_long_df(spark, 300)
    )
    assert read_line_ids_in_file_order(compact(spark, table.path, KEYS).path) == [
        0,
        100,
        200,
    ]


def test_estimates_partition_count_for_plain_csv(small_tasks, tmp_path):
    (tmp_path / "rows.csv").write_text("m.b.s,total\n1,2\n,3\n4\n")
    small_tasks.conf.set(TASK_CELLS_SETTING, "2")
    df = read_csv_as_text(small_tasks, str(tmp_path))
    assert df.count() == 3 and estimate_partition_count(df) >= 3
