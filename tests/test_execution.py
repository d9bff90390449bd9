"""Scalability tests for physical plans, data skew and checkpoint directories."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count_if, expr, spark_partition_id

from tidebook.errors import TidebookError
from tidebook.operators.composition import compute_category_shares
from tidebook.operators.hot_groups import MIN_SLICE_ROWS_SETTING, SaltedKeys
from tidebook.operators.joins import probably_among
from tidebook.queries.catalog import all_queries
from tidebook.session import materialize, get_shared_dir
from tidebook.settings import DEFAULT_RETRY_POLICY
from tidebook.sources.recorded import LatestRecordedSource, RecordedSource

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(name, mode="simple"):
        QUERIES[name](spark, sample_dir).explain(mode=mode)
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("wide_to_long", 0),
        ("reconcile_rows", 0),
        ("weekly_calendar", 0),
        ("check_required_columns", 0),
        ("snapshot_parse", 1),
        ("validate_all", 1),
        ("revision_audit", 1),
        ("weekly_trend", 2),
        ("cumulative_change", 2),
        ("stacked_bands", 2),
        ("category_trend", 2),
        ("configured_report", 2),
        ("outlier_weeks", 2),
        ("trend_runs", 2),
        ("period_end_summary", 2),
        ("trend_projection", 2),
        ("anchor_marker", 2),
        ("marker_impact", 2),
    ],
)
def test_plans_have_expected_shuffle_count_and_no_expensive_operators(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Pandas|Arrow", plan
    )


def test_weekly_trend_prunes_unused_columns(plan_of):
    plan = plan_of("weekly_trend", "formatted")
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "line_id",
        "portfolio_id",
        "as_of_date",
        "total",
    ]
    assert "PushedFilters: [IsNotNull(as_of_date)]" in plan


@pytest.mark.parametrize("name", ["check_total_wide", "check_total_long"])
def test_negative_amount_filters_are_pushed_down(plan_of, name):
    assert re.search(
        r"PushedFilters: .*LessThan\((total|amount),0", plan_of(name, "formatted")
    )


def test_deduplication_uses_partial_aggregation_before_first_shuffle(plan_of):
    assert "partial_min_by" in plan_of("weekly_trend").rpartition("Exchange")[2]


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("largest_moves"))


def test_each_payload_is_parsed_once(plan_of):
    assert plan_of("check_schema_drift").count("Generate inline") == 1


@pytest.fixture
def skewed(spark):
    """Long-format data with a third of its rows on one key, with AQE and auto-broadcast off."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(MIN_SLICE_ROWS_SETTING, "100")
    return session.range(30_000).selectExpr(
        "id AS line_id",
        "if(id % 3 = 0, 0, id) AS fund",
        "DATE '2025-01-01' AS as_of_date",
        "cast(id AS string) AS category",
        "cast(id AS decimal(24,2)) AS amount",
    )


def assert_balanced_partitions(df, n_rows):
    sizes = df.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
    counts = sizes.field("counts").to_pylist()
    assert sum(counts) == n_rows and max(counts) < 4000


def test_category_shares_balance_partitions_for_skewed_snapshot(skewed):
    assert_balanced_partitions(compute_category_shares(skewed, ["fund"]), 30_000)


def test_replay_balances_partitions_for_skewed_request(skewed):
    log = skewed.toDF("response_id", "fund", "requested_date", "body", "http_status")
    requests = log.select("fund", "requested_date").distinct()
    assert_balanced_partitions(
        RecordedSource(log).repeated_answers(requests, DEFAULT_RETRY_POLICY, ["total"]),
        30_000,
    )


@pytest.mark.parametrize(
    ("how", "n_rows"), [("left_semi", 10_002), ("left_anti", 19_998)]
)
def test_salted_semi_and_anti_joins_balance_partitions_for_hot_key(skewed, how, n_rows):
    funds = skewed.sparkSession.range(3).toDF("fund")
    assert_balanced_partitions(
        SaltedKeys.of(skewed, ["fund"]).join(skewed, funds, "line_id", how), n_rows
    )


@pytest.mark.parametrize("source", [RecordedSource, LatestRecordedSource])
def test_response_log_is_filtered_before_any_shuffle(spark, sample_dir, capsys, source):
    log = spark.read.parquet(f"{sample_dir}/fetch_responses.parquet")
    requests = spark.range(9).selectExpr(
        "id portfolio_id", "DATE '2025-03-05' requested_date"
    )
    source(log).answers(requests, DEFAULT_RETRY_POLICY).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"PushedFilters: .*OrEqual\(requested_date,2025-03-05\), LessThan", plan
    )
    assert (
        "Exchange"
        not in re.search(r"(?s)BroadcastHashJoin LeftSemi.*?Scan parquet", plan)[0]
    )


@pytest.mark.parametrize("n_keys", [100, 1_000_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, n_keys):
    keys = spark.range(n_keys).selectExpr("string(id * 2) AS id")
    filtered_df = probably_among(spark.range(200_000), keys)
    is_match = expr(f"id % 2 = 0 AND id < {2 * n_keys}")
    matches, false_positives = filtered_df.agg(
        count_if(is_match), count_if(~is_match)
    ).first()
    assert matches == min(n_keys, 100_000) and false_positives < 100


def test_materialized_dataframe_is_unaffected_by_source_changes(spark, tmp_path):
    (tmp_path / "rows.txt").write_text("first")
    df = materialize(spark.read.text(str(tmp_path)))
    (tmp_path / "rows.txt").write_text("other")
    assert df.first().value == "first"


def create_mock_session(master, conf, checkpoint_dir=None):
    dirs = [checkpoint_dir]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_shared_checkpoint_dir():
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    app_dir = "hdfs://nn/shared/app-1"
    assert get_shared_dir(create_mock_session("yarn", conf)) == "hdfs:///shared"
    assert (
        get_shared_dir(create_mock_session("yarn", conf, "file:/other"))
        == "hdfs:///shared"
    )
    assert get_shared_dir(create_mock_session("yarn", conf, app_dir)) == app_dir
    with pytest.raises(TidebookError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(create_mock_session("yarn", {}))


def test_local_session_creates_and_reuses_default_checkpoint_dir():
    session = create_mock_session("local[2]", {})
    assert Path(get_shared_dir(session)).is_dir()
    assert get_shared_dir(session) == get_shared_dir(session)
