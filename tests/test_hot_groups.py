import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tests.builders import create_df, values
from tidebook.operators.hot_groups import OrderedGroups, with_group_sum, with_position


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    groups = [None] * 3 + ["hot"] * 12 + list("abcde")
    rows = [
        (
            rng.choice(groups) if index % 10 else f"single {index}",
            rng.choice([None, "", "x", "x", "x", "é", "\U0001f4b5"]),
            index * 7 % 601,
            rng.choice([None, None, rng.randrange(1000)]),
        )
        for index in range(600)
    ]
    return create_df(spark, "g string, name string, id int, v int", *rows).repartition(
        5
    )


@pytest.mark.parametrize("group", [("g",), ()])
def test_ordered_groups_match_native_window_functions(skewed, tiny_slices, group):
    window = Window.partitionBy(*group).orderBy(asc_nulls_last("name"), "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    predicate = (col("id") < 100) | (col("id") > 400)
    expected = (
        skewed.withColumn(
            "previous", last("v", ignorenulls=True).over(preceding_window)
        )
        .withColumn("highest", F.max("v").over(preceding_window))
        .where(predicate)
        .withColumn("position", row_number().over(window))
        .withColumn("next", lead("id").over(window))
    )
    ordered_groups = (
        OrderedGroups.of(skewed, group, ["name", "id"])
        .with_previous("previous", col("v"))
        .with_highest_before("highest", col("v"))
        .where(predicate)
        .with_position("position")
        .with_next("next", col("id"))
    )
    assert values(ordered_groups.result()) == values(expected)


def largest_task_share(df):
    """Return the fraction of rows in the largest partition, forcing evaluation of all columns."""
    digest = F.max(xxhash64(*df.columns))
    partitions = df.groupBy(spark_partition_id()).agg(
        count("*").alias("n_rows"), digest
    )
    counts = [partition.n_rows for partition in partitions.collect()]
    return max(counts) / sum(counts)


@pytest.fixture
def one_big_group(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark.range(900_000).selectExpr("id", "if(id % 10 > 0, 0, id) AS g")
    for name in settings:
        spark.conf.unset(name)


def test_row_numbering_distributes_hot_key_across_partitions(one_big_group):
    assert largest_task_share(with_position(one_big_group, ["g"], ["id"])) < 0.3


def test_group_sum_distributes_hot_key_across_partitions(one_big_group):
    assert (
        largest_task_share(with_group_sum(one_big_group, "n", lit(1), ["g"], "id"))
        < 0.3
    )


@pytest.mark.parametrize("group", [("g",), ()])
def test_salted_sums_equal_window_sums(skewed, group):
    expected = skewed.withColumn("s", F.sum("v").over(Window.partitionBy(*group)))
    assert values(with_group_sum(skewed, "s", col("v"), group, "name")) == values(
        expected
    )
