import pytest

from tests.builders import MONEY, create_df, values
from tidebook.errors import SchemaError
from tidebook.operators import shape
from tidebook.operators.reconcile import reconcile_rows
from tidebook.operators.dedupe import keep_first, keep_last, get_available_key_columns


def test_normalizes_and_trims_column_names(spark):
    df = (
        spark.range(1)
        .selectExpr("1", "2", "3")
        .toDF("As Of Date", " M.B.S. ", "Other  Assets")
    )
    assert shape.normalize_columns(df).columns == [
        "as_of_date",
        "m.b.s.",
        "other__assets",
    ]
    assert shape.trim_columns(df).columns == ["As Of Date", "M.B.S.", "Other  Assets"]


def test_normalize_columns_rejects_name_collisions(spark):
    with pytest.raises(SchemaError, match="total"):
        shape.normalize_columns(
            spark.range(1).selectExpr("1", "2").toDF("Total", "TOTAL ")
        )


def test_lenient_load_replaces_unparseable_amounts_with_zero(spark):
    # The malformed values are synthetic test data.
    df = create_df(
        spark,
        "as_of_date string, `a.b` string, float double, total string",
        ("2025-01-01", "abc", "NaN", "1e3"),
        ("soon", "-1.005", "0.125", None),
    )
    assert values(shape.coerce_wide(df)) == [
        ("2025-01-01", None, None, 1000),
        (None, -1.01, 0.13, None),
    ]
    assert values(shape.load_leniently(df)) == [
        ("2025-01-01", 0, 0, 1000),
        (None, -1.01, 0.13, 0),
    ]


def test_missing_total_error_lists_available_columns(spark):
    with pytest.raises(SchemaError, match=r"\['total'\].*\['as_of_date', 'Total'\]"):
        shape.load_leniently(create_df(spark, "as_of_date string, Total string"))


def test_reconcile_rejects_amount_column_with_reserved_name(spark):
    with pytest.raises(SchemaError, match="difference"):
        reconcile_rows(create_df(spark, "as_of_date date, difference int, total int"))


def test_wide_long_round_trip_infers_amount_columns(spark):
    wide_df = create_df(
        spark,
        f"line_id int, fund int, as_of_date date, `gold, ``bars`` 1.5` {MONEY}, total {MONEY}",
        (1, 7, "2025-01-01", None, 5),
        (2, 7, "2025-01-08", 3, 4),
    )
    long_df = shape.wide_to_long(wide_df, ["fund"], keep=["line_id"])
    assert values(long_df, "line_id", "category", "amount") == [
        (1, "gold, `bars` 1.5", None),
        (1, "total", 5),
        (2, "gold, `bars` 1.5", 3),
        (2, "total", 4),
    ]
    round_trip_df = shape.long_to_wide(long_df, ["gold, `bars` 1.5"], ["fund"])
    assert values(round_trip_df) == [(*row[1:], 0, 0) for row in values(wide_df)]


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark):
    history_df = create_df(spark, "a int, b int", (1, 2))
    batch_df = create_df(spark, "b int, a int", (4, 3))
    assert values(shape.append_by_name(history_df, batch_df)) == [(1, 2), (3, 4)]
    with pytest.raises(SchemaError, match=r"missing \['b'\], extra \['c'\]"):
        shape.append_by_name(history_df, create_df(spark, "a int, c int"))


@pytest.fixture
def arrivals(spark):
    return create_df(
        spark,
        "batch int, row int, as_of_date date, total int",
        (2, 1, "2025-01-15", 999),
        (1, 3, "2025-01-01", 90),
        (1, 2, "2025-01-01", None),
        (1, 1, "2025-01-15", 300),
        (2, 2, None, 200),
        (2, 3, None, 201),
    ).repartition(3)


def test_deduplication_keeps_entire_first_or_last_row(arrivals):
    first_df = keep_first(arrivals, ["as_of_date"], ["batch", "row"])
    last_df = keep_last(arrivals, ["as_of_date"], ["batch", "row"])
    assert [row[1] for row in values(first_df, "as_of_date", "total")] == [
        None,
        300,
        200,
    ]
    assert [row[1] for row in values(last_df, "as_of_date", "total")] == [90, 999, 201]


def test_deduplication_preserves_values_when_line_id_is_null(spark):
    df = create_df(spark, "k int, total int, line_id bigint", (1, 5, None))
    assert values(keep_first(df, ["k"])) == [(1, 5, None)]


def test_missing_key_columns_are_ignored_unless_all_are_missing(arrivals):
    assert get_available_key_columns(arrivals, ["category", "as_of_date"]) == [
        "as_of_date"
    ]
    with pytest.raises(SchemaError):
        get_available_key_columns(arrivals, ["category"])
