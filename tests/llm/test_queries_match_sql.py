import pytest

from tests.comparison import assert_same_rows, run_sql
from tidebook.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.shared_lines, queries_sql.SHARED_LINES, id="lines"),
        pytest.param(
            queries.repeated_passages, queries_sql.REPEATED_PASSAGES, id="passages"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_same_rows(query(spark, sample_dir), run_sql(statement, sample_dir))
