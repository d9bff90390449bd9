import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    create_docs_from_texts,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tidebook.llm import queries
from tidebook.llm.decontamination import MatchConfig, drop_contaminated, match_benchmark
from tidebook.llm.edit_matching import ItemMatcher

QUESTION = generate_text(20, seed=1)
ANSWER = generate_text(30, seed=2)


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def reference_substring_distance(item, text):
    costs = [0] * (len(text) + 1)
    for item_char in item:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, char in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (char != item_char),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return min(costs)


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=24), max_size=4),
    st.text("abé", min_size=10, max_size=90),
    st.sampled_from([0, 0.1, 0.25, 0.4, 0.9]),
)
def test_matcher_agrees_with_reference_edit_distance(items, text, error_rate):
    distances = [reference_substring_distance(item, text) for item in items]
    assert dict(ItemMatcher(items, error_rate).find(text)) == {
        index: distance
        for index, distance in enumerate(distances)
        if distance <= int(len(items[index]) * error_rate)
    }


def test_matches_items_within_max_edit_distance_regardless_of_block_size(spark):
    max_edits = len(QUESTION) // 10

    def apply_edits(count):
        return "".join(
            "#" if i in range(3, 9 * count, 9) else x for i, x in enumerate(QUESTION)
        )

    texts = [
        f"{generate_text(40_000, 3)} {QUESTION.upper().replace(' ', ' \n')} {ANSWER}",
        apply_edits(max_edits),
        apply_edits(max_edits + 1),
        ANSWER[4:],
        QUESTION[:40] + " yes",
    ]
    items = [
        (7, QUESTION),
        (7, QUESTION),
        (None, ANSWER),
        (8, None),
        (9, "  "),
        (10, "yes"),
    ]
    for config in (MatchConfig(), MatchConfig(block_chars=1)):
        result = match_benchmark(
            create_docs_from_texts(spark, texts),
            create_benchmark_df(spark, items),
            config,
        )
        assert [
            list(map(tuple, row.matches)) for row in result.orderBy("doc_id").collect()
        ] == [
            [(None, 0), (7, 0)],
            [(7, max_edits)],
            [],
            [(None, 4)],
            [],
        ]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(block_chars=8)])
def test_short_items_require_exact_match_on_word_boundaries(spark, matching):
    items = [
        (1, "yes"),
        (1, " YES"),
        (None, "c++"),
        (3, "日本語"),
        (4, "x" * 19),
        (5, "z" * 20),
    ]
    cases = [
        ("Yes", [], [1]),
        ("eyes, then (yes) and yes.", [], [1]),
        ("eyes yesterday yes2 éyes yes\u0301 abc++", [], []),
        ("yes, c++17 これは日本語です", [], [None, 1, 3]),
        (f"{'x' * 19}\n{'z' * 19}", [(5, 1)], [4]),
        (f"{'x' * 18} {'z' * 20}", [(5, 0)], []),
        (None, [], []),
    ]
    docs = create_docs_from_texts(spark, [text for text, *_ in cases])
    result = match_benchmark(
        docs, create_benchmark_df(spark, [*items, (6, None), (7, " ")]), matching
    )
    assert (
        result.orderBy("doc_id").select("text", "matches", "short_matches").collect()
        == cases
    )


def test_reports_short_match_without_dropping_document(spark, tmp_path):
    docs = create_docs_from_texts(spark, ["So: what is\n2 + 2?", QUESTION, ANSWER])
    benchmark = create_benchmark_df(spark, [(1, "What is 2 + 2?"), (2, QUESTION)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    result = queries.benchmark_leaks(spark, str(tmp_path))
    assert sorted(
        result.select("doc_id", "contaminated", "short_matches").collect()
    ) == [
        (0, False, [1]),
        (1, True, []),
        (2, False, []),
    ]
    clean_df = drop_contaminated(
        docs.withColumn("short_matches", docs.doc_id), benchmark
    )
    assert sorted(clean_df.drop("text").collect()) == [(0, 0), (2, 2)]


def test_benchmark_leaks_finds_all_verbatim_matches_without_shuffle(spark, sample_dir):
    items = [
        row.text
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    texts = load_sample_texts(sample_dir)
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = queries.benchmark_leaks(spark, sample_dir)
    flagged_ids = {row.doc_id for row in result.collect() if row.contaminated}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(verbatim_ids)
    )
    assert "Exchange" not in get_physical_plan(result)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, QUESTION),
        (3, QUESTION),
        (3, ANSWER),
        (3, ANSWER),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    benchmark = with_conflicting_columns(
        create_benchmark_df(spark, [(1, QUESTION), (2, ANSWER)])
    )
    clean_rows = (
        drop_contaminated(docs, benchmark, MatchConfig(block_chars=1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in clean_rows] == list(EDGE_CASE_TEXTS)
    assert_conflicting_columns_preserved(clean_rows)


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            create_docs_from_texts(spark, [QUESTION]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            create_docs_from_texts(spark, []),
            create_benchmark_df(spark, [(1, QUESTION)]),
        ).count()
        == 0
    )
