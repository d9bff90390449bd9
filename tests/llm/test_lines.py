from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    create_docs_from_texts,
    with_conflicting_columns,
)
from tidebook.llm.lines import drop_shared_lines

FOOTER = "All rights reserved"


def collect_dedup_results(docs, **options):
    rows = drop_shared_lines(docs, **options).orderBy("doc_id", "text").collect()
    return [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows]


def test_keeps_duplicate_lines_only_in_first_document(spark):
    docs = create_docs_df(
        spark,
        [
            (7, f"own\n\t{FOOTER.upper()} \r\nmiddle\n{FOOTER}\n"),
            (3, f"{FOOTER}\n{FOOTER}"),
            (9, FOOTER),
        ],
    )
    assert collect_dedup_results(docs) == [
        (3, f"{FOOTER}\n{FOOTER}", 2, 0),
        (7, "own\nmiddle\n", 5, 2),
        (9, "", 1, 1),
    ]


def test_length_counts_code_points_and_normalization_is_ascii_only(spark):
    first = "\n".join(["😀" * 9, "😀" * 10, "Élan vital x", " padded line"])
    second = "\n".join(["😀" * 9, "😀" * 10, "élan vital x", "padded line"])
    assert collect_dedup_results(create_docs_from_texts(spark, [first, second]))[1] == (
        1,
        "😀" * 9 + "\nélan vital x\npadded line",
        4,
        1,
    )


def test_min_documents_counts_distinct_documents(spark):
    docs = create_docs_df(
        spark, [(1, FOOTER), (2, f"{FOOTER}\n{FOOTER}"), (2, f"{FOOTER}\n{FOOTER}")]
    )
    assert [row[3] for row in collect_dedup_results(docs, min_documents=3)] == [0, 0, 0]
    assert [row[3] for row in collect_dedup_results(docs, min_documents=2)] == [0, 2, 2]


def test_null_ids_rank_last_and_duplicate_ids_keep_separate_texts(spark):
    docs = create_docs_df(
        spark, [(None, FOOTER), (1, FOOTER), (2, f"{FOOTER}\na"), (2, f"b\n{FOOTER}")]
    )
    assert collect_dedup_results(docs) == [
        (None, "", 1, 1),
        (1, FOOTER, 1, 0),
        (2, "a", 2, 1),
        (2, "b", 2, 1),
    ]


def test_preserves_edge_case_texts_and_extra_columns(spark):
    docs = with_conflicting_columns(create_docs_from_texts(spark, EDGE_CASE_TEXTS))
    rows = drop_shared_lines(docs).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]
    assert (rows[0].n_lines, rows[0].n_dropped) == (1, 0)
    assert_conflicting_columns_preserved(rows)


def test_deduplicates_documents_with_many_lines(spark):
    long_text = "\n".join(f"line number {index}" for index in range(60_000))
    assert collect_dedup_results(
        create_docs_from_texts(spark, [long_text, f"{long_text}\nend"])
    )[1] == (1, "end", 60_001, 60_000)


def test_handles_empty_input(spark):
    assert collect_dedup_results(create_docs_df(spark, [])) == []
