import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_on_ascii_whitespace,
    assert_conflicting_columns_preserved,
    create_docs_df,
    create_docs_from_texts,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tidebook.llm import queries
from tidebook.llm.de_bruijn import compact_paths, find_repeated_edges
from tidebook.llm.packed import BucketShuffler
from tidebook.llm.substrings import drop_repeated_passages


def reference_dedup(rows, window_words):
    """Deduplicate passages by brute force and return sorted (doc_id, retained words) pairs."""
    tokenized_docs = [
        (doc_id, split_on_ascii_whitespace(text)) for doc_id, text in rows
    ]
    first_seen = {}
    for doc_id, words in tokenized_docs:
        for start in range(len(words) - window_words + 1):
            window = tuple(words[start : start + window_words])
            first_seen[window] = min(
                first_seen.get(window, (doc_id, start)), (doc_id, start)
            )
    deduplicated_docs = []
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start in range(len(words) - window_words + 1):
            if first_seen[tuple(words[start : start + window_words])] < (doc_id, start):
                removed_positions.update(range(start, start + window_words))
        deduplicated_docs.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return sorted(deduplicated_docs)


def collect_retained_words(docs, **options):
    rows = drop_repeated_passages(docs, **options).collect()
    assert all(
        row.n_words - row.n_removed == len(split_on_ascii_whitespace(row.text))
        for row in rows
    )
    return sorted((row.doc_id, split_on_ascii_whitespace(row.text)) for row in rows)


def test_removes_repeated_passage_and_preserves_whitespace(spark):
    passage = generate_text(25, seed=1)
    docs = create_docs_df(
        spark,
        [
            (5, f" Intro:\n{passage}\n\nThe  end."),
            (2, passage),
            (8, generate_text(19, 1)),
        ],
    )
    rows = drop_repeated_passages(docs).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        passage,
        " Intro:\nThe  end.",
        generate_text(19, 1),
    ]
    assert [list(map(tuple, row.removed_spans)) for row in rows] == [[], [(1, 26)], []]


@pytest.mark.parametrize(
    "options",
    [
        {"window_words": 1},
        {"window_words": 7, "bucket_bytes": 500},
        {"window_words": 6, "tag_bits": 3},
        {"window_words": 5, "tag_bits": 0},
    ],
)
def test_matches_brute_force_on_branching_text_despite_hash_collisions(spark, options):
    rng = random.Random(3)
    rows = [
        (rng.randrange(-10, 30), " ".join(rng.choices("abc", k=rng.randrange(90))))
        for _ in range(40)
    ]
    rows += rows[:3]
    assert collect_retained_words(
        create_docs_df(spark, rows), **options
    ) == reference_dedup(rows, options["window_words"])


def test_query_matches_brute_force_and_shuffles_texts_once(spark, sample_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result_df = queries.repeated_passages(spark, sample_dir)
        digests = {row.doc_id: row.kept_sha256 for row in result_df.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert digests == {
        doc_id: hashlib.sha256(" ".join(words).encode()).hexdigest()
        for doc_id, words in reference_dedup(load_sample_texts(sample_dir).items(), 20)
    }
    assert get_physical_plan(result_df).count("FileScan") == 2


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(30_000, 1)),
        (21, generate_text(30_000, 1) + " more"),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    assert collect_retained_words(docs) == reference_dedup(rows, 20)
    assert_conflicting_columns_preserved(
        drop_repeated_passages(docs.limit(2)).collect()
    )


def test_null_doc_id_ranks_last(spark):
    docs = create_docs_df(
        spark, [(None, generate_text(20, 1) + " rest"), (10**15, generate_text(20, 1))]
    )
    texts = {row.doc_id: row.text for row in drop_repeated_passages(docs).collect()}
    assert texts == {None: "rest", 10**15: generate_text(20, 1)}


def test_handles_empty_input(spark):
    assert collect_retained_words(create_docs_from_texts(spark, [])) == []


def test_compact_paths_splits_when_source_changes(spark):
    edges = [(9, position, 1, 5) for position in (*range(60, 200), 201)] + [
        (9, 200, 2, 0)
    ]
    paths_df = compact_paths(
        spark.createDataFrame(edges, "rank long, position int, source long, shift int")
    )
    assert sorted(map(tuple, paths_df.collect())) == [
        (9, 1, 5, 60, 200),
        (9, 1, 5, 201, 202),
        (9, 2, 0, 200, 201),
    ]


def test_duplicates_avoid_source_skew_and_cycle_compacts_to_one_path(spark):
    rows = [
        *((rank, generate_text(6, 1)) for rank in range(60)),
        (60, "tick tock " * 500),
    ]
    texts_df = spark.createDataFrame(rows, "rank long, text string").repartition(6)
    paths = compact_paths(
        find_repeated_edges(texts_df, 5, bucket_bytes=1000, tag_bits=32)
    ).collect()
    assert sorted(path["rank"] for path in paths) == list(range(1, 61))
    assert max(Counter(path.source for path in paths).values()) <= 2


def test_multi_stage_shuffle_routes_records_to_correct_buckets(spark):
    dtype = np.dtype([("bucket", "<u4"), ("value", "<i8")])

    def map_batch(batch):
        values = batch["id"].to_numpy()
        yield np.array(list(zip(values % 20, values)), dtype)

    def reduce_bucket(records):
        return pa.table({"values": [sorted(records["value"].tolist())]})

    shuffler = BucketShuffler(dtype, n_buckets=20, fan_out=3)
    rows = shuffler.map_reduce(
        spark.range(400), map_batch, reduce_bucket, "values array<long>"
    ).collect()
    assert sorted(row["values"] for row in rows) == [
        list(range(k, 400, 20)) for k in range(20)
    ]
