import random
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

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
from tidebook.llm.components import connected_components
from tidebook.llm.pivots import (
    generate_pivots,
    assign_candidate_cells,
    find_spanning_edges,
)
from tidebook.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hash_bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * bit_column.count("1") > len(hash_bits)]
        for bit_column in zip(*hash_bits)
    ]
    return int("".join(majority_bits) or "0", 2)


def reference_clusters(fingerprints, max_distance):
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    component_ids = {}
    for key in sorted(fingerprints):
        stack = [] if key in component_ids else [key]
        component_ids.setdefault(key, key)
        while stack:
            current_fp = fingerprints[stack.pop()]
            for other_key, other_fp in fingerprints.items():
                if (
                    other_key not in component_ids
                    and ((current_fp ^ other_fp) % 2**64).bit_count() <= max_distance
                ):
                    component_ids[other_key] = key
                    stack.append(other_key)
    return component_ids


def test_query_matches_brute_force(spark, sample_dir):
    expected = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    rows = queries.near_duplicates(spark, sample_dir).collect()
    assert {row.doc_id: row.fingerprint for row in rows} == {
        doc_id: f"{fp:016x}" for doc_id, fp in expected.items()
    }
    assert {row.doc_id: row.component_id for row in rows} == reference_clusters(
        expected, 3
    )


@pytest.mark.parametrize(
    ("max_distance", "part_rows"), [(3, 1024), (3, 7), (1, 1024), (5, 40)]
)
def test_components_match_brute_force_on_dense_clusters(spark, max_distance, part_rows):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    for _ in range(500):
        flip_positions = rng.sample(range(64), rng.randint(1, max_distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flip_positions)
        )
    signed_fingerprints = {fp - 2**63 for fp in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in signed_fingerprints], "fingerprint long"
    )
    roots = dict(
        connected_components(
            find_spanning_edges(fingerprints_df, max_distance, part_rows)
        ).collect()
    )
    expected = reference_clusters({fp: fp for fp in signed_fingerprints}, max_distance)
    assert roots == {fp: root for fp, root in expected.items() if fp != root}


def cells_by_fingerprint(spark, fingerprints, max_size):
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    ).coalesce(2)
    cells = defaultdict(dict)
    for row in (
        assign_candidate_cells(fingerprints_df, generate_pivots(3), max_size)
        .toArrow()
        .to_pylist()
    ):
        cells[row["fingerprint"]][row["cell"]] = row["size"]
    return cells


def test_splitting_oversized_cells_preserves_near_duplicate_pairs(spark):
    rng = random.Random(0)
    bit_samples = (rng.sample(range(64), rng.randint(1, 4)) for _ in range(2000))
    fingerprints = {
        sum(1 << bit for bit in positions) - 2**63 for positions in bit_samples
    }
    cells = cells_by_fingerprint(spark, fingerprints, max_size=150)
    assert (
        max(size for cell_sizes in cells.values() for size in cell_sizes.values())
        <= 150
    )
    near_duplicate_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    assert near_duplicate_pairs and all(
        cells[a].keys() & cells[b].keys() for a, b in near_duplicate_pairs
    )


def test_oversized_cell_with_few_varying_bits_is_not_split(spark):
    cells = cells_by_fingerprint(spark, range(8), max_size=2)
    assert all(max(cells[fp].values()) == 8 for fp in range(8))


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(100).selectExpr("id", "id + 1")
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 101), 0
    )


def test_edge_case_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "again " * 70_000]
    rows = (
        near_duplicate_groups(create_docs_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in rows] == list(
        map(reference_fingerprint, texts)
    )
    assert [row.component_id for row in rows] == [0, 0, 0, *range(3, len(texts))]


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(3000, 1)
    other_text = generate_text(50, 2)
    null_id_text = generate_text(50, 3)
    rows = [
        (4, text),
        (4, text),
        (4, other_text),
        (6, text.upper()),
        (9, text + " end"),
        (None, text),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, [*rows, (None, null_id_text), (None, null_id_text)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = deduplicated_df.collect()
    assert len(actual) == 3
    assert {row[:2] for row in actual} == {
        (4, text),
        (4, other_text),
        (None, null_id_text),
    }
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_docs_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_docs_df(spark, [])).collect() == []
