import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    create_docs_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tidebook.errors import ConfigurationError
from tidebook.llm.minhash import MinHash, with_fingerprint


def jaccard(*texts):
    shingles_a, shingles_b = (
        set(zip(*(text.split()[k:] for k in range(5)))) for text in texts
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def estimate_similarities(spark, pairs, scheme=MinHash()):
    df = spark.createDataFrame(pairs, "one string, other string")
    for name in df.columns:
        df = with_fingerprint(df, scheme, name, name)
    return np.array(df.select(scheme.similarity(col("one"), col("other"))).collect())[
        :, 0
    ]


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(bits=1), MinHash(n_bins=128, bits=32)]
)
@pytest.mark.parametrize("n_words", [9, 1500])
def test_jaccard_estimates_are_accurate_and_unbiased_for_sparse_and_full_bins(
    spark, scheme, n_words
):
    pairs = []
    for seed in range(100):
        words = generate_text(n_words, seed).split()
        n_changed = 1 + seed * n_words // 400
        edited_words = [*words[:-n_changed], generate_text(n_changed, 500 + seed)]
        pairs.append((" ".join(words), " ".join(edited_words)))
    errors = estimate_similarities(spark, pairs, scheme) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.07


def test_similarity_is_one_for_duplicates_and_near_zero_for_unrelated_texts(spark):
    duplicate_pairs = [
        ("A  b\nC", "a b c"),
        (None, " "),
        (generate_text(40_000, 1), generate_text(40_000, 1)),
    ]
    unrelated_pairs = [("", "word"), ("a b", "b a")]
    unrelated_pairs += [
        (generate_text(n, n), generate_text(n, n + 99)) for n in range(2, 99)
    ]
    similarities = estimate_similarities(spark, duplicate_pairs + unrelated_pairs)
    assert similarities[:3].tolist() == [1, 1, 1]
    assert 0 <= similarities[3:].min() and similarities[3:].max() < 0.08


def test_edge_case_rows_get_complete_fingerprints_without_python_udf_or_shuffle(spark):
    docs = with_conflicting_columns(
        create_docs_df(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")])
    )
    result = with_fingerprint(docs)
    rows = result.collect()
    assert all(
        len(row.fingerprint) == 16 and None not in row.fingerprint for row in rows
    )
    assert rows[3].fingerprint == rows[-1].fingerprint == rows[-2].fingerprint
    assert_conflicting_columns_preserved(rows)
    assert "Python" not in get_physical_plan(
        result
    ) and "Exchange" not in get_physical_plan(result)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert with_fingerprint(create_docs_from_texts(spark, [])).collect() == []
    with pytest.raises(ConfigurationError):
        MinHash(n_bins=100)
