import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, struct

from tests.builders import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    create_docs_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tidebook.llm import queries
from tidebook.llm.quality import (
    drop_poor_documents,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from tidebook.llm.rule_ensemble import SplitCondition, RuleEnsemble

UPPERCASE_PENALTY_MODEL = RuleEnsemble(
    3.0, {(SplitCondition("capital_share", True, 0.5),): -6.0}
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_query_meets_held_out_accuracy_without_python_udf_or_shuffle(spark, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    result_df = queries.quality_scores(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    held_out_labels = [
        label for label in labels if rows_by_id[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        predictions = [
            rows_by_id[label["doc_id"]].predicted
            for label in held_out_labels
            if label["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)


def test_text_statistics_match_expected_values(spark):
    stats_col = text_statistics(lit("Éa b b.\n\nNO 42 $$, longer"))
    assert spark.range(1).select(stats_col).first()[0].asDict() == pytest.approx(
        {
            "n_words": 7,
            "chars_per_word": 25 / 7,
            "words_per_line": 3.5,
            "short_word_share": 6 / 7,
            "vocabulary_growth": 1,
            "distinct_line_share": 1,
            "finished_line_share": 0.5,
            "capital_share": 3 / 25,
            "digit_share": 2 / 25,
            "stop_and_comma_share": 2 / 25,
            "symbol_share": 2 / 25,
        }
    )


def test_lasso_selects_sparse_rules_and_recovers_conjunction(spark):
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.6) & (features[:, 2] <= 0.4)).astype(float)
    model = RuleEnsemble.fit("abcd", features[:2500], labels[:2500])
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {condition.statistic for condition in top_rule} == {"a", "c"}
    assert len(model.weights) <= 10
    held_out_df = spark.createDataFrame(features[2500:].tolist(), list("abcd"))
    scores = np.array(held_out_df.select(model.probability(struct("*"))).collect())[
        :, 0
    ]
    assert np.mean((scores > 0.5) == labels[2500:]) > 0.99


def test_fit_handles_edge_case_labels_and_respects_max_training_rows(spark):
    docs = create_docs_from_texts(
        spark,
        [
            generate_text(30, n).upper() if n % 2 else generate_text(30, n)
            for n in range(60)
        ],
    )
    edge_case_labels = [(None, 1), (0, None), (0, 1), (1, 1), (2, 7), (999, 0)]
    labels_df = create_labels_df(
        spark, [*((n, 1 - n % 2) for n in range(60)), *edge_case_labels]
    )
    filtered_df = drop_poor_documents(docs, fit_quality_model(docs, labels_df))
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(0, 60, 2))
    assert not fit_quality_model(docs, labels_df, max_training_rows=1).weights


def test_scores_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "LOUD"), (3, "one")]
    docs = with_conflicting_columns(create_docs_df(spark, rows)).withColumn(
        "score", lit("mine")
    )
    scores = [
        row.score for row in score_quality(docs, UPPERCASE_PENALTY_MODEL).collect()
    ]
    assert len(scores) == len(rows) and all(0 < score < 1 for score in scores)
    retained_rows = drop_poor_documents(docs, UPPERCASE_PENALTY_MODEL).collect()
    assert [row.score for row in retained_rows] == ["mine"] * (len(rows) - 1)
    assert_conflicting_columns_preserved(retained_rows)


def test_model_fit_without_labels_accepts_all_documents(spark):
    model = fit_quality_model(create_docs_df(spark, []), create_labels_df(spark, []))
    assert score_quality(
        create_docs_from_texts(spark, ["ANY"]), model
    ).first().score == pytest.approx(0.9)
    assert score_quality(create_docs_df(spark, []), model).collect() == []
