"""Document quality scoring with interpretable rules over text statistics."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    inline,
    length,
    lit,
    log1p,
    regexp_replace,
    right,
    rtrim,
    size,
    split,
    struct,
    try_divide,
    xxhash64,
)

from tidebook.columns import column
from tidebook.llm import documents
from tidebook.llm.documents import DOC_ID, TEXT, let
from tidebook.llm.rule_ensemble import RuleEnsemble
from tidebook.llm.sampling import sample_by_hash
from tidebook.session import materialize

LABEL = "label"
SCORE = "score"
MIN_SCORE = 0.7

# Without labelled training data, every document is assumed to be of good quality.
_DEFAULT_SCORE = 0.9


def text_statistics(text: Column) -> Column:
    """Return language-agnostic text statistics as a struct of doubles. Undefined ratios are 0."""
    non_null_text = coalesce(text, lit(""))
    parts = struct(
        length(non_null_text).alias("n_chars"),
        documents.words(non_null_text).alias("words"),
        array_remove(split(non_null_text, "\n"), "").alias("lines"),
        # This strips most of ordinary prose, which makes the later character counts cheap.
        regexp_replace(non_null_text, r"[\p{Ll}\p{Lo}\p{M}\s]+", "").alias("rest"),
    )
    return let(parts, _build_statistics_struct)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> RuleEnsemble:
    """Fit a model on documents whose ``doc_id`` has a ``label`` of 1 (good) or 0 in ``labels``.

    At most ``max_training_rows`` are sampled by id hash, which also bounds the data broadcast and
    collected. Text statistics are the only features. Null ids and other label values are ignored,
    duplicate labels count once, and conflicting labels both count. Without any valid label, every
    text scores 0.9.
    """
    valid_labels = materialize(
        labels.select(DOC_ID, F.col(LABEL).cast("double"))
        .where(F.col(LABEL).isin(0, 1))
        .distinct()
        .join(docs.select(DOC_ID), DOC_ID, "left_semi")
    )
    sampled_labels = sample_by_hash(valid_labels, DOC_ID, max_training_rows)
    labelled_docs = docs.select(DOC_ID, TEXT).join(broadcast(sampled_labels), DOC_ID)
    examples = labelled_docs.select(LABEL, inline(array(text_statistics(F.col(TEXT)))))
    sample = (
        examples.orderBy(xxhash64(*examples.columns)).limit(max_training_rows).toArrow()
    )
    values = np.column_stack([col.to_numpy() for col in sample.columns])
    feature_names = examples.columns[1:]
    return RuleEnsemble.fit(feature_names, values[:, 1:], values[:, 0], _DEFAULT_SCORE)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, output_col: str = SCORE
) -> DataFrame:
    """Add the probability that each text is of good quality. Runs in the JVM, without a shuffle.

    A null text is scored as an empty string, whose statistics are all 0. Rows are scored
    independently. See :mod:`tidebook.llm.documents` for how additional columns are handled.
    """
    statistics = text_statistics(documents.text())
    return documents.with_derived_columns(
        docs, statistics, lambda stats: {output_col: model.probability(stats)}
    )


def drop_poor_documents(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`score_quality` score is at least ``min_score``."""
    score_col = documents.unique_column_name(docs, SCORE)
    return (
        score_quality(docs, model, score_col)
        .where(column(score_col) >= min_score)
        .drop(score_col)
    )


def _build_statistics_struct(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    n_chars = parts["n_chars"]
    n_words, n_lines = size(words), size(lines)

    def ratio(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    def char_ratio(char_class: str) -> Column:
        return ratio(
            length(regexp_replace(parts["rest"], f"[^{char_class}]+", "")), n_chars
        )

    punctuated_lines = F.filter(
        lines, lambda line: right(rtrim(line), lit(1)).isin(*'.!?"。')
    )
    statistics = {
        "n_words": n_words.cast("double"),
        "chars_per_word": ratio(n_chars, n_words),
        "words_per_line": ratio(n_words, n_lines),
        "short_word_share": ratio(
            size(F.filter(words, lambda w: length(w) <= 3)), n_words
        ),
        # Unlike the plain type-token ratio, this barely decreases with text length.
        "vocabulary_growth": ratio(log1p(size(array_distinct(words))), log1p(n_words)),
        "distinct_line_share": ratio(size(array_distinct(lines)), n_lines),
        "finished_line_share": ratio(size(punctuated_lines), n_lines),
        "capital_share": char_ratio(r"\p{Lu}"),
        "digit_share": char_ratio(r"\p{N}"),
        "stop_and_comma_share": char_ratio(".,"),
        "symbol_share": char_ratio(r"\p{S}!#%&*?@\\_{}"),
    }
    return struct(*(value.alias(name) for name, value in statistics.items()))
