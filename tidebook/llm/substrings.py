"""Exact substring deduplication of passages that occur earlier in the corpus."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    flatten,
    inline,
    lit,
    map_from_entries,
    rank,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tidebook.columns import column
from tidebook.errors import ConfigurationError
from tidebook.llm import documents
from tidebook.llm.de_bruijn import SHIFT, SOURCE, compact_paths, find_repeated_edges
from tidebook.llm.documents import RANK, TEXT, VARIANT, let, words
from tidebook.session import get_shuffle_partitions

_SPANS_TYPE = "array<struct<start:int,stop:int>>"


def drop_repeated_passages(
    docs: DataFrame,
    window_words: int = 20,
    bucket_bytes: int = 6 * 2**20,
    tag_bits: int = 32,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower position under the same id. Words
    are split on ASCII whitespace and compared verbatim. Windows are matched on the original input.

    Returns every row with its deduplicated ``text``, preserving the whitespace after each remaining
    word. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the word ranges
    ``[start, stop)``. A null text has no words. See :mod:`tidebook.llm.documents` for other edge
    cases.

    The result is exact, since each candidate match is verified against its source text.
    ``bucket_bytes`` bounds the memory per task, and ``tag_bits`` (at most 32) controls how often a
    hash collision makes that verification fail.
    """
    if window_words < 1 or bucket_bytes < 1 or not 0 <= tag_bits <= 32:
        raise ConfigurationError(
            "windows and buckets must not be empty, and a tag has up to 32 bits"
        )
    edges = find_repeated_edges(_rank_texts(docs), window_words, bucket_bytes, tag_bits)

    # Source extraction, verification and span removal all reuse this one shuffle of the texts.
    partitioned = docs.repartition(
        get_shuffle_partitions(docs.sparkSession), documents.rank()
    )
    texts = _rank_texts(partitioned)
    source_passages = _extract_source_passages(
        compact_paths(edges), texts, window_words
    )
    spans = _merge_spans(
        _resolve_hash_collisions(_verify_matches(source_passages, texts, window_words))
    )

    temp_col = documents.unique_column_name(docs, "found")
    matches = column(temp_col)
    joined = partitioned.join(
        spans.select(struct(RANK, "spans").alias(temp_col)),
        documents.rank() == matches[RANK],
        "left",
    )
    doc_spans = coalesce(
        matches["spans"][documents.variant()], array().cast(_SPANS_TYPE)
    )
    return documents.with_derived_columns(joined, doc_spans, _remove_spans).drop(
        temp_col
    )


def _rank_texts(docs: DataFrame) -> DataFrame:
    return docs.select(documents.rank().alias(RANK), documents.text().alias(TEXT))


def _extract_source_passages(paths: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Collect source passages per document, splitting a text once per (document, source) pair."""
    n_words = (col("stop") - col("start") + k - 1).alias("n_words")
    pairs = paths.groupBy(RANK, SOURCE).agg(
        collect_list(struct("start", n_words, SOURCE, SHIFT)).alias("paths")
    )

    def attach_passage(source_words: Column, path: Column) -> Column:
        passage = _extract_passage(
            source_words, path["start"] + path[SHIFT], path["n_words"]
        )
        return path.withField("quote", passage)

    passages = let(
        words(col(TEXT)),
        lambda doc_words: transform("paths", lambda p: attach_passage(doc_words, p)),
    )
    return (
        pairs.join(texts.withColumnRenamed(RANK, SOURCE), SOURCE)
        .select(RANK, passages.alias("quotes"))
        .groupBy(RANK)
        .agg(flatten(collect_set("quotes")).alias("quotes"))
    )


def _verify_matches(source_passages: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Return spans that match their source, and mismatched windows with their ``disputed`` text."""

    def verify_path(doc_words: Column, path: Column) -> Column:
        # A path may come from a longer text with the same id.
        n_remaining = size(doc_words) - path["start"]
        offsets = F.filter(
            sequence(lit(0), path["n_words"] - k),
            lambda offset: offset + k <= n_remaining,
        )
        window_spans = let(
            words(path["quote"]),
            lambda source_words: transform(
                offsets,
                lambda offset: _window(doc_words, source_words, path, offset, k),
            ),
        )
        is_equal = (
            _extract_passage(doc_words, path["start"], path["n_words"]) == path["quote"]
        )
        full_span = array(_span_struct(path["start"], path["n_words"]))
        return when((path["n_words"] <= n_remaining) & is_equal, full_span).otherwise(
            flatten(window_spans)
        )

    spans = let(
        words(col(TEXT)),
        lambda doc_words: transform("quotes", lambda p: verify_path(doc_words, p)),
    )
    joined = source_passages.join(texts, RANK).withColumn(VARIANT, documents.variant())
    return joined.select(inline(flatten(spans)))


def _window(
    doc_words: Column, source_words: Column, path: Column, offset: Column, k: int
) -> Column:
    """Return a window's span if it matches its source, otherwise ``disputed`` spans for both."""
    start = path["start"] + offset
    doc_text = _extract_passage(doc_words, start, k)
    source_text = _extract_passage(source_words, offset, k)
    source_span = _span_struct(start + path[SHIFT], k, source_text).withField(
        RANK, path[SOURCE]
    )
    mismatch = array(
        _span_struct(start, k, doc_text),
        source_span.withField(VARIANT, lit(None).cast("long")),
    )
    return when(doc_text == source_text, array(_span_struct(start, k))).otherwise(
        mismatch
    )


def _span_struct(
    start: Column, n_words: Column | int, mismatched_text: Column | None = None
) -> Column:
    bounds = (start.alias("start"), (start + n_words).alias("stop"))
    return struct(
        RANK, VARIANT, *bounds, lit(mismatched_text).cast("string").alias("disputed")
    )


def _resolve_hash_collisions(spans: DataFrame) -> DataFrame:
    """Keep the verified spans, plus the ``disputed`` spans whose exact text occurs earlier.

    A hash collision breaks a chain of equal windows, but both sides of the break then appear among
    the mismatched windows and their sources. Source spans have a null variant and are only used
    for comparison.
    """
    is_verified = col("disputed").isNull()
    text_window = Window.partitionBy("disputed", when(is_verified, col(RANK))).orderBy(
        RANK, "start"
    )
    ranked = spans.withColumn("place", rank().over(text_window)).where(
        col(VARIANT).isNotNull()
    )
    return ranked.where(is_verified | (col("place") > 1)).drop("disputed", "place")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans; return a map of variant to sorted spans per rank."""
    span_window = Window.partitionBy(RANK, VARIANT).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.repartition(get_shuffle_partitions(spans.sparkSession), RANK)
        .withColumn("is_apart", col("start") > prev_max_stop)
        .withColumn("island", count_if("is_apart").over(span_window))
        .groupBy(RANK, VARIANT, "island")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(RANK, VARIANT)
        .agg(sort_array(collect_list("span")).alias("spans"))
        .groupBy(RANK)
        .agg(map_from_entries(collect_list(struct(VARIANT, "spans"))).alias("spans"))
    )


def _remove_spans(spans: Column) -> dict[str, Column]:
    def join_remaining_words(words_with_whitespace: Column) -> Column:
        starts = concat(array(lit(0)), spans["stop"])
        stops = concat(spans["start"], array(size(words_with_whitespace)))
        segments = zip_with(
            starts, stops, lambda a, b: F.slice(words_with_whitespace, a + 1, b - a)
        )
        return array_join(flatten(segments), "")

    text = documents.text()
    remaining_text = let(
        regexp_extract_all(text, lit(r"\s*+\S+\s*"), 0), join_remaining_words
    )
    zero = lit(0).cast("long")
    return {
        TEXT: when(size(spans) == 0, text).otherwise(remaining_text),
        "n_words": size(words(text)).cast("long"),
        "n_removed": aggregate(
            spans, zero, lambda acc, span: acc + span["stop"] - span["start"]
        ),
        "removed_spans": spans,
    }


def _extract_passage(
    word_array: Column, start: Column, n_words: Column | int
) -> Column:
    return array_join(F.slice(word_array, start + 1, n_words), " ")
