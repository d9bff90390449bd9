"""Find documents that contain benchmark items, to keep test data out of the training corpus."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    size,
    sort_array,
    transform,
)

from tidebook.columns import column
from tidebook.errors import ConfigurationError
from tidebook.llm import documents
from tidebook.llm.documents import RANK, TEXT, VARIANT
from tidebook.llm.edit_matching import ItemMatcher, WordMatcher, normalise
from tidebook.llm.tasks import map_slices, cache_per_worker
from tidebook.session import materialize

ITEM_ID = "item_id"
MATCHES = "matches"
SHORT_MATCHES = "short_matches"

_Block = list[tuple[int | None, str]]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Matching ignores case, collapses whitespace and allows ``error_rate`` edits per item character.
    Items shorter than ``min_item_chars`` occur by chance and do not indicate contamination, so they
    must match exactly on word boundaries and are reported separately. ``block_chars`` limits how
    much of the benchmark is broadcast at a time and does not affect the result.
    """

    error_rate: float = 0.1
    min_item_chars: int = 20
    block_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_item_chars < 1:
            raise ConfigurationError(
                "the error rate must be below 1, and items must not be empty"
            )


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    output_col: str = MATCHES,
    short_col: str = SHORT_MATCHES,
) -> DataFrame:
    """Add a sorted array of the ``item_id`` and edit ``distance`` of each item found in the text.

    Ids of short items (see :class:`MatchConfig`) go in a separate sorted array, ``short_col``.

    A benchmark that fits in one block needs one pass and no shuffle; each extra block adds a pass.
    Items with null or blank text never match, duplicate items count once, and null item ids are
    reported as null. A null document text or an empty benchmark produces no matches. See
    :mod:`tidebook.llm.documents` for other edge cases.
    """
    search = partial(_build_match_column, docs.sparkSession, matching)
    blocks = _iter_benchmark_blocks(benchmark, matching)
    matched = documents.with_derived_columns(
        docs, search(next(blocks)), lambda x: {output_col: x}
    )
    if block_hits := [_materialize_matches(docs, search(block)) for block in blocks]:
        hits = reduce(DataFrame.union, block_hits).groupBy(RANK, VARIANT)
        temp_col = documents.unique_column_name(matched, "further")
        matched = documents.join_results(
            matched, hits.agg(collect_set("hit").alias("hits")), temp_col
        )
        all_hits = coalesce(
            concat(column(output_col), column(temp_col)["hits"]), column(output_col)
        )
        matched = matched.withColumn(output_col, all_hits).drop(temp_col)
    short_ids = array_distinct(
        F.filter(column(output_col), lambda hit: hit["is_short"])[ITEM_ID]
    )
    long_hits = F.filter(column(output_col), lambda hit: ~hit["is_short"])
    matches = transform(long_hits, lambda hit: hit.dropFields("is_short"))
    return matched.withColumns(
        {output_col: sort_array(matches), short_col: sort_array(short_ids)}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the original rows with no :func:`match_benchmark` matches, ignoring short items."""
    match_col, short_col = (
        documents.unique_column_name(docs, c) for c in (MATCHES, SHORT_MATCHES)
    )
    matched = match_benchmark(docs, benchmark, matching, match_col, short_col)
    return matched.where(size(column(match_col)) == 0).drop(match_col, short_col)


def with_item_fragments(
    benchmark: DataFrame,
    min_chars: int = MatchConfig.min_item_chars,
    min_shared_chars: int = 10,
) -> DataFrame:
    """Add the fragments of each item that can survive line deduplication, under the same id.

    Deduplication may remove any line of at least ``min_shared_chars`` characters. Whichever lines
    are removed, a remainder of at least ``min_chars`` characters contains one of these fragments.
    The returned text is normalised.
    """

    def expand(items: pa.Array) -> pa.Array:
        per_item = (
            _get_item_fragments(item, min_chars, min_shared_chars)
            for item in items.to_pylist()
        )
        return pa.array(
            [sorted(fragment_set) for fragment_set in per_item], pa.list_(pa.string())
        )

    fragments = map_slices(documents.text(), expand, "array<string>")
    return benchmark.select(ITEM_ID, explode(fragments).alias(TEXT))


def _get_item_fragments(item: str, min_chars: int, min_shared_chars: int) -> set[str]:
    """Return the normalised item and its fragments of at least ``min_chars`` characters.

    Fragments are long lines, the first and last lines joined with any non-removable lines between
    them, and runs of short lines that can become adjacent after deduplication.
    """
    lines = [
        (text, len(line.strip(string.whitespace)) < min_shared_chars)
        for line in item.split("\n")
        if (text := normalise(line))
    ]
    anchors = (
        line
        for i, (line, exempt) in enumerate(lines)
        if exempt or i in (0, len(lines) - 1)
    )
    fragments = {" ".join(anchors)}
    short_runs: set[str] = set()
    for line, exempt in lines:
        runs = (
            {line}
            if len(line) >= min_chars
            else {line, *(f"{run} {line}" for run in short_runs)}
        )
        fragments |= runs
        if exempt:
            short_runs.clear()
        short_runs |= {run for run in runs if len(run) < min_chars}
    return {
        normalise(item),
        *(fragment for fragment in fragments if len(fragment) >= min_chars),
    }


def _iter_benchmark_blocks(
    benchmark: DataFrame, matching: MatchConfig
) -> Iterator[_Block]:
    """Yield at least one block of normalised items.

    A block exceeds ``block_chars`` only if it consists of a single oversized item.
    """
    items = benchmark.select(col(ITEM_ID).cast("long"), documents.text()).distinct()
    block, n_chars = [], 0
    for item_id, text in items.toLocalIterator():
        if not (item := normalise(text)):
            continue
        if block and n_chars + len(item) > matching.block_chars:
            yield block
            block, n_chars = [], 0
        block.append((item_id, item))
        n_chars += len(item)
    yield block


def _build_match_column(
    spark: SparkSession, matching: MatchConfig, block: _Block
) -> Column:
    long_ids = []
    long_items = []
    short_ids = []
    short_items = []
    for item_id, item in block:
        is_short = len(item) < matching.min_item_chars
        ids, items = (short_ids, short_items) if is_short else (long_ids, long_items)
        ids.append(item_id)
        items.append(item)
    fuzzy_matcher = cache_per_worker(
        spark, partial(ItemMatcher, long_items, matching.error_rate)
    )
    exact_matcher = cache_per_worker(spark, partial(WordMatcher, short_items))

    def find_hits(text: str) -> list[tuple[int | None, int, bool]]:
        fuzzy_hits = [
            (long_ids[i], distance, False) for i, distance in fuzzy_matcher().find(text)
        ]
        return fuzzy_hits + [
            (short_ids[i], 0, True) for i in exact_matcher().find(text)
        ]

    def search(texts: pa.Array) -> pa.Array:
        hit_type = pa.struct(
            {ITEM_ID: pa.int64(), "distance": pa.int32(), "is_short": pa.bool_()}
        )
        return pa.array(
            [find_hits(text) for text in texts.to_pylist()], pa.list_(hit_type)
        )

    return_type = f"array<struct<{ITEM_ID}:long,distance:int,is_short:boolean>>"
    return map_slices(documents.text(), search, return_type)


def _materialize_matches(docs: DataFrame, matches: Column) -> DataFrame:
    """Eagerly compute one block's matches so that workers hold only one block at a time."""
    keys = (documents.rank().alias(RANK), documents.variant().alias(VARIANT))
    return materialize(docs.select(*keys, explode(matches).alias("hit")))
