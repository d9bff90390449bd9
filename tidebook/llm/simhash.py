"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, to_json

from tidebook.columns import column
from tidebook.errors import ConfigurationError
from tidebook.llm import documents
from tidebook.llm.components import NODE, ROOT, connected_components
from tidebook.llm.documents import DOC_ID, RANK, TEXT, VARIANT
from tidebook.llm.pivots import FINGERPRINT, find_spanning_edges
from tidebook.llm.salting import salt_column, min_aggregate, with_group_aggregates
from tidebook.llm.tasks import map_slices
from tidebook.session import materialize

COMPONENT = "component_id"

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. A null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ConfigurationError("a shingle needs at least one word")
    encoded = coalesce(text, lit("")).cast("binary")
    return map_slices(encoded, partial(_compute_fingerprints, shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked. Each connected component is
    identified by its smallest id, which is null only if no member has an id. Fingerprints are
    deduplicated before the search. See :mod:`tidebook.llm.documents` for edge cases.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        DOC_ID, FINGERPRINT, COMPONENT
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group: the one with the smallest id.

    Ties are broken deterministically by row content.
    """
    representatives = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .where(col(RANK) == col("first_rank"))
        .groupBy(ROOT, RANK)
        .agg(F.min(VARIANT).alias(VARIANT))
    )
    temp_col = documents.unique_column_name(docs, "keeper")
    tiebreaker = to_json(
        struct(*(column(name) for name in docs.columns if name != TEXT))
    )
    dedup_window = Window.partitionBy(documents.rank(), documents.variant()).orderBy(
        tiebreaker
    )
    numbered = documents.join_results(
        docs, representatives, temp_col, "inner"
    ).withColumn(temp_col, row_number().over(dedup_window))
    return numbered.where(column(temp_col) == 1).drop(temp_col)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's keys and fingerprint with its group's root, minimum id and minimum rank."""
    fingerprinted = materialize(
        docs.select(
            DOC_ID,
            documents.rank().alias(RANK),
            documents.variant().alias(VARIANT),
            simhash(col(TEXT), shingle_words).alias(FINGERPRINT),
        )
    )
    edges = find_spanning_edges(
        materialize(fingerprinted.select(FINGERPRINT).distinct()), max_distance
    )
    roots = connected_components(edges).withColumnRenamed(NODE, FINGERPRINT)

    # Salt identical fingerprints to avoid skew; one row per bucket represents them in the joins.
    salted = fingerprinted.withColumn("part", salt_column(fingerprinted, RANK))
    buckets = materialize(
        salted.groupBy(FINGERPRINT, "part")
        .agg(F.min(DOC_ID).alias("part_id"), F.min(RANK).alias("part_rank"))
        .join(roots, FINGERPRINT, "left")
        .withColumn(ROOT, coalesce(ROOT, FINGERPRINT))
    )
    aggregates = {
        COMPONENT: min_aggregate("part_id"),
        "first_rank": min_aggregate("part_rank"),
    }
    return salted.join(
        with_group_aggregates(buckets, [ROOT], "part_rank", aggregates),
        [FINGERPRINT, "part"],
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(packed, "<i8"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
