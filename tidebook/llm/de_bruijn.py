"""Find repeated paths in the De Bruijn graph of a corpus.

Each word k-gram is an edge from its (k - 1)-word prefix to its (k - 1)-word suffix, so a document
is a walk. An edge is *repeated* if it occurs earlier in the corpus, and its *source* is a nearby
earlier occurrence. Consecutive repeated edges are compacted into one path until the walk diverges
from its source. Occurrences are chained instead of all pointing to the first, which avoids hot keys
and reduces a cyclic walk to a single path.

Edges are matched on short hashes, so paths are candidates that must be verified against the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    inline,
    lead,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
)

from tidebook.llm.documents import RANK, TEXT
from tidebook.llm.packed import BucketShuffler
from tidebook.llm.tasks import iter_slices, split_words

SOURCE = "source"
SHIFT = "shift"

# ``bucket`` and ``tag`` together form the edge hash, so it widens as the bucket count grows.
# ``behind`` and ``shift`` are the rank and position offsets to the edge's source, once resolved.
_EDGE = np.dtype(
    [
        ("bucket", "<u4"),
        ("tag", "<u4"),
        (RANK, "<i8"),
        ("behind", "<i8"),
        ("position", "<i4"),
        (SHIFT, "<i4"),
    ]
)
_DIAGONAL = (RANK, SOURCE, SHIFT)
_EDGES_PER_CHUNK = 64
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_repeated_edges(
    texts: DataFrame, k: int, bucket_bytes: int, tag_bits: int
) -> DataFrame:
    """Return the ``rank``, ``position``, ``source`` and ``shift`` of each repeated edge.

    The earlier occurrence is at ``position + shift`` in document ``source``. Uses one edge bucket
    per ``bucket_bytes`` of text. Repeats within a batch of documents are resolved map-side, so even
    the most frequent edge is sent to its bucket only once per batch.
    """
    n_bytes = texts.agg(F.sum(octet_length(TEXT))).first()[0] or 0
    shuffler = BucketShuffler(_EDGE, n_bytes // bucket_bytes + 1)
    generate_edges = partial(_generate_edges, k, shuffler.n_buckets, tag_bits)
    schema = f"{RANK} long, position int, {SOURCE} long, {SHIFT} int"
    # An edge's destination depends on its batch, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions(RANK, TEXT)
    return shuffler.map_reduce(
        sorted_texts, generate_edges, _find_repeats_in_bucket, schema
    )


def compact_paths(edges: DataFrame) -> DataFrame:
    """Merge repeated edges into maximal nonbranching paths over positions ``[start, stop)``.

    Fragments are joined on the node where one ends and the next begins. Matched nodes have one
    incoming and one outgoing edge and are dropped; unmatched nodes are the path endpoints.
    """
    fragments = _build_path_fragments(edges)
    outgoing = fragments.select(
        *_DIAGONAL, col("start").alias("node"), lit(True).alias("out")
    )
    incoming = fragments.select(
        *_DIAGONAL, col("stop").alias("node"), lit(True).alias("in")
    )
    endpoints = outgoing.join(incoming, [*_DIAGONAL, "node"], "full").where(
        col("in").isNull() | col("out").isNull()
    )
    next_node = lead("node").over(Window.partitionBy(*_DIAGONAL).orderBy("node"))
    return (
        endpoints.withColumn("stop", next_node)
        .where("out")
        .select(*_DIAGONAL, col("node").alias("start"), "stop")
    )


def _build_path_fragments(edges: DataFrame) -> DataFrame:
    """Find runs of consecutive edges by aggregating each 64-position chunk into a bitmask."""
    bit_index = col("position") % _EDGES_PER_CHUNK
    bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
    chunks = edges.groupBy(
        *_DIAGONAL, (col("position") - bit_index).alias("stretch")
    ).agg(bit_or(bit).alias("mask"))

    def find_boundaries(neighbour_mask: Column, offset: int) -> Column:
        boundary_mask = col("mask").bitwiseAND(bitwise_not(neighbour_mask))
        bits = sequence(lit(0), lit(_EDGES_PER_CHUNK - 1))
        set_bits = F.filter(bits, lambda index: bit_get(boundary_mask, index) == 1)
        return transform(set_bits, lambda index: col("stretch") + index + offset)

    starts = find_boundaries(shiftleft("mask", 1), 0).alias("start")
    stops = find_boundaries(shiftrightunsigned("mask", 1), 1).alias("stop")
    return chunks.select(*_DIAGONAL, inline(arrays_zip(starts, stops)))


def _generate_edges(
    k: int, n_buckets: int, tag_bits: int, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield the edges for a batch of documents, resolving sources within the same slice."""
    for rows in iter_slices(batch[TEXT]):
        words, offsets = split_words(batch[TEXT][rows])
        doc_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        starts = np.flatnonzero(np.arange(len(words)) + k <= offsets[doc_indices + 1])
        if not len(starts):
            continue
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_ids = encoded.indices.to_numpy()
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        hashes = _window_hashes(word_hashes[word_ids], k)[starts]

        edges = np.zeros(len(starts), _EDGE)
        edges["bucket"] = (hashes >> 32) % n_buckets
        edges["tag"] = hashes & (2**tag_bits - 1)
        edges[RANK] = batch[RANK][rows].to_numpy()[doc_indices[starts]]
        edges["position"] = starts - offsets[doc_indices[starts]]

        repeats, sources = _find_previous_occurrences(hashes, edges)
        pos, source_pos = starts[repeats], starts[sources]
        is_match = np.all(
            [word_ids[pos + i] == word_ids[source_pos + i] for i in range(k)], axis=0
        )
        _link_to_sources(edges, repeats[is_match], sources[is_match])
        # Resolved edges need no further matching, so bucket them by document to balance the load.
        edges["bucket"][repeats[is_match]] = (
            _mix_hashes(edges[RANK][repeats[is_match]].view(np.uint64)) % n_buckets
        )
        yield edges


def _find_repeats_in_bucket(edges: np.ndarray) -> pa.Table:
    is_resolved = _has_source(edges)
    unresolved = edges[~is_resolved]
    _link_to_sources(
        unresolved, *_find_previous_occurrences(unresolved["tag"].copy(), unresolved)
    )
    repeats = np.concatenate((edges[is_resolved], unresolved[_has_source(unresolved)]))
    columns = {name: repeats[name] for name in (RANK, "position")}
    return pa.table(
        {**columns, SOURCE: repeats[RANK] - repeats["behind"], SHIFT: repeats[SHIFT]}
    )


def _find_previous_occurrences(
    keys: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of repeated keys and of their previous occurrences in corpus order."""
    order = np.argsort(keys)
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    dup_idx = np.flatnonzero(is_duplicate)
    dup_idx = dup_idx[
        np.lexsort((edges["position"][dup_idx], edges[RANK][dup_idx], keys[dup_idx]))
    ]
    is_repeat = np.diff(keys[dup_idx]) == 0
    return dup_idx[1:][is_repeat], dup_idx[:-1][is_repeat]


def _link_to_sources(
    edges: np.ndarray, repeat_idx: np.ndarray, source_idx: np.ndarray
) -> None:
    edges["behind"][repeat_idx] = edges[RANK][repeat_idx] - edges[RANK][source_idx]
    edges[SHIFT][repeat_idx] = (
        edges["position"][source_idx] - edges["position"][repeat_idx]
    )


def _has_source(edges: np.ndarray) -> np.ndarray:
    return (edges["behind"] != 0) | (edges[SHIFT] != 0)


def _window_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash each sliding window of k values by combining windows of doubling length."""
    window_size = 1
    while window_size < k:
        step = min(window_size, k - window_size)
        hashes = _mix_hashes(_mix_hashes(hashes[:-step]) + hashes[step:])
        window_size += step
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    product = values * _ODD_MULTIPLIER
    return product ^ (product >> 29)
