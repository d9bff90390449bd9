"""Link near-duplicate 64-bit fingerprints using a pivot distance table.

Each fingerprint is mapped to a vector of Hamming distances to fixed reference fingerprints, the
pivots. By the triangle inequality, the difference between two vectors in any coordinate is a lower
bound on the distance between their fingerprints. Pairs are pruned with this bound before their
exact Hamming distance is computed.

To avoid an all-pairs comparison, pivots are grouped into families. A family differs from the base
pivot only within its own block of bits, so its distances minus the base distance depend only on
that block. With ``max_distance + 3`` families, near-duplicates agree on at least three. Each
combination of three families therefore forms a shuffle key, called a *cell*, with no missed pairs.

Large numbers of variants of one text skew the data into a few cells. Oversized cells are split by
applying the same pigeonhole argument to the bits that vary within the cell, which avoids comparing
all of their members.
"""

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    explode,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tidebook.errors import ConfigurationError
from tidebook.llm.salting import TwoPhaseAggregate, with_group_aggregates
from tidebook.llm.tasks import iter_slices
from tidebook.session import materialize, repartition_for_fanout

FINGERPRINT = "fingerprint"

_BITS = 64
_FAMILIES_PER_CELL = 3
_PIVOTS_PER_FAMILY = 8
_PARTS_PER_CELL = 8
_MAX_BATCH_ROWS = 50_000


@dataclass(frozen=True)
class Pivots:
    """The reference fingerprints for one search radius, as signed 64-bit integers."""

    max_distance: int
    base: int
    families: tuple[tuple[int, ...], ...]

    def table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's Hamming distances to the pivots, with the base pivot first."""
        pivots = np.array(
            [self.base, *(pivot for family in self.families for pivot in family)]
        )
        return _hamming_distance(fingerprints[:, None], pivots).astype(np.int8)


def generate_pivots(max_distance: int) -> Pivots:
    """Generate pivots from a fixed seed. The seed does not affect which pairs match."""
    n_families = max_distance + _FAMILIES_PER_CELL
    if not _FAMILIES_PER_CELL <= n_families <= _BITS:
        raise ConfigurationError(
            f"fingerprints cannot be linked at {max_distance} bits"
        )
    randbits = random.Random(0).getrandbits
    base = randbits(_BITS)
    masks = [
        sum(1 << bit for bit in range(k, _BITS, n_families)) for k in range(n_families)
    ]
    families = tuple(
        tuple(
            _to_signed_int64(base ^ (randbits(_BITS) & mask))
            for _ in range(_PIVOTS_PER_FAMILY)
        )
        for mask in masks
    )
    return Pivots(max_distance, _to_signed_int64(base), families)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, rows_per_part: int = 1024
) -> DataFrame:
    """Return edges spanning the connected components formed by pairs within ``max_distance`` bits.

    ``fingerprints`` must be distinct and materialized. To bound the work per task, cells larger
    than ``rows_per_part`` are hash-partitioned into parts, and each pair of parts forms a tile.
    Tasks return a spanning forest of their matches, with fewer edges than input fingerprints.
    """
    pivots = generate_pivots(max_distance)
    cells = assign_candidate_cells(
        fingerprints, pivots, _PARTS_PER_CELL * rows_per_part
    )

    n_parts = ceil(col("size") / rows_per_part)
    part_id = pmod(xxhash64("cell", FINGERPRINT), n_parts)
    replicated = cells.withColumn("other", explode(sequence(lit(0), n_parts - 1)))
    tiled = replicated.where((col("other") != part_id) | (n_parts == 1)).withColumn(
        "tile", least(part_id, "other") * n_parts + greatest(part_id, "other")
    )
    tiles = (
        repartition_for_fanout(tiled, ["cell", "tile"])
        .groupBy("cell", "tile")
        .agg(collect_list(FINGERPRINT))
    )
    # Sort to keep task retries deterministic: the forest depends on which tiles share a batch.
    sorted_tiles = tiles.sortWithinPartitions("cell", "tile").drop("cell", "tile")
    return sorted_tiles.mapInArrow(partial(_find_tile_edges, pivots), "a long, b long")


def assign_candidate_cells(
    fingerprints: DataFrame, pivots: Pivots, max_size: int
) -> DataFrame:
    """Return a row per ``fingerprint`` and non-singleton ``cell``, with the cell's ``size``.

    Near-duplicate fingerprints share at least one cell. Cells larger than ``max_size`` are split
    until they fit, or have so few varying bits that splitting would produce more candidate pairs.
    The loop terminates because each split reduces the number of varying bits.
    """
    n_blocks = pivots.max_distance + 1
    size_agg = {"size": TwoPhaseAggregate(F.count("*"), F.sum)}
    bit_aggs = {
        "some": TwoPhaseAggregate(bit_or(FINGERPRINT), bit_or),
        "every": TwoPhaseAggregate(bit_and(FINGERPRINT), bit_and),
    }
    varying_bits = col("some").bitwiseXOR(col("every"))
    is_oversized = col("size") > max_size
    should_split = bit_count(varying_bits) > n_blocks * math.log2(n_blocks)

    cells = _assign_cells(fingerprints, pivots)
    final_cells = []
    while True:
        sized = with_group_aggregates(
            cells, ["cell"], FINGERPRINT, size_agg, col("size") > 1
        )
        candidates = materialize(sized)
        final_cells.append(candidates.where(~is_oversized))
        if not candidates.where(is_oversized).count():
            return reduce(DataFrame.union, final_cells)
        oversized = with_group_aggregates(
            candidates.where(is_oversized), ["cell"], FINGERPRINT, bit_aggs
        )
        final_cells.append(oversized.where(~should_split).select(candidates.columns))
        cells = materialize(
            _split_cells(oversized.where(should_split), varying_bits, n_blocks)
        )


def _split_cells(cells: DataFrame, varying_bits: Column, n_blocks: int) -> DataFrame:
    """Assign the varying bits to blocks round-robin and derive a subcell from each block's value.

    ``n_blocks`` must exceed the maximum distance so that near-duplicates share a subcell.
    """
    positions = F.filter(
        sequence(lit(0), lit(_BITS - 1)), lambda i: getbit(varying_bits, i) == 1
    )
    with_bits = cells.withColumn(
        "bits", transform(positions, lambda i: getbit(FINGERPRINT, i))
    )
    blocks = with_bits.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    block_bits = F.filter("bits", lambda _, index: index % n_blocks == col("block"))
    return blocks.select(
        FINGERPRINT, xxhash64("cell", "block", block_bits).alias("cell")
    )


def _assign_cells(fingerprints: DataFrame, pivots: Pivots) -> DataFrame:
    def distance(pivot: int) -> Column:
        return bit_count(col(FINGERPRINT).bitwiseXOR(lit(pivot).cast("long")))

    family_keys = {
        f"family_{index}": xxhash64(
            *(distance(p) - distance(pivots.base) for p in family)
        )
        for index, family in enumerate(pivots.families)
    }
    family_combinations = enumerate(combinations(family_keys, _FAMILIES_PER_CELL))
    cells = array(
        *(xxhash64(lit(index), *names) for index, names in family_combinations)
    )
    return fingerprints.withColumns(family_keys).select(
        FINGERPRINT, explode(cells).alias("cell")
    )


def _find_tile_edges(
    pivots: Pivots, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile_slice in iter_slices(batch[0], _MAX_BATCH_ROWS):
            tiles = batch[0][tile_slice]
            fingerprints = tiles.flatten().to_numpy()
            distinct, node_ids = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(distinct))
            for left, right in _find_close_pairs(
                pivots, fingerprints, pc.list_parent_indices(tiles).to_numpy()
            ):
                roots = _merge_components(roots, node_ids[left], node_ids[right])
            has_parent = roots != np.arange(len(roots))
            yield pa.record_batch(
                {"a": distinct[has_parent], "b": distinct[roots[has_parent]]}
            )


def _find_close_pairs(
    pivots: Pivots, fingerprints: np.ndarray, tile_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of matching pairs, sweeping all tiles at once by distance to the base pivot."""
    distances = pivots.table(fingerprints)
    order = np.lexsort((distances[:, 0], tile_ids))
    sort_keys = (tile_ids * 2 * _BITS + distances[:, 0])[order]
    window_ends = np.searchsorted(
        sort_keys, sort_keys + pivots.max_distance, side="right"
    )
    active = np.arange(len(order))
    for offset in count(1):
        active = active[active + offset < window_ends[active]]
        if not len(active):
            return
        left = order[active]
        right = order[active + offset]
        is_candidate = (
            np.abs(distances[left] - distances[right]).max(axis=1)
            <= pivots.max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            _hamming_distance(fingerprints[left], fingerprints[right])
            <= pivots.max_distance
        )
        yield left[is_match], right[is_match]


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given pairs using union-find and return each node's root."""
    while (roots[left] != roots[right]).any():
        left_root, right_root = roots[left], roots[right]
        np.minimum.at(
            roots, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(_BITS // 8), signed=True)
