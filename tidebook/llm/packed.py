"""Shuffle large numbers of small records as compressed blocks instead of individual rows.

One Spark row per word would be several times the size of the corpus. Packing records by destination
and compressing them by byte plane brings the shuffle size close to the data's entropy.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

_BLOCK_SCHEMA = "destination long, block binary"


@dataclass(frozen=True)
class BucketShuffler:
    """Groups NumPy records of ``dtype`` by their ``bucket`` field, in the range ``[0, n_buckets)``.

    Each task writes to at most ``fan_out`` destinations to keep blocks large. Higher bucket counts
    take multiple shuffle rounds, each of which narrows the range of buckets in a group.
    """

    dtype: np.dtype
    n_buckets: int
    fan_out: int = 4096

    def map_reduce(
        self,
        df: DataFrame,
        map_fn: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
        reduce_fn: Callable[[np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Map row batches to records, then reduce each bucket's records to rows of ``schema``."""
        stride = 1
        while stride * self.fan_out < self.n_buckets:
            stride *= self.fan_out
        blocks = df.mapInArrow(
            partial(self._make_blocks, map_fn, stride), _BLOCK_SCHEMA
        )
        while stride > 1:
            stride //= self.fan_out
            blocks = self._per_destination(
                blocks, partial(_partition_into_blocks, stride), _BLOCK_SCHEMA
            )
        return self._per_destination(blocks, reduce_fn, schema)

    def _make_blocks(
        self,
        map_fn: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
        stride: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for records in map_fn(batch):
                yield from _partition_into_blocks(stride, records).to_batches()

    def _per_destination(
        self, blocks: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        def unpack_and_apply(group: pa.Table) -> pa.Table:
            raw = map(zstandard.decompress, group["block"].to_pylist())
            planes = [
                np.frombuffer(buf, np.uint8).reshape(self.dtype.itemsize, -1)
                for buf in raw
            ]
            return func(
                np.ascontiguousarray(np.hstack(planes).T).view(self.dtype).ravel()
            )

        return blocks.groupBy("destination").applyInArrow(unpack_and_apply, schema)


def _partition_into_blocks(stride: int, records: np.ndarray) -> pa.Table:
    """Build one compressed block per range of ``stride`` buckets.

    Each block is routed by its hash to one of the ``stride`` destinations for its range.
    """
    range_ids = records["bucket"] // stride
    order = np.argsort(range_ids, kind="stable")
    unique_range_ids, starts = np.unique(range_ids[order], return_index=True)
    raw = records.view(np.uint8).reshape(len(records), records.itemsize)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        compressor.compress(raw.take(indices, axis=0).T.tobytes())
        for indices in np.split(order, starts)[1:]
    ]
    salts = np.array([zlib.crc32(block) % stride for block in blocks], np.int64)
    destinations = unique_range_ids.astype(np.int64) * stride + salts
    return pa.table(
        {"destination": destinations, "block": pa.array(blocks, pa.binary())}
    )
