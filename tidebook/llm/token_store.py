"""ORC storage for a tokenized corpus that training jobs can read in parallel.

Each file is a *shard* holding one range of document ids in ascending order. Ids are run-length
encoded in stripes that can be read independently. Row indexes and Bloom filters on ``doc_id`` let
readers skip stripes and row groups that lack the requested documents. A small index table in a
hidden subdirectory stores each shard's start offset in the global token stream.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from tidebook.errors import MissingStoreError
from tidebook.llm import documents
from tidebook.llm.documents import DOC_ID, TEXT
from tidebook.llm.tasks import (
    map_slices,
    lengths_to_offsets,
    cache_per_worker,
    iter_slices,
)
from tidebook.llm.token_encoder import TokenEncoder
from tidebook.session import get_shuffle_partitions
from tidebook.sources.folders import Folder

TOKEN_IDS = "token_ids"

_SCHEMA = (
    f"{DOC_ID} long, shard int, offset long, n_tokens long, {TOKEN_IDS} array<int>"
)
_SHARD_INDEX_PATH = "_index/shards"


@dataclass(frozen=True)
class OrcLayout:
    """File splitting and data skipping settings. Defaults to one shard per shuffle partition."""

    n_shards: int | None = None
    stripe_bytes: int = 16 * 2**20
    index_stride_rows: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, object]:
        """Return the ORC writer options. Format 0.12 enables run-length encoding v2."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_stride_rows,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_stride_rows,
            "orc.bloom.filter.columns": DOC_ID,
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    by_word: bool = False,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode every row with a ``tokenizers`` file, append ``end_id``, and write a new directory.

    ``by_word`` encodes each distinct word once; see :class:`TokenEncoder` for when that is safe.

    A null or empty text encodes to just ``end_id``. Duplicate rows are all written. Rows sharing an
    id are ordered deterministically by text, and null ids come last. Other columns are not stored.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = cache_per_worker(spark, partial(TokenEncoder, tokenizer_json, by_word))
    sort_keys = (documents.rank(), documents.variant())
    shards = (
        docs.select(col(DOC_ID).cast("long"), documents.text().alias(TEXT))
        .repartitionByRange(
            layout.n_shards or get_shuffle_partitions(spark), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", spark_partition_id())
    )
    encoded = shards.mapInArrow(partial(_encode_shard, encoder, end_id), _SCHEMA)
    encoded.write.options(**layout.options()).orc(path)

    stored = spark.read.schema(_SCHEMA).orc(path)
    shard_sizes = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_offset.alias("before")).write.orc(
        f"{path}/{_SHARD_INDEX_PATH}"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored ``doc_id`` with its global ``start`` offset, ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes. There is no shuffle, and only one
    offset per shard is broadcast. Raises :class:`MissingStoreError` if the write did not complete.
    """
    if not Folder(spark, path).exists(f"{_SHARD_INDEX_PATH}/_SUCCESS"):
        raise MissingStoreError(f"{path} holds no finished token files")
    shard_offsets = spark.read.schema("shard int, before long").orc(
        f"{path}/{_SHARD_INDEX_PATH}"
    )
    joined = (
        spark.read.schema(_SCHEMA).orc(path).join(broadcast(shard_offsets), "shard")
    )
    start = col("before") + col("offset")
    return joined.select(DOC_ID, start.alias("start"), "n_tokens", TOKEN_IDS)


def ids_crc32(token_ids: Column) -> Column:
    """Compute the unsigned CRC-32 of the token ids as little-endian 32-bit integers."""
    return map_slices(token_ids, _compute_checksums, "long")


def _encode_shard(
    encoder: Callable[[], TokenEncoder], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_written = 0
    for batch in batches:
        for chunk in iter_slices(batch[TEXT]):
            ids, offsets = encoder().encode(batch[TEXT][chunk])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    DOC_ID: batch[DOC_ID][chunk],
                    "shard": batch["shard"][chunk],
                    "offset": n_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    TOKEN_IDS: pa.ListArray.from_arrays(offsets, ids),
                }
            )
            n_written += len(ids)


def _compute_checksums(token_ids: pa.Array) -> pa.Array:
    ids = token_ids.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    return pa.array([zlib.crc32(ids[a:b]) for a, b in pairwise(offsets)], pa.int64())
