"""Encode documents as SentencePiece ids and decode ids back to text."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from tidebook.llm import documents
from tidebook.llm.character_map import CharacterMap
from tidebook.llm.documents import TEXT
from tidebook.llm.piece_transducer import (
    SPACE_MARK,
    TEXT_START,
    PieceModel,
    PieceTransducer,
    load_piece_model,
)
from tidebook.llm.tasks import (
    map_slices,
    lengths_to_offsets,
    cache_per_worker,
    get_bytes_and_offsets,
)
from tidebook.llm.word_cache import ID_LIST_TYPE, WordCache

PIECE_IDS = "piece_ids"
DECODED = "decoded"

_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode_pieces(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Tokenize each text, adding ``piece_ids``, ``n_pieces``, ``decoded`` and ``round_trips``.

    The ids match the SentencePiece library's output, without BOS and EOS tokens. Decoding restores
    the text unless normalisation changes it, the model cannot represent its characters, or it
    contains the whitespace marker U+2581, which decodes to a space. Text that is null, or empty
    after normalisation, produces no ids. Rows are processed independently, without a shuffle. See
    :mod:`tidebook.llm.documents` for how other columns are handled.
    """
    get_codec = _shared_codec(docs, model_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], [PIECE_IDS, DECODED]
        )

    return_type = f"struct<{PIECE_IDS}:array<int>,{DECODED}:string>"
    return documents.with_derived_columns(
        docs,
        map_slices(documents.text(), encode_and_decode, return_type),
        lambda result: {
            PIECE_IDS: result[PIECE_IDS],
            "n_pieces": size(result[PIECE_IDS]).cast("long"),
            DECODED: result[DECODED],
            "round_trips": result[DECODED] == documents.text(),
        },
    )


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column.

    Null lists, null ids, control ids and out-of-range ids decode to empty strings. Each invalid
    UTF-8 byte is replaced with U+FFFD.
    """
    get_codec = _shared_codec(df, model_file)
    decoded = map_slices(col(PIECE_IDS), lambda ids: get_codec().decode(ids), "string")
    return df.withColumn(TEXT, decoded)


class _Codec:
    """Batch encoder and decoder that caches the shortest path for each distinct chunk."""

    def __init__(self, model: PieceModel) -> None:
        encode_chunk = PieceTransducer(model).shortest_path
        self._characters = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._chunks = WordCache(
            lambda chunks: pa.array(map(encode_chunk, chunks), ID_LIST_TYPE)
        )
        self._surfaces = pa.array([*model.surfaces, b""], pa.large_binary())
        self._has_prefix = np.zeros(len(self._surfaces), bool)
        if model.adds_prefix or model.squeezes_spaces:
            self._has_prefix[
                [i for piece, i in model.ids.items() if piece[0] == SPACE_MARK]
            ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._characters:
            texts = pa.array(
                map(self._characters.rewrite, texts.to_pylist()), pa.large_string()
            )
        ids, offsets = self._chunks.encode(*_split_before_spaces(texts))
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        empty_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        ids = np.append(
            np.where((ids >= 0) & (ids < empty_id), ids, empty_id), empty_id
        )
        data, piece_offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        bounds = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        first_nonempty_ids = ids[
            np.searchsorted(piece_offsets[:-1], bounds, side="right") - 1
        ]
        spans = zip(pairwise(bounds), self._has_prefix[first_nonempty_ids])
        return pa.array(
            [_decode_utf8(data[a + skip : b]) for (a, b), skip in spans], pa.string()
        )


def _shared_codec(df: DataFrame, model_file: str | Path) -> Callable[[], _Codec]:
    return cache_per_worker(
        df.sparkSession, partial(_Codec, load_piece_model(model_file))
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of chunks and each text's offset into it. Pieces never span chunks."""
    data, offsets = get_bytes_and_offsets(texts)
    data = np.insert(data, offsets[:-1], ord(TEXT_START))
    offsets = offsets + np.arange(len(offsets))
    is_space = data == ord(" ")
    may_end_space = is_space | (data == SPACE_MARK.encode()[-1])
    is_boundary = np.concatenate(([False], is_space[1:] & ~may_end_space[:-1], [False]))
    is_boundary[offsets[:-1] + 1] = False
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_string(), len(chunk_offsets) - 1, buffers)
    return chunks, np.searchsorted(chunk_offsets, offsets)


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return str(data, "utf-8", "surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
