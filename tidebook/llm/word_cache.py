"""A token id cache that avoids re-encoding the many repeated words in a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidebook.llm.tasks import iter_slices

ID_LIST_TYPE = pa.list_(pa.int32())

_MAX_BATCH_BYTES = 2**16


class WordCache:
    """Encodes words as token ids, caching up to about ``max_bytes`` of results between calls.

    When full, it evicts the newest quarter of its entries, since frequent words are cached early.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], max_bytes: int = 2**26
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the word ``offsets`` converted to token offsets."""
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)[offsets]

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, distinct_words)
        slots = np.full(len(distinct_words), -1)
        slots[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = distinct_words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(misses))
        encoded = [
            self._encode(misses[chunk].to_pylist())
            for chunk in iter_slices(misses, _MAX_BATCH_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(slots)
