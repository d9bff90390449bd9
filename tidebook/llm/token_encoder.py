"""Encoding of Arrow text arrays with a tokenizer from the ``tokenizers`` library."""

import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidebook.llm.tasks import split_words
from tidebook.llm.word_cache import ID_LIST_TYPE, WordCache

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LETTERS_FIRST = re.compile(
    f"([{_LATIN_LETTERS}]++)(|[{re.escape(string.punctuation)}].*)"
)


class TokenEncoder:
    """Encodes whole texts or, with ``by_word``, cached words, which is several times faster.

    ``by_word`` is only correct for tokenizers that drop whitespace, normalise Latin letters
    independently, and pass each run of letters to their model separately.
    """

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._words = self._word_cache() if by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text. Adds no special tokens."""
        if self._words:
            return self._words.encode(*split_words(texts))
        ids = pa.array(list(map(self._whole, texts.to_pylist())), ID_LIST_TYPE)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_cache(self) -> WordCache:
        """Build a word cache that preprocesses Latin letters with a lookup table.

        Normalisation and pre-tokenization account for most of the cost of encoding a word.
        """
        normalise = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        char_map = {
            ord(letter): pre_tokenize(normalise(letter))[0][0]
            for letter in _LATIN_LETTERS
        }
        encode_suffix = lru_cache(256)(self._whole)

        def encode_word(word: str) -> list[int]:
            if not (match := _LETTERS_FIRST.fullmatch(word)):
                return self._whole(word)
            letters, suffix = match.groups()
            return [
                token.id for token in tokenize(letters.translate(char_map))
            ] + encode_suffix(suffix)

        return WordCache(
            lambda words: pa.array(list(map(encode_word, words)), ID_LIST_TYPE)
        )
