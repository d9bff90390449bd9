"""Compact document fingerprints that estimate Jaccard similarity, in built-in functions only.

This is one-permutation hashing (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava,
2017), of which only the low-order bits are kept (Li and König, 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_arrays,
    map_keys,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tidebook.columns import column
from tidebook.errors import ConfigurationError
from tidebook.llm.documents import TEXT, let, with_derived_columns, words

_WORD_BITS = 64
_DIRECT_PROBES = 6


@dataclass(frozen=True)
class MinHash:
    """Fingerprints of ``n_bins`` values with ``bits`` each, both powers of two, packed in longs."""

    shingle_words: int = 5
    n_bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        are_powers = self.n_bins.bit_count() == self.bits.bit_count() == 1
        fill_longs = 0 < self.bits < _WORD_BITS <= self.n_bins * self.bits
        if self.shingle_words < 1 or not (are_powers and fill_longs):
            raise ConfigurationError(
                "shingles need a word, and bins and bits must fill whole longs"
            )

    def fingerprint(self, text: Column) -> Column:
        """The fingerprint of a text's set of lower-cased word shingles, as an array of longs.

        A text of too few words is one shingle. Null, empty and blank texts all have the fingerprint
        of the shingle without words, so they are like each other and like nothing else.
        """
        hashes = let(words(lower(coalesce(text, lit("")))), self._sorted_hashes)
        return let(let(hashes, self._least_per_bin), self._packed)

    def similarity(self, one: Column, other: Column) -> Column:
        """The estimated Jaccard similarity, from 0 to 1; null if a fingerprint is null.

        Unrelated values agree in their few bits by chance, and that share is taken out.
        """
        differing = zip_with(one, other, lambda a, b: self._n_nonzero(a.bitwiseXOR(b)))
        agreement = 1 - aggregate(differing, lit(0), lambda a, b: a + b) / self.n_bins
        chance = 2.0**-self.bits
        corrected = greatest((agreement - chance) / (1 - chance), lit(0.0))
        return when(one.isNotNull() & other.isNotNull(), corrected)

    def _sorted_hashes(self, tokens: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(tokens) - self.shingle_words + 1, lit(1))
        )
        hashes = transform(
            starts, lambda at: xxhash64(F.slice(tokens, at, self.shingle_words))
        )
        return sort_array(hashes)

    def _least_per_bin(self, hashes: Column) -> Column:
        """A map of the bins in use. The leading bits are the bin, so each is a run of hashes."""

        def bin_of(value: Column) -> Column:
            bin_bits = self.n_bins.bit_length() - 1
            return shiftrightunsigned(value, _WORD_BITS - bin_bits).cast("int")

        def opens_bin(value: Column, index: Column) -> Column:
            return (index == 0) | (bin_of(get(hashes, index - 1)) != bin_of(value))

        least = F.filter(hashes, opens_bin)
        return let(
            least, lambda values: map_from_arrays(transform(values, bin_of), values)
        )

    def _densified(self, filled: Column, index: Column) -> Column:
        """A bin's own value, or that of the first filled bin on its own random series of probes.

        The series is endless. What follows the first probes is a random order of the bins, so its
        first hit is the filled bin of the least hash. A borrowed value is hashed anew for each bin,
        which keeps chance agreements independent.
        """
        probes = (
            filled[pmod(xxhash64(index, lit(-attempt)), lit(self.n_bins)).cast("int")]
            for attempt in range(1, _DIRECT_PROBES + 1)
        )
        in_order = transform(
            map_keys(filled),
            lambda donor: struct(xxhash64(index, donor), donor.alias("bin")),
        )
        borrowed = coalesce(*probes, filled[array_min(in_order)["bin"]])
        return coalesce(filled[index], xxhash64(index, borrowed))

    def _packed(self, filled: Column) -> Column:
        per_long = _WORD_BITS // self.bits

        def append(packed: Column, index: Column) -> Column:
            low_bits = self._densified(filled, index).bitwiseAND(2**self.bits - 1)
            return shiftleft(packed, self.bits).bitwiseOR(low_bits)

        def pack(first: Column) -> Column:
            indices = sequence(first, first + per_long - 1)
            return aggregate(indices, lit(0).cast("long"), append)

        return transform(sequence(lit(0), lit(self.n_bins - 1), lit(per_long)), pack)

    def _n_nonzero(self, packed: Column) -> Column:
        """How many values of a long are not 0, by folding each one's bits onto its lowest."""
        for level in range(self.bits.bit_length() - 1):
            packed = packed.bitwiseOR(shiftrightunsigned(packed, 2**level))
        lowest_bits = sum(1 << place for place in range(0, _WORD_BITS, self.bits))
        return bit_count(packed if self.bits == 1 else packed.bitwiseAND(lowest_bits))


def with_fingerprint(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    of: str = TEXT,
    name: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of a text column. Rows are independent, and nothing is shuffled.

    Further columns and empty tables are treated as :mod:`tidebook.llm.documents` says.
    """
    return with_derived_columns(
        docs, scheme.fingerprint(column(of)), lambda own: {name: own}
    )


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    return lower(
        array_join(transform(fingerprint, lambda x: lpad(F.hex(x), 16, "0")), "")
    )
