"""Filter rows by a key set of any size without shuffling the whole table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.operators.joins import broadcast_limit
from marketgauge.sources.scratch import stage

KEYS_PER_WORD = 4
BITS_PER_KEY = 4


class KeyFilter:
    """A key set and its Bloom filter, built from a single-column DataFrame. Null keys never match.

    The Bloom filter is a table of 64-bit words capped at the broadcast limit. Beyond that capacity,
    extra keys only raise the false positive rate.
    """

    def __init__(self, keys: DataFrame) -> None:
        (self._key,) = keys.columns
        self._keys = stage(keys, "keys")
        num_words = max(
            min(
                self._keys.count() // KEYS_PER_WORD, broadcast_limit(keys.sparkSession)
            ),
            1,
        )
        word_index = F.pmod(F.xxhash64(self._key), F.lit(num_words))
        mask = _bloom_mask(self._key)
        words = self._keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = F.broadcast(stage(words, "key-filter"))
        self._passes = (word_index == F.col("_word")) & (
            F.bitwise_not("_bits").bitwiseAND(mask) == 0
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives, without a shuffle."""
        return df.join(self._words, self._passes, "left_semi")

    def drop_from(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows with no matching key. Only the ``candidates`` are shuffled."""
        false_positives = self.candidates(df).join(self._keys, self._key, "left_anti")
        return df.join(self._words, self._passes, "left_anti").unionByName(
            false_positives
        )


def _bloom_mask(key_col: str) -> Column:
    """Build the key's 64-bit mask, using 6-bit slices from the top of its hash as bit positions."""
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(F.xxhash64(key_col), 58 - 6 * n).bitwiseAND(63)
        for n in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
