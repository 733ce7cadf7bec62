"""A blocked Bloom filter stored as a table of 64-bit words, built and probed using only SQL functions.

All bits for a key fall in a single word (Putze, Sanders and Singler, 2007), so the filter is built
with one aggregation that uses a map-side combine, and probed with one broadcast join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.sources.scratch import materialize

# Limits the size of the broadcast table, where each word takes about 40 bytes.
MAX_WORDS_SETTING = "spark.modelyard.maxBloomWords"
DEFAULT_MAX_WORDS = 2**21

_BITS_PER_KEY = 4

# These load factors give false positive rates of about 0.5% and 20%, respectively.
_TARGET_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16


def _word(key: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_words))


def _bits(key: str) -> Column:
    key_hash = F.hash(key)
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    return reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in positions),
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` words over the ``key`` column. ``words`` stores only the non-zero words."""

    words: DataFrame
    size: int
    key: str

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into definite non-matches and possible matches, without a shuffle.

        The key column must have the same type as the one used to build the filter.
        """
        joined_df = df.withColumn("_word", _word(self.key, self.size)).join(
            F.broadcast(self.words), "_word", "left"
        )
        mask = _bits(self.key)
        is_hit = F.zeroifnull("_bits").bitwiseAND(mask) == mask
        return joined_df.filter(~is_hit).drop("_word", "_bits"), joined_df.filter(
            is_hit
        ).drop("_word", "_bits")


def build_bloom_filter(df: DataFrame, key: str) -> BloomFilter | None:
    """Build a Bloom filter on ``key``, or return None if the largest allowed filter would be saturated.

    Scans ``df`` twice.
    """
    num_keys = df.count()
    max_words = int(df.sparkSession.conf.get(MAX_WORDS_SETTING, str(DEFAULT_MAX_WORDS)))
    if num_keys >= _MAX_KEYS_PER_WORD * max_words:
        return None
    num_words = min(num_keys // _TARGET_KEYS_PER_WORD + 1, max_words)
    words_df = df.groupBy(_word(key, num_words).alias("_word")).agg(
        F.bit_or(_bits(key)).alias("_bits")
    )
    return BloomFilter(materialize(words_df), num_words, key)
