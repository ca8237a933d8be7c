"""A size-bounded Bloom filter that lets tasks skip values ruled out by an earlier pass."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.runtime import get_task_limit

# Each digest sets four bits in one 64-bit word, indexed by the digest's four lowest 6-bit fields.
_BIT_SHIFTS = (0, 6, 12, 18)
# This load factor gives a false positive rate of about 1 in 300.
_DIGESTS_PER_WORD = 3


class BloomFilter:
    """A Bloom filter over the 64-bit ``digest`` column of a materialized DataFrame, with no false negatives.

    Its size never exceeds the session's broadcast limit. Digests beyond that capacity only raise the false
    positive rate, so use it as a prefilter and never to decide a final result.
    """

    def __init__(self, digests: DataFrame):
        spark = digests.sparkSession
        self.n_digests = digests.count()
        n_words = (
            min(
                self.n_digests // _DIGESTS_PER_WORD,
                get_task_limit(spark, "broadcastBytes") // 16,
            )
            + 1
        )
        words = np.zeros(n_words, np.int64)
        if self.n_digests:
            mask_sql = " | ".join(
                f"shiftleft(1L, int(shiftright(digest, {shift}) & 63))"
                for shift in _BIT_SHIFTS
            )
            word_index = (F.shiftrightunsigned("digest", 24) % n_words).alias("place")
            nonzero_words = (
                digests.groupBy(word_index)
                .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
                .toArrow()
            )
            words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = spark.sparkContext.broadcast(words.view(np.uint64))

    def passes(self, digests: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned digests that might be in the filter. Called inside tasks."""
        words = self._words.value
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << (digests >> shift & 63) for shift in _BIT_SHIFTS]
        )
        return words[((digests >> 24) % len(words)).view(np.int64)] & masks == masks
