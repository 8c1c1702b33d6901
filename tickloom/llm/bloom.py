"""Size-bounded Bloom filters that prune most non-matching rows before a join's shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tasks import share, add_computed_columns
from tickloom.llm.words import to_list_array, lengths_to_offsets

# A filter has 2**18 to 2**23 words of 64 bits, which is at most 64 MB.
_FILTER_BITS = (18, 23)


class BloomFilter:
    """A blocked Bloom filter of 64-bit hashes. Each hash sets two bits in the word indexed by its leading bits."""

    def __init__(self, index_bits: int, word_indices: np.ndarray, words: np.ndarray):
        self._shift = np.uint64(64 - index_bits)
        self._words = np.zeros(1 << index_bits, np.uint64)
        self._words[word_indices] = words.view(np.uint64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set. False positives are possible."""
        words = self._words.take((hashes >> self._shift).view(np.int64))
        hits = np.flatnonzero(words >> (hashes & np.uint64(63)) & np.uint64(1))
        return hits[
            words[hits] >> (hashes[hits] >> np.uint64(6) & np.uint64(63)) & np.uint64(1)
            > 0
        ]


def build_bloom_filter(hashes_df: DataFrame, extra_bits: int = 0) -> Broadcast:
    """Build and broadcast a Bloom filter from a single-column DataFrame of hashes.

    Each extra bit doubles the size and halves the false positive rate. Once the filter reaches its maximum size,
    more hashes only raise the false positive rate.
    """
    index_bits = min(
        max(hashes_df.count().bit_length() + extra_bits, _FILTER_BITS[0]),
        _FILTER_BITS[1],
    )
    words = (
        hashes_df.toDF("hash")
        .groupBy(F.shiftrightunsigned("hash", 64 - index_bits))
        .agg(
            F.expr(
                "bit_or(shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63)))"
            )
        )
        .toArrow()
    )
    return share(
        hashes_df.sparkSession,
        BloomFilter(index_bits, *(column.to_numpy() for column in words.columns)),
    )


def with_bloom_matches(
    df: DataFrame, hashes: Column, lookup_df: DataFrame
) -> DataFrame:
    """Add a ``likely`` column with the elements of the ``hashes`` array that may be in single-column ``lookup_df``."""
    bloom_bc = build_bloom_filter(lookup_df)

    def filter_hashes(lists: pa.ListArray) -> list[pa.Array]:
        values = lists.flatten().to_numpy()
        hits = bloom_bc.value.find(values.view(np.uint64))
        return [
            to_list_array(
                values[hits],
                np.searchsorted(
                    hits, lengths_to_offsets(lists.value_lengths().to_numpy())
                ),
            )
        ]

    return add_computed_columns(df, hashes, filter_hashes, "likely array<bigint>")
