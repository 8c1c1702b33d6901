"""Word shingling, MinHash signatures and sequential Bayesian pruning (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.words import (
    TokenizedTexts,
    factorize,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    encode_rows,
    hash_rows,
)

# Sized so that a batch of shingles stays in the CPU cache while every hash function is applied to it.
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent`` percent.

    A pair is a candidate if it collides in any of ``bands`` LSH bands of ``band_rows`` MinHash values. Its signatures
    are then compared ``batch_hashes`` values at a time, and it is pruned as soon as the posterior probability of
    reaching the threshold falls below ``miss_probability``.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 6
    batch_hashes: int = 48
    miss_probability: float = 1e-7
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must be from 1 to 100, not {self.percent}")

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def banding_miss_probability(self) -> float:
        """Return the probability that a pair exactly at the threshold does not collide in any band."""
        return (1 - (self.percent / 100) ** self.band_rows) ** self.bands

    def posterior(self, num_matches: int, num_compared: int) -> float:
        """Return P(similarity >= threshold) under a uniform prior: a beta tail, computed as a binomial sum."""
        return list(self._posteriors(num_compared))[num_matches]

    def fewest_matches(self, num_compared: int) -> int:
        """Return the minimum number of matches among ``num_compared`` hashes that a pair needs to avoid pruning."""
        return sum(
            posterior < self.miss_probability
            for posterior in self._posteriors(num_compared)
        )

    def _posteriors(self, num_compared: int) -> Iterator[float]:
        threshold = min(self.percent / 100, 1 - 1 / self.hashes)
        n = num_compared + 1
        return accumulate(
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n)
        )


class Shingles:
    """ASCII-lowercased word shingles for a batch of texts. A text with too few words yields one shorter shingle."""

    def __init__(self, texts: pa.Array, size: int):
        self._words = TokenizedTexts.of(pc.ascii_lower(texts))
        self._size = size
        lengths = self._words.lengths
        self.offsets = lengths_to_offsets(
            np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
        )
        pad_lengths = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
        pad_code = len(self._words.vocabulary)
        self._codes = np.insert(
            self._words.codes, np.repeat(self._words.offsets[1:], pad_lengths), pad_code
        )
        self._starts = concat_ranges(
            lengths_to_offsets(lengths + pad_lengths)[:-1], np.diff(self.offsets)
        )

    def _columns(self, word_values: np.ndarray) -> Iterator[np.ndarray]:
        return (
            word_values[shift : len(word_values) - self._size + 1 + shift]
            for shift in range(self._size)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle, stable across batches."""
        word_hashes = np.append(self._words.hashes(), np.uint64(1))[self._codes]
        return hash_rows(self._columns(word_hashes))[self._starts]

    def codes(self) -> np.ndarray:
        """Return a dense integer code for each shingle, collision-free but valid only within this batch."""
        return factorize(encode_rows(self._columns(self._codes))[self._starts])

    def sets(self, values: np.ndarray) -> list[np.ndarray]:
        """Return the sorted distinct values for each text."""
        sorted_segments = (
            np.sort(values[start:end])
            for start, end in zip(self.offsets, self.offsets[1:])
        )
        return [
            np.concatenate([segment[:1], segment[1:][segment[1:] != segment[:-1]]])
            for segment in sorted_segments
        ]


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, settings: SimilaritySettings
) -> np.ndarray:
    """Return one MinHash signature row for each text with at least one shingle."""
    offsets = np.unique(offsets)
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            1 << 32, size=settings.hashes, dtype=np.uint32
        )
        | 1
    )
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    signatures = np.empty((settings.hashes, len(offsets) - 1), np.uint32)
    batch_bounds = [
        *np.flatnonzero(np.diff(offsets[:-1] // _SHINGLE_BATCH_SIZE, prepend=-1)),
        len(offsets) - 1,
    ]
    for start, end in zip(batch_bounds, batch_bounds[1:]):
        batch = values[offsets[start] : offsets[end]]
        text_starts = offsets[start:end] - offsets[start]
        permuted = np.empty_like(batch)
        for row, multiplier in zip(signatures, multipliers):
            np.minimum.reduceat(
                np.multiply(batch, multiplier, out=permuted),
                text_starts,
                out=row[start:end],
            )
    return np.ascontiguousarray(signatures.T)


def compute_band_keys(
    signatures: np.ndarray, settings: SimilaritySettings
) -> np.ndarray:
    """Return the LSH bucket key for each text and band."""
    banded = signatures.reshape(
        len(signatures), settings.bands, settings.band_rows
    ).astype(np.uint64)
    band_salts = hash_rows([np.arange(1, settings.bands + 1, dtype=np.uint64)])
    return hash_rows([band_salts, *np.moveaxis(banded, 2, 0)]).view(np.int64)


def compute_shingle_sets(texts: pa.Array, settings: SimilaritySettings) -> pa.ListArray:
    """Return the distinct shingle hashes of each text."""
    shingles = Shingles(texts, settings.shingle_words)
    shingle_sets = shingles.sets(shingles.hashes())
    return to_list_array(
        np.concatenate(shingle_sets).view(np.int64),
        lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets]),
    )


def compute_sketches(texts: pa.Array, settings: SimilaritySettings) -> list:
    """Return each text's distinct shingle count, a 128-bit digest of its shingle set, and its LSH bucket keys."""
    shingles = Shingles(texts, settings.shingle_words)
    hashes = shingles.hashes()
    shingle_sets = shingles.sets(hashes)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    buckets = compute_band_keys(
        compute_signatures(hashes, shingles.offsets, settings), settings
    )
    digests = [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets]
    return [
        sizes,
        digests,
        to_list_array(
            buckets.ravel(), lengths_to_offsets((sizes > 0) * settings.bands)
        ),
    ]


class SimilarityVerifier:
    """Finds near duplicates within a bounded batch of texts. Every text must contain at least one word."""

    def __init__(self, texts: pa.Array, settings: SimilaritySettings):
        self._settings = settings
        shingles = Shingles(texts, settings.shingle_words)
        self._minima = compute_signatures(shingles.hashes(), shingles.offsets, settings)
        self._sets = shingles.sets(shingles.codes())
        self._sizes = np.array([len(shingle_set) for shingle_set in self._sets])
        self._marked = np.zeros(shingles.offsets[-1], bool)

        ends = [
            *range(settings.batch_hashes, settings.hashes, settings.batch_hashes),
            settings.hashes,
        ]
        self._batches = [
            (slice(start, end), settings.fewest_matches(end))
            for start, end in zip([0, *ends], ends)
        ]

        band_keys = compute_band_keys(self._minima, settings)
        order = np.argsort(band_keys, axis=None)
        self._by_bucket = order // settings.bands
        sorted_keys = band_keys.ravel()[order]
        self._bucket_starts = np.searchsorted(sorted_keys, band_keys)
        self._bucket_sizes = (
            np.searchsorted(sorted_keys, band_keys, "right") - self._bucket_starts
        )

    def candidates(self, text_idx: int) -> np.ndarray:
        """Return the indices of texts after ``text_idx`` that share an LSH bucket with it."""
        shares_bucket = np.zeros(len(self._sets), bool)
        shares_bucket[
            self._by_bucket[
                concat_ranges(
                    self._bucket_starts[text_idx], self._bucket_sizes[text_idx]
                )
            ]
        ] = True
        return np.flatnonzero(shares_bucket[text_idx + 1 :]) + text_idx + 1

    def plausible(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the Bayesian pruning test after every batch of hashes."""
        match_counts = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self._batches:
            if not len(candidates):
                break
            match_counts += np.count_nonzero(
                self._minima[candidates, batch] == self._minima[text_idx, batch], axis=1
            )
            candidates = candidates[match_counts >= min_matches]
            match_counts = match_counts[match_counts >= min_matches]
        return candidates

    def confirmed(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to the text meets the threshold."""
        if not len(candidates):
            return candidates
        self._marked[self._sets[text_idx]] = True
        hits = self._marked[
            np.concatenate([self._sets[candidate] for candidate in candidates.tolist()])
        ]
        self._marked[self._sets[text_idx]] = False
        overlap = segment_sums(hits, lengths_to_offsets(self._sizes[candidates]))
        return candidates[
            100 * overlap
            >= self._settings.percent
            * (self._sizes[text_idx] + self._sizes[candidates] - overlap)
        ]

    def leaders(self, labels: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
        """Return the smallest index in each text's connected component.

        Texts with equal ``labels`` are already connected, and those with equal ``block_ids`` were already compared.
        Pairs within a component are skipped, so a group of duplicates takes about one comparison per member.
        """
        _, first_indices, label_codes = np.unique(
            labels, return_index=True, return_inverse=True
        )
        roots = first_indices[label_codes]
        for text_idx in range(len(roots)):
            candidates = self.candidates(text_idx)
            candidates = candidates[
                (roots[candidates] != roots[text_idx])
                & (block_ids[candidates] != block_ids[text_idx])
            ]
            matches = self.confirmed(text_idx, self.plausible(text_idx, candidates))
            if len(matches):
                merge_mask = np.zeros(len(roots), bool)
                merge_mask[roots[[text_idx, *matches]]] = True
                roots[merge_mask[roots]] = merge_mask.argmax()
        return roots
