"""Dictionary-encoded batches of tokenized text, so that string operations run once per distinct token."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio, the usual multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts, where text ``i`` consists of the tokens ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. A null text has no tokens."""
        return cls.from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        encoded = token_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    def folded(self, strip_pattern: str) -> TokenizedTexts:
        """Lowercase the tokens, remove matches of ``strip_pattern``, and drop tokens that become empty."""
        encoded = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), strip_pattern, ""
        ).dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )._without_empty()

    def cut(self, max_token_bytes: int, piece_bytes: int) -> TokenizedTexts:
        """Split tokens longer than ``max_token_bytes`` at character boundaries, about every ``piece_bytes`` bytes."""
        data, offsets = to_byte_buffer(self.vocabulary)
        long_token_ids = np.flatnonzero(np.diff(offsets) > max_token_bytes)
        if not len(long_token_ids):
            return self
        lengths = np.diff(offsets)[long_token_ids]
        byte_positions = concat_ranges(offsets[long_token_ids], lengths)
        piece_starts = (
            byte_positions
            - (byte_positions - np.repeat(offsets[long_token_ids], lengths))
            % piece_bytes
        )
        is_char_start = data[byte_positions] & 0xC0 != 0x80
        _, first_char_indices = np.unique(
            piece_starts[is_char_start], return_index=True
        )
        split_offsets = np.setdiff1d(
            byte_positions[is_char_start][first_char_indices], offsets[long_token_ids]
        )
        first_piece_ids = np.arange(len(offsets)) + np.searchsorted(
            split_offsets, offsets
        )
        pieces = from_byte_buffer(
            data, np.sort(np.concatenate([offsets, split_offsets]))
        ).cast(pa.string())
        piece_counts = np.diff(first_piece_ids)[self.codes]
        return TokenizedTexts(
            pieces,
            concat_ranges(first_piece_ids[self.codes], piece_counts),
            lengths_to_offsets(piece_counts)[self.offsets],
        )

    def _without_empty(self) -> TokenizedTexts:
        empty_positions = np.flatnonzero(
            self.codes == pc.index(self.vocabulary, "").as_py()
        )
        return TokenizedTexts(
            self.vocabulary,
            np.delete(self.codes, empty_positions),
            self.offsets - np.searchsorted(empty_positions, self.offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each vocabulary entry."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry that is stable across batches."""
        token_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )

    def totals(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``vocab_values`` (one value per vocabulary entry) over the tokens of each text."""
        return segment_sums(np.asarray(vocab_values)[self.codes], self.offsets)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position in ``codes`` of every window of ``size`` tokens within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.lengths - size + 1, 0))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum along the last axis between consecutive offsets, which must span the whole axis. Empty segments sum to 0."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype)
    nonempty_segments = np.flatnonzero(np.diff(offsets))
    sums[..., nonempty_segments] = np.add.reduceat(
        values, offsets[nonempty_segments], axis=-1, dtype=dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an array of non-null strings, and the strings' offsets into that buffer."""
    binary_array = strings.cast(pa.large_binary())
    _, offsets_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine columns of hashes into one 64-bit hash per row. The result depends on column order."""
    row_hashes = np.uint64(0)
    for column in columns:
        row_hashes = row_hashes ^ column
        row_hashes *= _HASH_MULTIPLIER
        row_hashes ^= row_hashes >> np.uint64(32)
    return row_hashes


def encode_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Pack columns of codes into one integer key per row. Keys are equal if and only if the rows are equal."""
    packed = np.zeros(1, np.int64)
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if (int(packed.max(initial=0)) + 1) * base >= 2**63:
            packed = factorize(packed)
        packed = packed * base + column
    return packed


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as consecutive integers from 0, in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
