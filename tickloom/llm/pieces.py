"""Encode text to SentencePiece token ids and decode token ids back to text."""

from __future__ import annotations

import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.piece_model import SPACE_SIGN, PieceModel
from tickloom.llm.piece_search import VectorizedSearch
from tickloom.llm.tasks import share, sanitize_text, add_computed_columns
from tickloom.llm.words import from_byte_buffer, to_byte_buffer, lengths_to_offsets

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Maximum fragment size for the vectorized search. Longer fragments would slow down the whole batch.
_VECTORIZED_SEARCH_BYTES = 96


def encode_texts(
    docs: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. With ``verify``, add ``round_trip``: whether the ids decode to the text.

    Token ids match the SentencePiece library, without BOS or EOS tokens. ``model_path`` is read on the driver
    and defaults to ``DEFAULT_MODEL_FILE`` in the ``TOKENIZER_DIR`` directory.

    Null text gives null ids and 0 tokens, empty text gives an empty array, and long text is not truncated.
    SentencePiece treats U+2581 as a space, so text containing it does not round-trip. Rows are processed
    independently with no shuffle, so document ids may be null or duplicated. Empty input returns no rows.
    Existing columns with the same names as the output columns are overwritten.

    Ties between paths are broken by the longest last piece, then the longest preceding piece, and so on. Ties
    between BPE merges go to the leftmost pair.
    """
    codec = _broadcast_codec(docs.sparkSession, model_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        columns = [ids, pc.list_value_length(ids).fill_null(0)]
        return (
            [*columns, pc.equal(codec.value.decode(ids), texts).fill_null(True)]
            if verify
            else columns
        )

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return add_computed_columns(docs, sanitize_text(), encode_batch, schema)


def decode_ids(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    Null arrays decode to null, and control tokens are skipped. Null or out-of-vocabulary ids decode as the
    unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    codec = _broadcast_codec(df.sparkSession, model_path)
    ids = F.col("token_ids").cast("array<int>")
    return add_computed_columns(
        df, ids, lambda id_lists: [codec.value.decode(id_lists)], "text string"
    )


def find_model(model_path: str | None = None) -> str:
    """Resolve the given or default model path. Raises ``FileNotFoundError`` if no model is found."""
    if not model_path and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Give a model path, or set TOKENIZER_DIR to a folder with {DEFAULT_MODEL_FILE}."
        )
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    if not os.path.isfile(path):
        raise FileNotFoundError(f"There is no SentencePiece model at {path}.")
    return path


def _broadcast_codec(spark: SparkSession, model_path: str | None) -> Broadcast:
    return share(spark, Codec(PieceModel.load(find_model(model_path))))


class Codec:
    """Encodes and decodes Arrow batches with a SentencePiece model.

    There is always a token boundary between two characters that are not adjacent in any piece. Texts are split at
    these boundaries into fragments (mostly words), and each distinct fragment is encoded once per batch.
    """

    def __init__(self, model: PieceModel):
        self._model = model

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(
            self._normalised(texts.fill_null("").cast(pa.string()))
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = from_byte_buffer(data, boundaries).dictionary_encode()
        encoded = self._search(fragments.dictionary).take(fragments.indices)
        ids = encoded.flatten().to_numpy()
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]

        is_unknown = ids == self._model.unknown_id
        repeated_unknowns = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        offsets = pa.array(
            offsets - np.searchsorted(repeated_unknowns, offsets), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, pa.array(np.delete(ids, repeated_unknowns)), mask=texts.is_null()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
        )
        data, token_offsets = to_byte_buffer(self._surfaces.take(ids))
        offsets = token_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        first_token_indices = np.searchsorted(token_offsets, offsets[:-1], "right") - 1
        texts = []
        for start, end, first_token_index in zip(
            offsets.tolist(), offsets[1:].tolist(), first_token_indices
        ):
            has_dummy_prefix = (
                start < end and ids[first_token_index] in self._prefixed_ids
            )
            texts.append(_decode_utf8(data[start + has_dummy_prefix : end].tobytes()))
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._model.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.ascii_trim(texts, " "), " {2,}", " ")
        texts = pc.replace_substring(texts, SPACE_SIGN, " ")
        if self._model.dummy_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return texts

    def _search(self, fragments: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(fragments).to_numpy() > _VECTORIZED_SEARCH_BYTES
        short_ids = self._lockstep.encode(fragments.filter(~is_long))
        long_ids = [
            self._model.encode(fragment.decode())
            for fragment in fragments.filter(is_long).to_pylist()
        ]
        indices = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        return pa.concat_arrays([short_ids, pa.array(long_ids, short_ids.type)]).take(
            indices
        )

    @cached_property
    def _lockstep(self) -> VectorizedSearch:
        return VectorizedSearch(self._model)

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of byte pairs that are safe to split: on a character boundary and not within any piece."""
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = False
        for piece in map(str.encode, self._model.scores):
            for pair in zip(piece, piece[1:]):
                table[pair] = False
        return table.ravel()

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self._model.surfaces, pa.large_binary())

    @cached_property
    def _prefixed_ids(self) -> set[int]:
        """Ids of pieces whose leading space is the dummy prefix when they start a text."""
        return {
            piece_id
            for piece, piece_id in self._model.ids.items()
            if self._model.dummy_prefix and piece[0] == " "
        }


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
