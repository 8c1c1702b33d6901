import os
import random
import struct
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, preserves_extra_columns
from tests.support import frame, records
from tickloom.llm.jobs import piece_tokens
from tickloom.llm.piece_model import Automaton, PieceModel
from tickloom.llm.pieces import DEFAULT_MODEL_FILE, Codec, decode_ids, encode_texts


@pytest.fixture(scope="module")
def bpe():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return Codec(PieceModel.load(path)), SentencePieceProcessor(model_file=path)


def write_model_file(directory, pieces):
    """Write (text, score, kind) pieces as a unigram model in protobuf format and return the file path."""

    def encode_field(number, payload):
        return bytes([number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in pieces
    )
    path = directory / "made_up.model"
    path.write_bytes(
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(3, encode_field(1, b"identity"))
    )
    return str(path)


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    rng = random.Random(0)
    texts = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("ab▁", repeat=size)
    ] + ["ac", "cab"]
    pieces = [(text, -rng.randrange(2**12, 2**15) / 2**12, 1) for text in texts]
    path = write_model_file(
        tmp_path_factory.mktemp("pieces"), [("<unk>", 0, 2), *pieces]
    )
    return PieceModel.load(path), SentencePieceProcessor(model_file=path)


@settings(deadline=None)
@given(st.sets(st.text("abc", min_size=1, max_size=4)), st.text("abcd", max_size=30))
def test_automaton_finds_all_patterns_ending_at_each_position(patterns, text):
    automaton, state = Automaton(patterns), 0
    for end, character in enumerate(text, 1):
        state = automaton.step(state, character)
        assert automaton.outputs(state) == sorted(
            filter(text[:end].endswith, patterns), key=len, reverse=True
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=30)
        | st.text("aeinst .=-\n\t▁é", max_size=60)
        | st.text(" =", max_size=70)
    )
)
def test_bpe_token_ids_match_sentencepiece(bpe, texts):
    codec, reference = bpe
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abc z", max_size=25)))
def test_unigram_segmentation_scores_match_sentencepiece(unigram, texts):
    model, reference = unigram
    for text, ids in zip(
        texts,
        Codec(model).encode(pa.array(texts, pa.string())).to_pylist(),
        strict=True,
    ):
        expected = reference.encode(text)
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, expected)
        )
        assert reference.decode(ids) == reference.decode(expected)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("abcinst .=\n語\U0010ffff", min_size=1, max_size=40)))
def test_batch_encoding_matches_sequential_encoding(bpe, texts):
    codec = bpe[0]
    assert codec._lockstep.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(codec._model.encode, texts)
    )


@pytest.mark.parametrize("triples", [1, 200])
def test_segmentation_ties_prefer_longest_trailing_pieces(tmp_path, triples):
    path = write_model_file(
        tmp_path,
        [("<unk>", 0, 2), ("▁", -1, 1), ("a", -1, 1), ("aa", -2, 1), ("aaa", -3, 1)],
    )
    text = "a" + "aaa" * triples
    (ids,) = Codec(PieceModel.load(path)).encode(pa.array([text])).to_pylist()
    assert (
        ids
        == [1, 2, *[4] * triples]
        == SentencePieceProcessor(model_file=path).encode(text)
    )


def test_rejects_models_with_user_defined_symbols(tmp_path):
    with pytest.raises(ValueError, match="not supported"):
        PieceModel.load(write_model_file(tmp_path, [("<unk>", 0, 2), ("<mask>", 0, 4)]))


def test_edge_case_rows_round_trip(spark, bpe):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "The long  text.\n" * 300_000),
        (2, "ab" * 20_000),
        (3, "a▁sign"),
    ]
    encoded_df = encode_texts(documents(spark, rows, ["token_ids"]), verify=True)
    actual = records(decode_ids(encoded_df.withColumnRenamed("text", "given")))
    assert len(actual) == len(rows) and preserves_extra_columns(actual)
    for row in actual:
        assert row["token_ids"] == (
            None if row["given"] is None else bpe[1].encode(row["given"])
        )
        assert row["n_tokens"] == len(row["token_ids"] or [])
        assert (
            row["round_trip"] == (row["text"] == row["given"]) == (row["doc_id"] != 3)
        )


def test_decodes_special_and_invalid_token_ids(spark, bpe):
    valid_ids = [
        [],
        [1, 415, 2],
        [0],
        [3 + 0xE2, 3 + 0x82, 415],
        [3 + 0x20, 415],
        [28705, 28705],
    ]
    id_lists = [*valid_ids, [-5, 10**6, None], None]
    df = frame(
        spark,
        "n int, token_ids array<int>",
        [{"n": n, "token_ids": ids} for n, ids in enumerate(id_lists)],
    )
    assert [row["text"] for row in records(decode_ids(df), "n")] == [
        *map(bpe[1].decode, valid_ids),
        " ⁇ " * 3,
        None,
    ]


def test_handles_empty_input(spark):
    assert decode_ids(encode_texts(documents(spark, []))).isEmpty()


def test_job_matches_sentencepiece_for_every_document(spark, data_root, bpe):
    texts = (
        pq.read_table(data_root / "sf0.01" / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = records(piece_tokens(spark, str(data_root / "sf0.01")), "doc_id")
    assert [row["token_ids"] for row in actual] == bpe[1].encode(texts, num_threads=1)
    assert all(row["round_trip"] for row in actual)
