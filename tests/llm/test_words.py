import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from tickloom.llm.tasks import iter_chunk_slices
from tickloom.llm.words import TokenizedTexts, encode_rows


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab é\t\n\x0b\x0c\r\x1c\x85 ", max_size=12), min_size=1
    )
)
def test_tokenizer_splits_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.of(pa.array(["sliced off", *texts])[1:])
    words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    assert [
        words[start:end] for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ] == list(map(words_of, texts))


def test_row_encoding_is_collision_free_beyond_64_bits():
    rows = np.random.default_rng(0).choice([0, 1, 2**31 - 1], (2000, 6))
    codes = encode_rows(rows.T)
    assert (
        len(set(codes))
        == len(set(map(tuple, rows)))
        == len(set(zip(codes, map(tuple, rows))))
    )


def test_chunks_cover_all_rows_and_respect_size_limit_excluding_first_row():
    texts = ["x" * size for size in (3, 3, 50, 0, 4, 4, 4, 4)] + [None]
    chunks = [
        texts[chunk_slice] for chunk_slice in iter_chunk_slices(pa.array(texts), 10)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) <= 10 for chunk in chunks)
