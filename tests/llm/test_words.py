import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.llm.words import Words, text_chunks

TEXTS = st.lists(st.text("ab é\n\x00", max_size=40).map(str.encode), max_size=6)


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 4))
def test_fingerprints_map_one_to_one_to_ngrams(texts, width):
    words = Words(texts)
    tokenized = [text.split() for text in texts]
    ngrams = [
        tuple(tokens[i : i + width])
        for tokens in tokenized
        for i in range(len(tokens) - width + 1)
    ]
    fingerprints = words.fingerprints(words.window_starts(width), width).tolist()
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    assert len(set(zip(ngrams, fingerprints, strict=True))) == len(set(ngrams))
    assert len(set(fingerprints)) == len(set(ngrams))


def test_fingerprints_are_independent_of_other_texts_in_batch():
    text = b"a rather_long_word_of_many_bytes and more"
    assert np.array_equal(
        Words([text]).windows_of(0, 2), Words([b"x y", text]).windows_of(1, 2)
    )


def test_chunks_cover_all_texts_in_order():
    texts = ["a" * 30, None, "bb", "", "c" * 5, "d" * 9]
    chunks = list(text_chunks(pa.array(["skipped", *texts])[1:], max_bytes=8))
    assert len(chunks) > 1
    assert [text for _, chunk in chunks for text in chunk] == [
        (t or "").encode() for t in texts
    ]
