"""Test that vectorized word splitting and hashing match a naive implementation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_words
from tillstream.llm.arrays import chunk_batches
from tillstream.llm.words import ngram_hashes, split_alphanumeric, split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\x0b\x1c\x00\xa0漢", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_hashes_match_regex_reference(texts):
    words = split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    flat_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flat_words
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    base = "x" * 8 + "a" * 8 + "b" * 8
    variants = [base, "x" * 8 + "b" * 8 + "a" * 8, base + "\x00"]
    variants += [base[:i] + "z" + base[i + 1 :] for i in range(len(base))]
    assert len(set(split_on_whitespace(pa.array(variants)).hashes())) == len(variants)


def test_split_alphanumeric_lowercases_and_drops_punctuation():
    words = split_alphanumeric(pa.array(["«Élan», “QUOTED”—it's\xa042!"]))
    assert words.strings().to_pylist() == ["élan", "quoted", "it", "s", "42"]


def test_ngram_hashes_depend_on_word_order():
    ngrams = ngram_hashes(np.array([1, 2, 1, 2], np.uint64), 2)
    assert ngrams[0] == ngrams[2] != ngrams[1]
    assert len(ngram_hashes(np.array([1], np.uint64), 3)) == 0


def test_chunk_batches_splits_on_row_boundaries():
    texts = ["a" * 7, None, "b" * 30, "", "c", "d" * 9]
    chunks = list(chunk_batches([pa.record_batch({"text": texts})], size=10))
    assert len(chunks) > 1
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
