"""Test that token counts match the Unigram tokenizer from the `tokenizers` library."""

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from tests.llm.corpora import EDGE_CASE_ROWS
from tillstream.llm import queries, tables
from tillstream.llm.subwords import (
    UnigramVocabulary,
    read_unigram_vocabulary,
    tokenizer_file,
)
from tillstream.llm.token_counts import TokenCounter, count_tokens

MODEL = "piece_bpe_32k.model"


def load_reference_tokenizer(vocabulary):
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    min_score = min(vocabulary.scores.values())
    pieces = [
        *((piece, min_score) for piece in special_tokens),
        *vocabulary.scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    steps = [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    tokenizer.normalizer = normalizers.Sequence(steps)
    return tokenizer


@pytest.fixture(scope="module")
def published():
    return read_unigram_vocabulary(tokenizer_file(MODEL))


def test_parsed_vocabulary_matches_sentencepiece(published):
    model = sentencepiece.SentencePieceProcessor(model_file=str(tokenizer_file(MODEL)))
    special_checks = model.is_control, model.is_unknown, model.is_byte
    normal_ids = [
        n for n in range(len(model)) if not any(check(n) for check in special_checks)
    ]
    assert published.scores == {
        model.id_to_piece(n): model.get_score(n) for n in normal_ids
    }
    assert published.byte_fallback


def test_reads_saved_unigram_tokenizer_and_rejects_other_types(tmp_path):
    load_reference_tokenizer(UnigramVocabulary({"a": -1.0}, True)).save(
        str(tmp_path / "saved.json")
    )
    assert read_unigram_vocabulary(tmp_path / "saved.json").scores["a"] == -1.0
    with pytest.raises(ValueError):
        read_unigram_vocabulary(tokenizer_file("byte_bpe_50k.json"))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.booleans(),
    st.text("aabbé  ▁漢", max_size=20),
)
def test_ties_and_unknown_characters_match_reference(scores, byte_fallback, text):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert TokenCounter(vocabulary).count(text) == len(
        load_reference_tokenizer(vocabulary).encode(text)
    )


def test_literal_metaspace_merges_with_adjacent_spaces():
    assert (
        TokenCounter(UnigramVocabulary({"▁": -1.0, "▁▁▁": -1.0}, False)).count("a ▁ ")
        == 3
    )


def test_tie_break_prefers_longest_final_piece_over_fewer_tokens():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
    assert TokenCounter(UnigramVocabulary(scores)).count("abc") == 3


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, published):
    tokenizer = load_reference_tokenizer(published)
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    assert count_tokens(odd_docs, published).collect() == expected
    assert count_tokens(no_docs, published).isEmpty()


def test_query_matches_reference_on_every_document(spark, data_dir, published):
    docs = tables.documents(spark, data_dir).collect()
    encoded = load_reference_tokenizer(published).encode_batch(
        [doc.text for doc in docs]
    )
    actual = dict(
        queries.unigram_token_counts(spark, data_dir).drop("n_bytes").collect()
    )
    assert actual == {doc.doc_id: len(tokens) for doc, tokens in zip(docs, encoded)}
