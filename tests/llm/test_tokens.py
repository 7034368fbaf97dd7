"""Tests that batched word splitting and tokenization match per-text processing."""

import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_edge_case_rows, get_token_ids
from tillworks.llm import queries, tokens
from tillworks.llm.words import split_words

SPACING_CHARS = " \t\n\r\x0b\x0c\x1c\x85  ́"
TEXTS = st.lists(
    st.text(st.sampled_from(SPACING_CHARS + "aB's1.^Σ") | st.characters(codec="utf-8"))
)


def definition(vocabulary: str) -> str:
    return Path(tokens.resolve_tokenizer_path(vocabulary)).read_text(encoding="utf-8")


def assert_encodes(encoder: tokens.Encoder, texts: list[str], vocabulary: str) -> None:
    token_ids = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    assert [token_ids.row(i).tolist() for i in range(len(texts))] == [
        [*get_token_ids(text, vocabulary), 7] for text in texts
    ]


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(definition(queries.TOKENIZER_FILE))


@settings(deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    assert_encodes(encoder, texts, queries.TOKENIZER_FILE)


@pytest.mark.parametrize("vocabulary", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoding_handles_full_cache_and_whitespace_preserving_vocabulary(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 50)
    encoder = tokens.Encoder(definition(vocabulary))
    for _ in range(2):
        assert_encodes(
            encoder, [text or "" for _, text in make_edge_case_rows()], vocabulary
        )


def test_split_words_returns_normalized_alphanumeric_runs():
    texts = ["", " ", "--", "It's ＡＢ,c ÉTÉ été 4x4!", "a a\nA."]
    vocabulary, word_ids = split_words(pa.array(texts))
    assert [
        vocabulary.take(word_ids.row(i)).to_pylist() for i in range(len(texts))
    ] == [
        regex.findall(
            r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFKD", text).lower()
        )
        for text in texts
    ]
