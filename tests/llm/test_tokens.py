"""Word-by-word encoding produces the same token IDs as tokenizing the full text."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm import tokens
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, tokenizer

FRAGMENTS = [*"ab.,'sZ9 \n\t\r\xa0\x85 é日😀", "  ", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokenizer().to_str())


def assert_same_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5)
)
def test_encodes_any_mix_of_whitespace_and_punctuation(encoder, texts):
    assert_same_ids(encoder, texts)


def test_word_cache_eviction_does_not_change_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 200)
    for seed in range(3):
        assert_same_ids(encoder, [generate_text(seed, 5000), *EDGE_CASE_TEXTS])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_decode_matches_tokenizer_for_every_id(name):
    encoder = tokens.Encoder(tokenizer(name).to_str())
    ids = np.random.default_rng(0).permutation(encoder.size)
    assert encoder.decode(ids) == encoder.tokenizer.decode(
        ids.tolist(), skip_special_tokens=False
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    assert_same_ids(
        tokens.Encoder(tokenizer("word_bpe_49k.json").to_str()), EDGE_CASE_TEXTS
    )
