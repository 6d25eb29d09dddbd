"""Tests that batch tokenization matches a regular expression applied to each text."""

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.words import Words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbéÉ日7 _.\n\x00😀", max_size=12), max_size=6))
def test_offsets_and_hashes_match_regex_tokenization(texts):
    words = Words(texts)
    matches = [
        m for text in texts for m in regex.finditer(r"[\p{L}\p{N}]+", text or "")
    ]
    text_offsets = words.text_starts[words.text_numbers]
    assert list(zip(words.starts - text_offsets, words.ends - text_offsets)) == [
        m.span() for m in matches
    ]

    lowercase_words = [match[0].lower() for match in matches]
    assert words.hashes.tolist() == [
        Words([word]).hashes[0] for word in lowercase_words
    ]
    assert len(np.unique(words.hashes)) == len(set(lowercase_words))
