"""Encode and decode token ids with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, decoders

from salesmart.llm.arrays import (
    to_binary_column,
    counts_to_offsets,
    concat_ranges,
    unpack_column,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
BATCH_BYTES = 2 << 20

# Size limit of the per-process word-to-ids cache, in bytes of cached words.
_REMEMBERED_BYTES = 10 << 20
_WORDS_PER_CALL = 2048


def broadcast_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Broadcast[str]:
    """Broadcast a tokenizer file to the executors. Defaults to the one in ``$TOKENIZER_DIR``."""
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
    )
    return spark.sparkContext.broadcast(file.read_text("utf-8"))


class Encoder:
    """Encodes batches of texts, producing the same ids as tokenizing each text individually.

    A byte-level tokenizer never merges across word boundaries. Texts are therefore split into
    words and each distinct word is tokenized once, which is several times faster. Other kinds of
    tokenizer receive the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = max(self.tokenizer.get_vocab().values()) + 1
        self._by_word = _splits_at_word_boundaries(json.loads(tokenizer_json))
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int32)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Appends ``end_id`` to each text if given."""
        data, text_offsets = unpack_column(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_column(data, word_offsets).dictionary_encode()

        cache_indices = self._entries_of(words.dictionary)
        starts = self._bounds[cache_indices]
        ends = self._bounds[cache_indices + 1]
        counts = (ends - starts)[words.indices]
        ids = self._ids[concat_ranges(starts[words.indices], counts)]
        offsets = counts_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, using a lookup table for byte-level tokenizers."""
        if self._token_bytes is None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return b"".join(self._token_bytes[ids].tolist()).decode(errors="replace")

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        if not isinstance(self.tokenizer.decoder, decoders.ByteLevel):
            return None
        char_to_byte = _byte_alphabet()
        table = np.full(self.size, b"", object)
        for token, token_id in self.tokenizer.get_vocab().items():
            byte_values = [*map(char_to_byte.get, token)]
            table[token_id] = (
                token.encode() if None in byte_values else bytes(byte_values)
            )
        return table

    def _entries_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any words that are missing."""
        # Frequent words tend to be cached first, so evict the newest entries.
        num_retained = (
            np.searchsorted(unpack_column(self._words)[1], _REMEMBERED_BYTES, "right")
            - 1
        )
        positions = pc.index_in(self._words[:num_retained], value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions.drop_null()] = pc.indices_nonzero(positions.is_valid())

        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = num_retained + np.arange(len(new_words))
        ids, ends = array("I"), array("i")
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            texts = (
                new_words[start : start + _WORDS_PER_CALL].cast(pa.string()).to_pylist()
            )
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                ends.append(len(ids))
        self._words = pa.concat_arrays([self._words[:num_retained], new_words])
        self._ids = np.append(self._ids[: self._bounds[num_retained]], ids)
        self._bounds = np.append(
            self._bounds[: num_retained + 1],
            self._bounds[num_retained] + np.array(ends),
        )
        pa.default_memory_pool().release_unused()
        return cache_indices


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level characters to bytes: visible Latin-1 as is, the rest from U+0100 onward."""
    visible = [byte for byte in range(0x21, 256) if chr(byte).isprintable()]
    remapped = enumerate(sorted(set(range(256)).difference(visible)), start=256)
    return {chr(byte): byte for byte in visible} | {
        chr(code): byte for code, byte in remapped
    }


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a byte-level tokenizer always splits.

    These lie between a visible character and a space or line feed, and between a lowercase ASCII
    letter and a period or comma. Two-byte characters from U+00C0 onward are never whitespace.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_whitespace[1:]) | (
        is_lowercase[:-1] & is_punctuation[1:]
    )
    return is_boundary
