"""Synthetic text and helpers for testing the training-data operators."""

import os
import random
from functools import cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tests.support import table

# Synthetic vocabulary: short function words, plus longer words built from these syllables.
FUNCTION_WORDS = ["a", "of", "to", "in", "the", "and", "it", "is"]
SYLLABLES = ["ba", "de", "ki", "lo", "mu", "na", "pe", "ri", "so", "tu", "vé", "zö"]

# Synthetic edge cases for tokenization, splitting and escaping.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "nul\x00 and   and \xa0 \xa0 and\x85\n\n  end ",
    "日本語のテキスト。 😀😀 İstanbul straße",
    "it's <|endoftext|> they'll,  say.\n'd",
    "?!... ###",
]


def word(rng):
    if rng.random() < 0.35:
        return rng.choice(FUNCTION_WORDS)
    return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))


def generate_text(seed, num_words):
    """Generate synthetic sentences with ``num_words`` words in total."""
    rng = random.Random(seed)
    parts = []
    at_boundary = True
    for i in range(num_words):
        part = word(rng).capitalize() if at_boundary else word(rng)
        at_boundary = i == num_words - 1 or rng.random() < 0.09
        parts.append(part + ("." if at_boundary else "," * (rng.random() < 0.05)))
    return " ".join(parts)


def replace_random_words(text, num_edits, seed):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = """row node key size count length start piece ids name value slice part path bytes block
        bucket chunk component score spans kept copies weight content payload text_key _salt a.b"""
    existing = set(df.columns)
    return df.selectExpr(
        "*", *(f"'x' `{name}`" for name in names.split() if name not in existing)
    )


def documents(spark, rows, num_partitions=3):
    """Create a repartitioned DataFrame of ``doc_id`` and ``text``, plus clashing extra columns."""
    df = table(spark, "doc_id long, text string", list(rows))
    return with_clashing_columns(df.repartition(num_partitions))


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


def token_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(buffer, dtype="<u4"):
    return np.frombuffer(buffer, dtype).tolist()


def reference_components(num_nodes, edges):
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their connected component."""
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]
