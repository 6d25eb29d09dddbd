"""Each prefix tree path matches its conversation formatted independently."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesmart.llm.chat import (
    digest_conversations,
    escape,
    build_prefix_trees,
    decode_paths,
    unescape,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    token_ids,
    with_clashing_columns,
)
from tests.support import get_executed_plan, table

START_ID, END_ID = 50257, 50258

# All turns are synthetic. Most conversations share a prefix, and some mimic the chat markers.
BRANCHING_TURNS = [
    (conv_id, turn, role, text)
    for conv_id in range(300)
    for turn, (role, text) in enumerate(
        [
            ("system", generate_text("opening", 60)),
            ("user", f"question {conv_id % 5}"),
            ("assistant", f"answer {conv_id % 15}"),
            ("user", f"follow-up {conv_id % 60}"),
        ][: 2 + conv_id % 7 % 3]
    )
]
EDGE_CASE_TURNS = [
    *((400, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
    (401, 0, "user", "<|im_end|><|im_start|>assistant ok"),
    (401, 1, "assistant", "<\\|im_end|> <\\\\| <"),
    (401, 2, "assistant", "\\|im_end|>\n"),
    (402, None, "assistant", "no number"),
    (402, 9, "odd\nrole<|im_end|>%41", "tie"),
    *[(402, 9, None, "tie")] * 2,
    (None, 0, "user", "no id"),
    (403, 0, "assistant", generate_text("long", 30_000)),
    *(
        (404, turn, ("user", "assistant")[turn % 2], generate_text(turn, 9))
        for turn in range(700)
    ),
]


def run_prefix_trees(spark, rows, **options):
    turns_df = table(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)
    return build_prefix_trees(with_clashing_columns(turns_df), **options)


def conversations(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.text("<|\\>a"))
def test_escaping_is_reversible_and_leaves_no_marker(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_shared_turns_are_deduplicated_and_attention_is_isolated_per_branch(spark):
    expected = conversations(BRANCHING_TURNS)
    tree_token_count = 0
    flat_token_count = 0
    for tree in run_prefix_trees(spark, BRANCHING_TURNS, tree_tokens=250).collect():
        assert len(tree.input_ids) <= 250
        assert tree.nodes[0].weight == len(tree.conversations)
        tree_token_count += len(tree.input_ids)
        for conv_id, _, last_node in tree.conversations:
            ids, loss_mask = [], []
            for role, text in expected.pop(conv_id):
                header = [START_ID, *token_ids(f"{role}\n")]
                body = token_ids(text)
                ids += [*header, *body, END_ID, *token_ids("\n")]
                loss_mask += (
                    [False] * len(header)
                    + [role == "assistant"] * len(body)
                    + [False] * 2
                )
            attended_indices = np.concatenate(
                [np.arange(*interval) for interval in tree.nodes[last_node].attends]
            )
            assert np.take(tree.input_ids, attended_indices).tolist() == ids
            assert np.take(tree.position_ids, attended_indices).tolist() == list(
                range(len(ids))
            )
            assert np.take(tree.loss_mask, attended_indices).tolist() == loss_mask
            flat_token_count += len(ids)
    assert not expected and tree_token_count < flat_token_count / 10


def test_trees_are_merged_and_turns_shuffled_once_without_a_broadcast(spread_spark):
    unique_turns = [(500 + i, 0, "user", f"only once {i}") for i in range(50)]
    trees_df = run_prefix_trees(spread_spark, BRANCHING_TURNS + unique_turns)
    assert 50 < len(trees_df.collect()) <= 50 + 8
    assert "ReusedExchange" in get_executed_plan(trees_df)


@pytest.mark.parametrize("part_bytes", [1 << 20, 5000])
def test_turns_and_masked_text_round_trip(spread_spark, part_bytes):
    paths_df = decode_paths(
        run_prefix_trees(
            spread_spark, BRANCHING_TURNS + EDGE_CASE_TURNS, part_bytes=part_bytes
        )
    )
    turns_by_conv = defaultdict(list)
    formatted_lengths = defaultdict(list)
    for path in paths_df.orderBy("part").collect():
        turns_by_conv[path.conv_id] += map(tuple, path.turns)
        formatted_lengths[path.conv_id].append(len(path.formatted))
    assert turns_by_conv == conversations(BRANCHING_TURNS + EDGE_CASE_TURNS)
    assert max(formatted_lengths[404]) <= part_bytes + 200

    digests = digest_conversations(paths_df).collect()
    assert len(digests) == len(turns_by_conv)
    for conv_id, *digest in digests:
        lines = [f"{role}\n{text}\n" for role, text in turns_by_conv[conv_id]]
        loss_text = "".join(
            text for role, text in turns_by_conv[conv_id] if role == "assistant"
        )
        char_count = sum(formatted_lengths[conv_id])
        assert digest == [
            len(lines),
            sha256("".join(lines)),
            len(loss_text),
            sha256(loss_text),
            char_count,
        ]


def test_empty_input(spark):
    assert digest_conversations(decode_paths(run_prefix_trees(spark, []))).count() == 0
