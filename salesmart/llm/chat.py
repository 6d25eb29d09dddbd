"""Format conversations as prefix trees, so that shared prefixes are trained on only once.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. The two special tokens take the ids
after the vocabulary. Conversations that begin with the same turns are merged into a tree with one
node per turn, laid out depth first. Position ids continue from each node's parent, and each node
lists the token intervals it may attend to: its ancestors and itself. Under that attention mask,
every path is equivalent to the conversation formatted on its own.

Sorting conversations by their turns gives the depth-first order. The sort is range partitioned and
trees are capped by a token budget, so even a prefix shared by a third of all conversations causes
no skew. A conversation with a unique first turn forms its own tree and skips the sort.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    isnull,
    length,
    lit,
    nullif,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from salesmart.llm.skew import with_group_values
from salesmart.llm.tasks import Batches, limit_batch_bytes, map_rows, sliced
from salesmart.llm.tokens import BATCH_BYTES, Encoder, broadcast_vocabulary, encoder_for
from salesmart.operators.joins import join_null_safe
from salesmart.operators.ordering import OrderedGroups
from salesmart.session import fixed_partition_count
from salesmart.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_TURN_OVERHEAD = len(TURN_START + TURN_END) + 2
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_MAX_TREE_CONVERSATIONS = 4096
_TREE_SCHEMA = """
    input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, parent: int, weight: int, attends: array<struct<start: int, end: int>>
    >>,
    conversations array<struct<conv_id: long, part: long, node: int>>
"""


def escape(text: str) -> str:
    """Escape special tokens in the text by adding a backslash between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class _EncodedTurn(NamedTuple):
    content: tuple[str, str]
    ids: np.ndarray
    loss: np.ndarray


class _PrefixTree:
    """A prefix tree built by inserting sorted conversations along its rightmost path."""

    def __init__(self) -> None:
        self._turns: list[_EncodedTurn] = []
        self._positions: list[np.ndarray] = []
        self._nodes: list[dict] = []
        self._path: list[int] = []
        self._conversations: list[dict] = []
        self._tokens = 0

    def _shared(self, turns: Sequence[_EncodedTurn]) -> int:
        matches = [
            self._turns[node].content == turn.content
            for node, turn in zip(self._path, turns)
        ]
        return [*matches, False].index(False)

    def accepts(self, turns: Sequence[_EncodedTurn], max_tokens: int) -> bool:
        prefix_len = self._shared(turns)
        new_tokens = sum(len(turn.ids) for turn in turns[prefix_len:])
        within_budget = new_tokens == 0 or self._tokens + new_tokens <= max_tokens
        return (
            prefix_len > 0
            and within_budget
            and len(self._conversations) < _MAX_TREE_CONVERSATIONS
        )

    def add(self, conversation: dict, turns: Sequence[_EncodedTurn]) -> None:
        del self._path[self._shared(turns) :]
        for turn in turns[len(self._path) :]:
            self._descend(turn)
        for node in self._path:
            self._nodes[node]["weight"] += 1
        self._conversations.append(conversation | {"node": self._path[-1]})

    def _descend(self, turn: _EncodedTurn) -> None:
        start = self._tokens
        end = self._tokens + len(turn.ids)
        parent = None
        position = 0
        intervals = [(start, end)]
        if self._path:
            parent = self._path[-1]
            position = self._positions[parent][-1] + 1
            *preceding, last = self._nodes[parent]["attends"]
            intervals = preceding + (
                [(last[0], end)] if last[1] == start else [last, (start, end)]
            )
        self._path.append(len(self._nodes))
        self._nodes.append(
            dict(start=start, end=end, parent=parent, weight=0, attends=intervals)
        )
        self._turns.append(turn)
        self._positions.append(
            np.arange(position, position + len(turn.ids), dtype=np.int32)
        )
        self._tokens = end

    def row(self) -> dict:
        return {
            "input_ids": np.concatenate([turn.ids for turn in self._turns]),
            "position_ids": np.concatenate(self._positions),
            "loss_mask": np.concatenate([turn.loss for turn in self._turns]),
            "nodes": self._nodes,
            "conversations": self._conversations,
        }


def _encode_turns(
    turns: pa.StructArray, encoder: Encoder, trained_role: str
) -> Iterator[_EncodedTurn]:
    roles = turns.field("role").to_pylist()
    texts = turns.field("text").to_pylist()
    headers = [f"{quote(role)}\n" for role in roles]
    bodies = map(escape, texts)
    ids, offsets = encoder.encode(pa.array(["\n", *headers, *bodies], pa.string()))
    newline_ids, *segments = np.split(ids, offsets[1:-1])
    for role, text, header_ids, body_ids in zip(
        roles, texts, segments, segments[len(roles) :]
    ):
        parts = [[encoder.size], header_ids, body_ids, [encoder.size + 1], newline_ids]
        loss_mask = np.repeat(
            [False, False, role == trained_role, False, False], [*map(len, parts)]
        )
        yield _EncodedTurn(
            (role, text), np.concatenate(parts).astype(np.int32), loss_mask
        )


def _with_part_numbers(
    df: DataFrame, conv_stats: DataFrame, part_bytes: int
) -> DataFrame:
    """Add a ``part`` number to turns of conversations over ``part_bytes``, and null to the rest."""
    df = df.withColumn("part", lit(None).cast("long"))
    oversized_ids = materialize(
        conv_stats.filter(col("total") > part_bytes).select("conv_id")
    )
    if oversized_ids.isEmpty():
        return df
    ordered_groups = OrderedGroups.of(
        join_null_safe(df, oversized_ids, ["conv_id"], "left_semi"),
        ["conv_id"],
        _TURN_ORDER,
    )
    cumulative_df = ordered_groups.running_sums(end=col("bytes")).rows
    split_df = cumulative_df.withColumn(
        "part", expr(f"(end - bytes) DIV {part_bytes:d}")
    )
    return join_null_safe(df, oversized_ids, ["conv_id"], "left_anti").union(
        split_df[df.columns]
    )


def _group_and_sort_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Collect ``turns`` into one row per conversation or ``part``; sort those sharing a prefix."""
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn_bytes = octet_length("role") + octet_length("text") + _TURN_OVERHEAD
    df = turns.select(
        col("conv_id").cast("long"),
        isnull("turn").alias("unnumbered"),
        "turn",
        role,
        text,
    ).withColumns({"bytes": turn_bytes.cast("long"), "hash": xxhash64("role", "text")})
    first_turn_hash = F.min(struct("unnumbered", "turn", "hash"))["hash"].alias(
        "opening"
    )
    conv_stats = materialize(
        df.groupBy("conv_id").agg(F.sum("bytes").alias("total"), first_turn_hash)
    )
    is_shared = col("alike") > 1
    prefix_counts = with_group_values(
        conv_stats, ["opening"], "conv_id", is_shared, alike=count("*")
    )
    shared_keys = materialize(
        prefix_counts.filter(is_shared).select(xxhash64("conv_id").alias("key"))
    )

    # xxhash64 skips nulls, so part 0 has the same key as its conversation. Using one key for both
    # the join and the aggregation needs only a single shuffle.
    join_key = xxhash64("conv_id", nullif("part", lit(0)))
    keyed_df = _with_part_numbers(df.drop("hash"), conv_stats, part_bytes).withColumn(
        "key", join_key
    )
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns")
    standalone_df, shared_prefix_df = (
        keyed_df.join(shared_keys, "key", how)
        .groupBy("key", "conv_id", "part")
        .agg(sorted_turns, F.sum("bytes").alias("bytes"))
        for how in ("left_anti", "left_semi")
    )
    path = transform("turns", lambda turn: xxhash64(turn.role, turn.text))
    sort_keys = ["path", "conv_id", "part"]
    return standalone_df.union(
        shared_prefix_df.withColumn("path", path)
        .repartitionByRange(fixed_partition_count(turns.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("path")
    )


def build_prefix_trees(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    trained_role: str = "assistant",
    tree_tokens: int = 32768,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Tokenize rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per prefix tree.

    ``input_ids``, ``position_ids`` and ``loss_mask`` have one entry per token; the mask selects
    only the text of ``trained_role``. Each entry in ``nodes`` holds its token interval, ``parent``,
    attention intervals (``attends``) and the number of conversations that share it (``weight``).
    Each entry in ``conversations`` references its last ``node``.

    Nothing is truncated: a tree exceeds ``tree_tokens`` only if a single conversation does.
    Conversations over ``part_bytes`` are split at turn boundaries, and each ``part`` is a separate
    path; ``part`` is null otherwise. Tree boundaries can vary between runs, but paths do not.

    Turns are ordered by number (nulls last), then by role and text; duplicates are kept. A null
    role or text is treated as empty, and all rows with a null ``conv_id`` form one conversation.
    """
    vocabulary = broadcast_vocabulary(turns.sparkSession, tokenizer_path)

    def build_partition_trees(batches: Batches) -> Iterator[dict]:
        tree = None
        for input_batch in batches:
            for batch in sliced(
                input_batch, input_batch["bytes"].to_numpy(), BATCH_BYTES
            ):
                encoder = encoder_for(vocabulary.value)
                turn_lists = batch["turns"]
                encoded_turns = _encode_turns(
                    turn_lists.flatten(), encoder, trained_role
                )
                conversations = batch.select(["conv_id", "part"]).to_pylist()
                for conversation, n_turns in zip(
                    conversations, turn_lists.value_lengths().to_pylist()
                ):
                    path = [next(encoded_turns) for _ in range(n_turns)]
                    if tree and not tree.accepts(path, tree_tokens):
                        yield tree.row()
                        tree = None
                    tree = tree or _PrefixTree()
                    tree.add(conversation, path)
        if tree:
            yield tree.row()

    return map_rows(
        _group_and_sort_conversations(turns, part_bytes),
        build_partition_trees,
        _TREE_SCHEMA,
    )


def _decode_path(ids: np.ndarray, loss_mask: np.ndarray, encoder: Encoder) -> dict:
    special_tokens = {encoder.size: TURN_START, encoder.size + 1: TURN_END}
    token_types = np.where(ids >= encoder.size, ids, loss_mask)
    starts = np.flatnonzero(np.diff(token_types, prepend=-1))
    runs = [
        special_tokens.get(run[0]) or encoder.decode(run)
        for run in np.split(ids, starts[1:])
    ]
    formatted = "".join(runs)
    return {
        "formatted": formatted,
        "turns": [
            (unquote(role), unescape(text))
            for role, text in _TURN_PATTERN.findall(formatted)
        ],
        "loss_text": "".join(
            unescape(run) for run, in_loss in zip(runs, loss_mask[starts]) if in_loss
        ),
    }


def decode_paths(trees: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each conversation from the tokens its last turn attends to, in position id order.

    Returns ``conv_id``, ``part``, the ``formatted`` text, the ``turns`` parsed from it, and the
    unescaped ``loss_text`` selected by the loss mask. Requires a lossless tokenizer, such as a
    byte-level one.
    """
    vocabulary = broadcast_vocabulary(trees.sparkSession, tokenizer_path)

    def decode_partition(batches: Batches) -> Iterator[dict]:
        for tree in (tree for batch in batches for tree in batch.to_struct_array()):
            encoder = encoder_for(vocabulary.value)
            ids, positions, loss_mask = (
                tree[name].values.to_numpy(zero_copy_only=False)
                for name in ("input_ids", "position_ids", "loss_mask")
            )
            for conversation in tree["conversations"].as_py():
                intervals = tree["nodes"][conversation["node"]]["attends"].as_py()
                indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in intervals]
                )
                indices = indices[np.argsort(positions[indices], kind="stable")]
                yield conversation | _decode_path(
                    ids[indices], loss_mask[indices], encoder
                )

    return map_rows(
        trees.select(
            "input_ids", "position_ids", "loss_mask", "nodes", "conversations"
        ),
        decode_partition,
        "conv_id long, part long, formatted string,"
        " turns array<struct<role: string, text: string>>, loss_text string",
    )


def _digest_parts(batches: Batches) -> Iterator[dict]:
    parts = (
        part
        for batch in limit_batch_bytes(batches, "turns")
        for part in batch.to_pylist()
    )
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in conv_parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        digests = {
            f"{name}_sha256": part[name] if part["part"] is None else hasher.hexdigest()
            for name, hasher in hashers.items()
        }
        yield {"conv_id": conv_id} | totals | digests


def digest_conversations(paths: DataFrame) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests to reconcile against the source.

    Takes the output of ``decode_paths``. ``turns_sha256`` covers each turn's role and text, each
    followed by a newline, and ``loss_sha256`` covers the text selected by the loss mask. Unsplit
    conversations are hashed before the shuffle; only split ones have their text shuffled, and their
    parts are hashed incrementally in order.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    texts = {"turns": array_join(lines, ""), "loss": col("loss_text")}
    parts = paths.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        length("loss_text").alias("loss_chars"),
        length("formatted").alias("formatted_chars"),
        *(
            when(isnull("part"), sha2(text, 256)).otherwise(text).alias(name)
            for name, text in texts.items()
        ),
    )
    return map_rows(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _digest_parts,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long",
    )
