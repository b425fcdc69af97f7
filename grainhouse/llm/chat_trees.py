"""Format conversations as prefix trees so that shared turns are computed only once during training.

A tree has one node per distinct prefix of turns. Its tokens are laid out depth-first in a single sequence.
Position ids count along the path from the root, and a token attends only to earlier tokens in its node's
attention intervals, which cover that path. Each conversation therefore has the same context as it would on its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bit_xor,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    min_by,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from grainhouse.llm.batches import Columns, map_batch_stream, split_stream_by_key
from grainhouse.llm.chat_template import ChatTemplate, Turn
from grainhouse.operators.skew import join_summary, repartition_for_fanout, with_offsets
from grainhouse.sources.scratch import materialize, staged

_NODE = "struct<parent:int,start:int,stop:int,n_conversations:int,attends:array<struct<start:int,stop:int>>>"
TREE_SCHEMA = (
    "tree_id bigint, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    f"nodes array<{_NODE}>, conversations array<struct<conv_id:bigint,last_node:int>>"
)
_DECODED_SCHEMA = "conv_id bigint, tree_id bigint, formatted string, turns array<struct<role:string,text:string>>, loss_text string"
_TREE_BATCH_SIZE = 64


def format_trees(
    conversations: DataFrame,
    template: ChatTemplate,
    max_tokens: int = 16_384,
    family_bytes: int = 256 << 10,
) -> DataFrame:
    """Merge turn rows (``conv_id``, ``turn``, ``role``, ``text``) into one row per prefix tree.

    A tree has equal-length ``input_ids``, ``position_ids`` and ``loss_mask`` arrays. Each entry in ``nodes`` has
    a ``parent`` (-1 for the root), a token range from ``start`` to ``stop``, its attention intervals in
    ``attends``, and ``n_conversations``, its loss weight. ``conversations`` maps each ``conv_id`` to its
    ``last_node``. The ``tree_id`` is the smallest ``conv_id`` in the tree.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Null roles and texts are treated as empty,
    duplicate rows are kept as separate turns, and rows with a null ``conv_id`` are dropped. When a tree would
    exceed ``max_tokens``, a new tree is started that repeats the shared prefix. A single conversation over the
    limit is never split.

    Conversations with a common prefix go to the same partition if they total at most ``family_bytes``. Larger
    groups are split on subsequent turns, so a common system prompt or a heavily duplicated conversation does not
    cause skew.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sortable_turn = struct(col("turn").isNull().alias("unnumbered"), "turn", role, text)
    turns = transform(
        sort_array(collect_list(sortable_turn)),
        lambda turn: turn.dropFields("unnumbered", "turn"),
    )
    valid_df = conversations.filter(col("conv_id").isNotNull())
    grouped_df = valid_df.groupBy(col("conv_id").cast("bigint").alias("conv_id")).agg(
        turns.alias("turns")
    )
    binned_df = repartition_for_fanout(
        grouped_df.join(_assign_bins(grouped_df, family_bytes), "conv_id"), "bin"
    ).sortWithinPartitions("bin")
    return map_batch_stream(
        binned_df,
        partial(_build_trees, template=template, max_tokens=max_tokens),
        TREE_SCHEMA,
    )


def read_conversations(trees_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each conversation from the tokens that its last node attends to, ordered by position id.

    The output columns are ``conv_id``, ``tree_id``, the ``formatted`` text, the ``turns`` parsed from it, and
    ``loss_text``, the unescaped text selected by the loss mask.
    """
    return map_batch_stream(
        trees_df, partial(_read_trees, template=template), _DECODED_SCHEMA
    )


@staged
def _assign_bins(conversations: DataFrame, family_bytes: int) -> DataFrame:
    """Assign a ``bin`` to each ``conv_id``.

    Conversations are grouped by the shortest prefix whose group fits in ``family_bytes``, and sibling groups are
    packed into bins together.
    """
    turn_hashes = transform("turns", lambda turn, position: xxhash64(position, turn))
    size_bytes = aggregate(
        "turns",
        lit(0).cast("bigint"),
        lambda acc, turn: acc + octet_length(turn["text"]) + 16,
    )
    # Append a hash of conv_id so that even duplicate conversations can be split across bins.
    paths_df = conversations.select(
        "conv_id",
        size_bytes.alias("size"),
        array_append(turn_hashes, xxhash64("conv_id")).alias("steps"),
    )
    prefixes_df = materialize(
        paths_df.select(
            "conv_id",
            "size",
            size("steps").alias("length"),
            posexplode("steps").alias("depth", "step"),
        )
        .withColumn(
            "prefix",
            bit_xor("step").over(Window.partitionBy("conv_id").orderBy("depth")),
        )
        .withColumn("parent", col("prefix").bitwiseXOR(col("step")))
    )
    weighted_df = join_summary(
        prefixes_df,
        prefixes_df.groupBy("prefix").agg(F.sum("size").alias("weight")),
        ["prefix"],
    )
    eligible_df = weighted_df.filter(
        (col("weight") <= family_bytes) | (col("depth") == col("length") - 1)
    )
    members_df = materialize(
        eligible_df.groupBy("conv_id").agg(
            *(
                min_by(name, "depth").alias(name)
                for name in ("parent", "prefix", "weight")
            )
        )
    )
    groups_df = with_offsets(
        members_df.select("parent", "prefix", "weight").distinct(),
        ["parent"],
        ["prefix"],
        "weight",
    )
    bins_df = groups_df.select(
        "parent",
        "prefix",
        xxhash64("parent", expr(f"offset DIV {family_bytes}")).alias("bin"),
    )
    return members_df.join(bins_df, ["parent", "prefix"]).select("conv_id", "bin")


class _PrefixTree:
    """A prefix tree built depth-first. Conversations must be added in sorted order."""

    def __init__(self) -> None:
        self.size = 0
        self._nodes = []
        self._ids = []
        self._positions = []
        self._masks = []
        self._conversations = []
        self._path: list[int] = []

    def add(
        self,
        conv_id: int,
        encoded_turns: Sequence[tuple[np.ndarray, np.ndarray]],
        prefix_length: int,
    ) -> None:
        """Add a conversation that shares its first ``prefix_length`` turns with the previously added one."""
        del self._path[prefix_length:]
        for token_ids, loss_mask in encoded_turns[prefix_length:]:
            self._add_node(token_ids, loss_mask)
        for node_idx in self._path:
            self._nodes[node_idx]["n_conversations"] += 1
        self._conversations.append((conv_id, self._path[-1]))

    def row(self) -> Columns:
        """Return the tree as a row matching ``TREE_SCHEMA``."""
        return {
            "tree_id": min(self._conversations)[0],
            "input_ids": np.concatenate(self._ids),
            "position_ids": np.concatenate(self._positions),
            "loss_mask": np.concatenate(self._masks),
            "nodes": self._nodes,
            "conversations": self._conversations,
        }

    def _add_node(self, token_ids: np.ndarray, loss_mask: np.ndarray) -> None:
        parent = self._path[-1] if self._path else -1
        start = self.size
        stop = self.size + len(token_ids)
        intervals = list(self._nodes[parent]["attends"]) if self._path else []
        start_position = sum(end - begin for begin, end in intervals)
        intervals.append(
            (
                (
                    intervals.pop()[0]
                    if intervals and intervals[-1][1] == start
                    else start
                ),
                stop,
            )
        )

        self._path.append(len(self._nodes))
        self._nodes.append(
            {
                "parent": parent,
                "start": start,
                "stop": stop,
                "n_conversations": 0,
                "attends": intervals,
            }
        )
        self._ids.append(token_ids)
        self._masks.append(loss_mask)
        self._positions.append(
            np.arange(start_position, start_position + len(token_ids), dtype=np.int32)
        )
        self.size = stop


def _build_trees(
    stream: Iterator[pa.RecordBatch], template: ChatTemplate, max_tokens: int
) -> Iterator[Columns]:
    for _, batches in split_stream_by_key(stream, "bin"):
        rows = (row for batch in batches for row in batch.to_pylist())
        sorted_conversations = sorted(
            ([(turn["role"], turn["text"]) for turn in row["turns"]], row["conv_id"])
            for row in rows
        )
        trees, previous_turns, encoded_turns = [], [], []
        for turns, conv_id in sorted_conversations:
            prefix_length = _common_prefix_length(previous_turns, turns)
            encoded_turns[prefix_length:] = map(template.encode, turns[prefix_length:])
            n_new_tokens = sum(
                len(token_ids) for token_ids, _ in encoded_turns[prefix_length:]
            )
            if not prefix_length or (
                n_new_tokens and trees[-1].size + n_new_tokens > max_tokens
            ):
                trees.append(_PrefixTree())
                prefix_length = 0
            trees[-1].add(conv_id, encoded_turns, prefix_length)
            previous_turns = turns
        yield _rows_to_columns([tree.row() for tree in trees])


def _common_prefix_length(left: Sequence[Turn], right: Sequence[Turn]) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def _read_trees(
    stream: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[Columns]:
    for batch in stream:
        for start in range(0, len(batch), _TREE_BATCH_SIZE):
            trees = batch[start : start + _TREE_BATCH_SIZE].to_struct_array()
            yield _rows_to_columns(
                [row for tree in trees for row in _read_tree(tree, template)]
            )


def _read_tree(tree: pa.StructScalar, template: ChatTemplate) -> Iterator[Columns]:
    field_names = ("input_ids", "position_ids", "loss_mask")
    input_ids, position_ids, loss_mask = (
        tree[name].values.to_numpy(zero_copy_only=False) for name in field_names
    )
    for conversation in tree["conversations"].as_py():
        intervals = tree["nodes"][conversation["last_node"]]["attends"].as_py()
        token_idx = np.concatenate(
            [np.arange(interval["start"], interval["stop"]) for interval in intervals]
        )
        token_idx = token_idx[np.argsort(position_ids[token_idx], kind="stable")]
        formatted_text = template.decode(input_ids[token_idx])
        loss_token_ids = input_ids[token_idx[loss_mask[token_idx]]]
        yield {
            "conv_id": conversation["conv_id"],
            "tree_id": tree["tree_id"].as_py(),
            "formatted": formatted_text,
            "turns": template.parse(formatted_text),
            "loss_text": template.unescape(
                template.decode(
                    loss_token_ids[loss_token_ids < template.tokenizer.size]
                )
            ),
        }


def _rows_to_columns(rows: Sequence[Columns]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}
