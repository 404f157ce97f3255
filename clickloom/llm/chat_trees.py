"""Pack conversations into prefix trees so that shared leading turns are tokenized once.

Sorting conversations by their turns puts them in depth-first order, so each one only has to be
compared with the previous one. The sorted conversations are split into training sequences with a
bounded number of tokens, excluding the shared prefix. A very common prefix is therefore spread
across many tasks and repeated once per sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays, chat_template
from clickloom.llm.chat_template import ASSISTANT_ROLE, MARKERS, ChatTemplate
from clickloom.llm.corpus import Batches, map_batches
from clickloom.llm.vocabulary import Vocabulary

_CONVERSATIONS_PER_CHUNK = 500
_TREE_SCHEMA = """tree_id long, ids array<int>, position_ids array<int>, loss_weights array<int>,
    nodes array<struct<start: long, end: long, attends: array<struct<start: long, end: long>>>>,
    conversations array<struct<conv_id: long, node: long>>"""
_CONVERSATION_SCHEMA = """conv_id long, turns array<struct<role: string, text: string>>, formatted string,
    loss_text string"""

Turn = tuple[str, str]


@dataclass
class _Node:
    turn: Turn
    ids: np.ndarray
    learned: np.ndarray
    start: int
    position: int
    attends: list[dict[str, int]]
    conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def path_intervals(self) -> list[dict[str, int]]:
        """Return the merged token intervals its children attend to: its ancestors and itself."""
        if self.attends and self.attends[-1]["end"] == self.start:
            return [
                *self.attends[:-1],
                {"start": self.attends[-1]["start"], "end": self.end},
            ]
        return [*self.attends, {"start": self.start, "end": self.end}]


@dataclass
class _Tree:
    nodes: list[_Node] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    leaves: list[dict[str, int]] = field(default_factory=list)

    @property
    def size(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def shared_turns(self, turns: list[Turn]) -> int:
        matches = [
            self.nodes[node_id].turn == turn for node_id, turn in zip(self.path, turns)
        ]
        return [*matches, False].index(False)

    def add(
        self, conv_id: int, turns: list[Turn], tokens_by_turn: dict[Turn, tuple]
    ) -> None:
        del self.path[self.shared_turns(turns) :]
        for turn in turns[len(self.path) :]:
            parent = self.nodes[self.path[-1]] if self.path else None
            position = parent.position + len(parent.ids) if parent else 0
            attention_intervals = parent.path_intervals() if parent else []
            self.path.append(len(self.nodes))
            self.nodes.append(
                _Node(
                    turn,
                    *tokens_by_turn[turn],
                    self.size,
                    position,
                    attention_intervals
                )
            )
        for node_id in self.path:
            self.nodes[node_id].conversations += 1
        self.leaves.append({"conv_id": conv_id, "node": self.path[-1]})

    def row(self) -> pa.RecordBatch:
        def to_token_column(values: Iterator[np.ndarray]) -> list[np.ndarray]:
            return [np.concatenate(list(values)).astype(np.int32)]

        interval_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        node_type = pa.struct([*interval_type, ("attends", pa.list_(interval_type))])
        nodes = [
            {"start": n.start, "end": n.end, "attends": n.attends} for n in self.nodes
        ]
        return pa.record_batch(
            {
                "tree_id": [min(leaf["conv_id"] for leaf in self.leaves)],
                "ids": to_token_column(n.ids for n in self.nodes),
                "position_ids": to_token_column(
                    n.position + np.arange(len(n.ids)) for n in self.nodes
                ),
                "loss_weights": to_token_column(
                    n.conversations * n.learned for n in self.nodes
                ),
                "nodes": pa.array([nodes], pa.list_(node_type)),
                "conversations": [self.leaves],
            }
        )


def _tokenize_turns(
    turns: set[Turn], vocabulary: Vocabulary
) -> dict[Turn, tuple[np.ndarray, np.ndarray]]:
    """Return the token ids and loss mask of each turn."""
    template = ChatTemplate(vocabulary.special_tokens)
    parts_by_turn = {turn: template.parts(*turn) for turn in turns}
    contents = [text for parts in parts_by_turn.values() for text in parts[1::2]]
    ids, offsets = vocabulary.encoder().encode(pa.array(contents, pa.string()))
    encoded_texts = iter(np.split(ids, offsets[1:-1]))
    tokens_by_turn = {}
    for turn, parts in parts_by_turn.items():
        segments = [
            next(encoded_texts) if i % 2 else [vocabulary.size + MARKERS.index(part)]
            for i, part in enumerate(parts)
        ]
        loss_mask = np.zeros(sum(map(len, segments)), bool)
        loss_mask[-1 - len(segments[-2]) : -1] = turn[0] == ASSISTANT_ROLE
        tokens_by_turn[turn] = np.concatenate(segments), loss_mask
    return tokens_by_turn


def _build_tree_batches(
    vocabulary: Vocabulary, max_tokens: int, max_conversations: int, batches: Batches
) -> Batches:
    tree = _Tree()
    for batch in batches:
        for start in range(0, batch.num_rows, _CONVERSATIONS_PER_CHUNK):
            conversations = {
                row["conv_id"]: [(turn["role"], turn["text"]) for turn in row["turns"]]
                for row in batch.slice(start, _CONVERSATIONS_PER_CHUNK).to_pylist()
            }
            tokens_by_turn = _tokenize_turns(
                set().union(*conversations.values()), vocabulary
            )
            for conv_id, turns in conversations.items():
                turn_lengths = [len(tokens_by_turn[turn][0]) for turn in turns]
                prefix_turns = tree.shared_turns(turns)
                prefix_tokens = sum(turn_lengths[:prefix_turns])
                new_tokens = sum(turn_lengths[prefix_turns:])
                # Exclude the shared prefix from the limit, since a new sequence would repeat it.
                exceeds_limit = (
                    tree.leaves
                    and new_tokens
                    and tree.size - prefix_tokens + new_tokens > max_tokens
                )
                if exceeds_limit or len(tree.leaves) == max_conversations:
                    yield tree.row()
                    tree = _Tree()
                tree.add(conv_id, turns, tokens_by_turn)
    if tree.leaves:
        yield tree.row()


def build_trees(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int = 8192,
    max_conversations: int = 4096,
) -> DataFrame:
    """Build training sequences from rows of `conv_id`, `turn`, `role` and `text`.

    `ids` holds the tokens of a sequence's turns in depth-first order; a marker's id is the
    vocabulary size plus its index in `MARKERS`. `position_ids` are relative to the start of each
    conversation. `loss_weights` is the number of conversations sharing the token for assistant
    text, and 0 elsewhere. Each entry in `nodes` is a turn, which attends causally to itself and to
    the ancestor intervals in `attends`. `conversations` maps each conversation to its last node,
    and `tree_id` is the smallest `conv_id` in the sequence.

    A conversation is added to a sequence if the result has at most `max_tokens` tokens excluding
    their shared prefix, so prefixes of any length are merged. Longer conversations are never split.
    A null role or text is treated as empty. Rows are ordered by `turn`, nulls last, then by role
    and text; duplicate rows become repeated turns. Rows with a null `conv_id` and extra columns are
    ignored. Empty input returns no rows.
    """
    if not vocabulary.lossless:
        raise ValueError(
            "conversations need a byte-level tokenizer, which loses no text"
        )
    role_col, text_col = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.isnull("turn").alias("last"), "turn", role_col, text_col)
        )
    )
    conversations_df = (
        turns_df.filter(F.col("conv_id").isNotNull())
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(sorted_turns.alias("turns"))
        .withColumn(
            "path", F.transform("turns", lambda turn: F.xxhash64(turn.role, turn.text))
        )
    )
    partitioned_df = conversations_df.repartitionByRange("path", "conv_id")
    depth_first_df = partitioned_df.sortWithinPartitions("path", "conv_id").drop("path")
    return map_batches(
        depth_first_df,
        partial(_build_tree_batches, vocabulary, max_tokens, max_conversations),
        _TREE_SCHEMA,
    )


def _decode_trees(vocabulary: Vocabulary, batches: Batches) -> Batches:
    pieces = None
    for batch in batches:
        if pieces is None:
            pieces_by_id = vocabulary.pieces()
            piece_bytes = [
                *map(pieces_by_id.get, range(vocabulary.size)),
                *map(str.encode, MARKERS),
            ]
            pieces = pa.array(piece_bytes, pa.binary())

        def decode_ids(ids: np.ndarray) -> str:
            return arrays.get_binary_buffers(pieces.take(ids))[0].tobytes().decode()

        for row_index in range(batch.num_rows):
            ids, weights = (
                batch[name][row_index].values.to_numpy()
                for name in ("ids", "loss_weights")
            )
            leaves, decoded_by_node = batch["conversations"][row_index].as_py(), {}
            for node_id in {leaf["node"] for leaf in leaves}:
                node = batch["nodes"][row_index][node_id].as_py()
                attended = np.concatenate(
                    [
                        np.arange(span["start"], span["end"])
                        for span in (*node["attends"], node)
                    ]
                )
                formatted = decode_ids(ids[attended])
                decoded_by_node[node_id] = {
                    "turns": [
                        {"role": r, "text": t}
                        for r, t in chat_template.parse_conversation(formatted)
                    ],
                    "formatted": formatted,
                    "loss_text": chat_template.unescape(
                        decode_ids(ids[attended[weights[attended] > 0]])
                    ),
                }
            for start in range(0, len(leaves), _CONVERSATIONS_PER_CHUNK):
                chunk = leaves[start : start + _CONVERSATIONS_PER_CHUNK]
                rows = [
                    {"conv_id": leaf["conv_id"], **decoded_by_node[leaf["node"]]}
                    for leaf in chunk
                ]
                yield pa.RecordBatch.from_pylist(rows)


def read_conversations(trees_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each conversation as the model sees it, from the tokens its last turn attends to.

    Returns `conv_id`, `turns`, the `formatted` text, and `loss_text`, the unescaped text selected
    by the loss mask.
    """
    projected_df = trees_df.select("ids", "loss_weights", "nodes", "conversations")
    return map_batches(
        projected_df, partial(_decode_trees, vocabulary), _CONVERSATION_SCHEMA
    )
