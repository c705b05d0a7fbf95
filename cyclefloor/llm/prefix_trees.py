"""Pack conversations into prefix trees, so that shared leading turns are stored only once.

Each tree is one training sequence. Its nodes are turns, laid out in depth-first order. A token's
position id is its offset within the conversations that contain it. It attends to its ancestors'
token intervals and, causally, to its own turn. A model therefore computes the same outputs as it
would for each conversation separately.

Sorting conversations by their turns gives the depth-first order of a single global tree. Spark
range-partitions that order, so a system prompt shared by most conversations does not cause skew,
and each task splits its partition into trees of bounded size.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cyclefloor.llm import chat_template
from cyclefloor.llm.arrays import concat_ranges
from cyclefloor.llm.chat_tokenizer import load_chat_tokenizer
from cyclefloor.llm.frames import column_type
from cyclefloor.llm.tokenizing import read_tokenizer
from cyclefloor.workspace import materialize

TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, stop: int, n_conversations: int, ancestors: array<array<int>>>>,
    members array<struct<conv_id: {id_type}, last_node: int>>
"""
TREES_PER_BATCH = 64

Turn = tuple[str, str]


@dataclass(frozen=True)
class TreeLayout:
    """Size limits and loss masking settings for prefix trees.

    A new tree is started when the current one would exceed ``max_tokens`` or ``max_conversations``.
    A conversation longer than ``max_tokens`` is not split and gets its own tree. The loss mask
    covers the text of turns in ``learned_roles``, excluding the turn delimiters.
    """

    max_tokens: int = 8192
    max_conversations: int = 4096
    learned_roles: Collection[str] = ("assistant",)


def build_prefix_trees(
    turns: DataFrame, tokenizer_file: str, layout: TreeLayout = TreeLayout()
) -> DataFrame:
    """Build one row per prefix tree from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each tree has aligned ``token_ids``, ``position_ids`` and ``loss_mask`` arrays. Each entry in
    ``nodes`` holds its ``start`` and ``stop`` offsets, the ``[start, stop)`` intervals of its
    ``ancestors``, and ``n_conversations``, the number of conversations that share it, to be used as
    its loss weight. ``members`` maps each conversation to its last node. The tokenizer, either a
    ``tokenizers`` file or a ``tiktoken`` rank file, must be lossless (e.g. byte-level). The two
    turn delimiter tokens are added if missing.

    Rows are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input gives empty output. Tree boundaries
    depend on the partitioning, but each conversation's attention context and loss targets do not.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", role, text))
    )
    conversations = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    path = transform("turns", lambda turn: xxhash64(turn["role"], turn["text"]))
    paths_df = conversations.select(
        "conv_id", "turns.role", "turns.text", path.alias("path")
    )
    # Materialize so the first shuffle is freed before the sort and not recomputed for its sampling.
    paths_df = materialize(paths_df, "conversations")

    schema = StructType.fromDDL(
        TREE_SCHEMA.format(id_type=column_type(turns, "conv_id"))
    )
    build_fn = partial(
        _build_tree_batches,
        read_tokenizer(tokenizer_file),
        layout,
        to_arrow_schema(schema),
    )
    return paths_df.orderBy("path", "conv_id").drop("path").mapInArrow(build_fn, schema)


def unfold_conversations(trees: DataFrame, tokenizer_file: str) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from that text, and
    ``loss_text``, the unescaped text covered by the loss mask.
    """
    id_type = (
        trees.schema["members"].dataType.elementType["conv_id"].dataType.simpleString()
    )
    schema = StructType.fromDDL(
        f"conv_id {id_type}, formatted string, turns array<struct<role: string, text: string>>, "
        "loss_text string"
    )
    unfold_fn = partial(
        _unfold_tree_batches, read_tokenizer(tokenizer_file), to_arrow_schema(schema)
    )
    return trees.drop("position_ids").mapInArrow(unfold_fn, schema)


@dataclass
class _Node:
    turn: Turn
    ids: np.ndarray
    is_learned: np.ndarray
    number: int
    start: int
    position: int
    ancestors: list[list[int]]
    n_conversations: int = 0

    @property
    def stop(self) -> int:
        return self.start + len(self.ids)

    def lineage(self) -> list[list[int]]:
        """Return the token intervals of this node and its ancestors, merging adjacent intervals."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], [self.ancestors[-1][0], self.stop]]
        return [*self.ancestors, [self.start, self.stop]]


@dataclass
class _Tree:
    """A prefix tree built in depth-first order. ``branch`` is the latest conversation's path."""

    nodes: list[_Node] = field(default_factory=list)
    branch: list[_Node] = field(default_factory=list)
    members: list[tuple] = field(default_factory=list)

    @property
    def n_tokens(self) -> int:
        return self.nodes[-1].stop if self.nodes else 0

    def shared_with(self, turns: list[Turn]) -> list[_Node]:
        pairs = zip(self.branch, turns, strict=False)
        return [
            node for node, _ in takewhile(lambda pair: pair[0].turn == pair[1], pairs)
        ]

    def add(self, conv_id: object, n_shared: int, new_turns: list[tuple]) -> None:
        del self.branch[n_shared:]
        for encoded_turn in new_turns:
            parent = self.branch[-1] if self.branch else None
            context = (
                (parent.position + len(parent.ids), parent.lineage())
                if parent
                else (0, [])
            )
            self.nodes.append(
                _Node(*encoded_turn, len(self.nodes), self.n_tokens, *context)
            )
            self.branch.append(self.nodes[-1])
        for node in self.branch:
            node.n_conversations += 1
        self.members.append((conv_id, self.branch[-1].number))

    def as_row(self) -> dict:
        positions, lengths = np.array(
            [(node.position, len(node.ids)) for node in self.nodes]
        ).T
        return {
            "token_ids": np.concatenate([node.ids for node in self.nodes]),
            "position_ids": concat_ranges(positions, lengths).astype(np.int32),
            "loss_mask": np.concatenate([node.is_learned for node in self.nodes]),
            "nodes": [
                (n.start, n.stop, n.n_conversations, n.ancestors) for n in self.nodes
            ],
            "members": self.members,
        }


def _build_tree_batches(
    definition: str,
    layout: TreeLayout,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = load_chat_tokenizer(definition)
    footer_ids = [tokenizer.turn_end, *tokenizer.encode("\n")]

    @lru_cache
    def encode_header(role: str) -> list[int]:
        return [
            tokenizer.turn_start,
            *tokenizer.encode(chat_template.format_role_line(role)),
        ]

    def encode_turn(turn: Turn) -> tuple[Turn, np.ndarray, np.ndarray]:
        role, text = turn
        header_ids = encode_header(role)
        ids = np.array(
            header_ids + tokenizer.encode(chat_template.escape(text)) + footer_ids,
            np.int32,
        )
        loss_mask = np.zeros(len(ids), bool)
        loss_mask[len(header_ids) : -len(footer_ids)] = role in layout.learned_roles
        return turn, ids, loss_mask

    def generate_trees() -> Iterator[dict]:
        tree = _Tree()
        for conversation in _rows(batches):
            turns = list(zip(conversation["role"], conversation["text"], strict=True))
            shared_nodes = tree.shared_with(turns)
            new_turns = [encode_turn(turn) for turn in turns[len(shared_nodes) :]]
            total_tokens = tree.n_tokens + sum(len(ids) for _, ids, _ in new_turns)
            is_full = len(tree.members) >= layout.max_conversations or (
                new_turns and total_tokens > layout.max_tokens
            )
            if tree.members and (is_full or not shared_nodes):
                yield tree.as_row()
                new_turns = [
                    (node.turn, node.ids, node.is_learned) for node in shared_nodes
                ] + new_turns
                tree, shared_nodes = _Tree(), []
            tree.add(conversation["conv_id"], len(shared_nodes), new_turns)
        if tree.members:
            yield tree.as_row()

    trees = generate_trees()
    while rows := list(islice(trees, TREES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), TREES_PER_BATCH):
            yield from batch[start : start + TREES_PER_BATCH].to_pylist()


def _unfold_tree_batches(
    definition: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = load_chat_tokenizer(definition)

    def decode(ids: np.ndarray) -> str:
        return tokenizer.decode(ids.tolist())

    def generate_conversations() -> Iterator[dict]:
        for tree in (row for batch in batches for row in batch.to_struct_array()):
            ids = tree["token_ids"].values.to_numpy()
            nodes = tree["nodes"].as_py()
            loss_mask = tree["loss_mask"].values.to_numpy(zero_copy_only=False)
            for member in tree["members"].as_py():
                last_node = nodes[member["last_node"]]
                starts, stops = np.array(
                    [*last_node["ancestors"], [last_node["start"], last_node["stop"]]]
                ).T
                token_indices = concat_ranges(starts, stops - starts)
                mask_boundaries = np.flatnonzero(
                    np.diff(loss_mask[token_indices], prepend=False)
                )
                loss_spans = np.split(ids[token_indices], mask_boundaries)[1::2]
                yield {
                    "conv_id": member["conv_id"],
                    "formatted": (formatted := decode(ids[token_indices])),
                    "turns": chat_template.parse_turns(formatted),
                    "loss_text": "".join(
                        chat_template.unescape(decode(span)) for span in loss_spans
                    ),
                }

    conversations = generate_conversations()
    while rows := list(islice(conversations, TREES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)
