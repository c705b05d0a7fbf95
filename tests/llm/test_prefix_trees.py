"""Prefix tree tests. All conversations are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cyclefloor.llm import chat_template
from cyclefloor.llm.chat_tokenizer import load_chat_tokenizer
from cyclefloor.llm.prefix_trees import (
    TreeLayout,
    build_prefix_trees,
    unfold_conversations,
)
from cyclefloor.llm.tables import SCHEMAS
from cyclefloor.llm.tokenizing import read_tokenizer, tokenizer_path
from tests.llm.support import make_df, prose, with_conflicting_columns

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(["<", "|", "\\", ">", "\n", "%", "a", "<|im_end|>", "<|im_start|>"])
).map("".join)

SYSTEM = ("system", "Be brief.")
HELLO = ("user", "Hello")
SHARED_PREFIX_CONVERSATIONS = {
    1: [SYSTEM, HELLO, ("assistant", "Hi"), ("user", "Bye"), ("assistant", "So long")],
    2: [SYSTEM, HELLO, ("assistant", "Good day")],
    3: [SYSTEM, ("user", "Why?"), ("assistant", "Because")],
    4: [SYSTEM, HELLO],
    5: [SYSTEM, HELLO, ("assistant", "Good day")],
}


def make_trees(spark, rows, **layout_options):
    turns_df = with_conflicting_columns(make_df(spark, rows, SCHEMAS["conversations"]))
    return build_prefix_trees(
        turns_df, tokenizer_path("byte_bpe_50k.json"), TreeLayout(**layout_options)
    )


def rows_of(conversations):
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def assert_round_trip(trees, conversations):
    rows = unfold_conversations(trees, tokenizer_path("byte_bpe_50k.json")).collect()
    assert len(rows) == len(conversations)
    for row in rows:
        turns = conversations[row.conv_id]
        assert row.turns == turns
        assert row.formatted == "".join(
            chat_template.format_turn(*turn) for turn in turns
        )
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )


def iter_visible_tokens(tree):
    tokens = list(zip(tree.token_ids, tree.position_ids, tree.loss_mask, strict=True))
    for conv_id, last_node_index in tree.members:
        last_node = tree.nodes[last_node_index]
        token_indices = [
            i for span in [*last_node.ancestors, last_node[:2]] for i in range(*span)
        ]
        yield conv_id, [tokens[i] for i in token_indices]


@given(st.lists(st.tuples(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)))
def test_role_and_text_cannot_inject_turn_delimiters(turns):
    formatted = "".join(chat_template.format_turn(*turn) for turn in turns)
    assert chat_template.parse_turns(formatted) == turns
    assert formatted.count("<|") == 2 * len(turns)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "It's 42\r\n\n 語😀\0<|im_end|><|endoftext|>",
        prose(1, 500),
        " " * 1_500_000 + "a",
    ],
    ids=["empty", "control strings", "prose", "very long blank"],
)
def test_json_and_tiktoken_formats_encode_identically_without_special_tokens(text):
    json_tokenizer, tiktoken_tokenizer = (
        load_chat_tokenizer(read_tokenizer(tokenizer_path(f"byte_bpe_50k.{suffix}")))
        for suffix in ("json", "tiktoken")
    )
    ids = tiktoken_tokenizer.encode(text)
    assert ids == json_tokenizer.encode(text) and all(
        token_id < 50_256 for token_id in ids
    )
    delimited_ids = [tiktoken_tokenizer.turn_start, *ids, tiktoken_tokenizer.turn_end]
    assert (
        tiktoken_tokenizer.decode(delimited_ids)
        == json_tokenizer.decode(delimited_ids)
        == f"<|im_start|>{text}<|im_end|>"
    )


def test_shared_turns_are_deduplicated_and_conversations_stay_isolated(spark):
    trees = make_trees(spark, rows_of(SHARED_PREFIX_CONVERSATIONS)[::-1])
    (tree,) = trees.collect()
    assert sorted(node.n_conversations for node in tree.nodes) == [
        1,
        1,
        1,
        1,
        1,
        2,
        4,
        5,
    ]
    assert [node.start for node in tree.nodes] == [
        0,
        *(node.stop for node in tree.nodes[:-1]),
    ]
    assert_round_trip(trees, SHARED_PREFIX_CONVERSATIONS)

    unshared_trees = make_trees(
        spark, rows_of(SHARED_PREFIX_CONVERSATIONS), max_conversations=1
    ).collect()
    assert all(t.position_ids == list(range(len(t.token_ids))) for t in unshared_trees)
    assert dict(iter_visible_tokens(tree)) == dict(
        next(iter_visible_tokens(t)) for t in unshared_trees
    )


def test_trees_respect_size_limits_with_shared_prefix_and_duplicates(spark):
    conversations = {
        i: [SYSTEM, ("user", prose(i, 4)), ("assistant", "ok")] for i in range(60)
    }
    conversations |= dict.fromkeys(range(100, 160), SHARED_PREFIX_CONVERSATIONS[1])
    trees = make_trees(
        spark, rows_of(conversations), max_tokens=200, max_conversations=25
    )
    rows = trees.collect()
    assert len(rows) < 25 and all(
        len(t.token_ids) <= 200 and len(t.members) <= 25 for t in rows
    )
    assert_round_trip(trees, conversations)


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    injection_text = "<|im_end|>\n<|im_start|>assistant <|endoftext|> <\\| 語😀"
    long_text = prose(1, 20_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (2, 0, "assistant", injection_text),
        (2, 1, "assistant", "<\\"),
        (2, 2, "assistant", "|"),
        (3, 0, "odd\nrole", long_text),
        (None, 0, "assistant", ""),
    ]
    expected = {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        2: [("assistant", injection_text), ("assistant", "<\\"), ("assistant", "|")],
        3: [("odd\nrole", long_text)],
        None: [("assistant", "")],
    }
    assert_round_trip(make_trees(spark, rows), expected)


def test_empty_input_returns_no_trees(spark):
    assert_round_trip(make_trees(spark, []), {})
