"""Lossless tokenizers that define both turn delimiters and never encode text as special tokens."""

from base64 import b64decode
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import tiktoken

from cyclefloor.llm.chat_template import TURN_END, TURN_START
from cyclefloor.llm.tokenizing import load_tokenizer

# GPT-2 pre-tokenization pattern. Whitespace is matched at most 65,536 characters at a time,
# because a lookahead after a longer run can overflow the regex engine's stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"
# Special tokens, assigned consecutive ids after the highest rank in the rank file.
SPECIAL_TOKENS = ("<|endoftext|>", TURN_START, TURN_END)


class ChatTokenizer(NamedTuple):
    """Tokenizer whose ``encode`` treats input as plain text and ``decode`` keeps special tokens."""

    encode: Callable[[str], list[int]]
    decode: Callable[[list[int]], str]
    turn_start: int
    turn_end: int


def load_chat_tokenizer(definition: str) -> ChatTokenizer:
    """Load from the contents of a ``tokenizers`` JSON file or a ``tiktoken`` rank file (faster)."""
    return (_from_json if definition.lstrip().startswith("{") else _from_ranks)(
        definition
    )


def _from_json(definition: str) -> ChatTokenizer:
    tokenizer = load_tokenizer(definition)
    tokenizer.add_special_tokens([TURN_START, TURN_END])
    tokenizer.encode_special_tokens = True
    return ChatTokenizer(
        lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids,
        partial(tokenizer.decode, skip_special_tokens=False),
        tokenizer.token_to_id(TURN_START),
        tokenizer.token_to_id(TURN_END),
    )


def _from_ranks(definition: str) -> ChatTokenizer:
    lines = filter(None, map(str.split, definition.splitlines()))
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    special_ids = {
        token: i for i, token in enumerate(SPECIAL_TOKENS, max(ranks.values()) + 1)
    }
    encoding = tiktoken.Encoding(
        "chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special_ids
    )
    return ChatTokenizer(
        encoding.encode_ordinary,
        encoding.decode,
        special_ids[TURN_START],
        special_ids[TURN_END],
    )
