"""ChatML formatting, with escaping to prevent message text from injecting turn delimiters."""

import re
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Every control token starts with "<|". Escaping inserts a backslash between the two characters,
# even if backslashes are already present, which makes it reversible.
CONTROL_PREFIX_PATTERN = re.compile(r"<(\\*)\|")
ESCAPED_PREFIX_PATTERN = re.compile(r"<\\(\\*)\|")

TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    """Escape control tokens in ``text``. Text without ``<|`` or ``<\\|`` is unchanged."""
    return CONTROL_PREFIX_PATTERN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse `escape` to recover the original text."""
    return ESCAPED_PREFIX_PATTERN.sub(r"<\1|", text)


def format_role_line(role: str) -> str:
    """Format a turn's header line, percent-encoding the role so it cannot end the line early."""
    return f"{quote(role, safe='')}\n"


def format_turn(role: str, text: str) -> str:
    """Format a single conversation turn as ChatML."""
    return f"{TURN_START}{format_role_line(role)}{escape(text)}{TURN_END}\n"


def parse_turns(conversation: str) -> list[tuple[str, str]]:
    """Parse a ChatML conversation into one ``(role, text)`` pair per turn."""
    return [
        (unquote(role), unescape(text))
        for role, text in TURN_PATTERN.findall(conversation)
    ]
