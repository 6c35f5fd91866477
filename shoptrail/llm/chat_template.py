"""Chat template: turn delimiters, and escaping to prevent delimiter injection."""

import re

# ChatML turn delimiters. They enclose the role, a newline and the text.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
ESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """Escape special tokens by doubling backslashes and inserting a backslash into each ``<|``."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_role(role: str) -> str:
    """Escape a role like any text, and also escape newlines so it stays on one line."""
    return escape(role).replace("\n", "\\n")


def unescape(text: str) -> str:
    """Reverse ``escape`` or ``escape_role``."""
    return ESCAPE_PATTERN.sub(lambda match: "\n" if match[1] == "n" else match[1], text)


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into unescaped (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in TURN_PATTERN.findall(window_text)
    ]
