"""Chat template for serializing turns to text and parsing them back losslessly, regardless of their content."""

from __future__ import annotations

import re

BOS_MARKER = "<s>\n"

# Opening and closing tags for the standard roles. Any other role name is written between the custom role delimiters.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]")
_ROLE_BY_OPENING_TAG = {
    opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()
}

# Template tags, plus the special tokens that common tokenizers would recognise inside a text.
CONTROL_STRINGS = (
    BOS_MARKER.strip(),
    *sum(_ROLE_DELIMITERS.values(), _CUSTOM_ROLE_DELIMITERS),
    "<|startoftext|>",
    "<|endoftext|>",
)

# Matches a control string with zero or more backslashes after its first character.
_ESCAPABLE_PATTERN = re.compile(
    "|".join(rf"{re.escape(tag[0])}\\*{re.escape(tag[1:])}" for tag in CONTROL_STRINGS)
)
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")


def escape(text: str) -> str:
    """Insert a backslash after the first character of each control string, including those that already look escaped."""
    return _ESCAPABLE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPABLE_PATTERN.sub(lambda match: match[0].replace("\\", "", 1), text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as a (prefix, escaped text, suffix) tuple."""
    opening, closing = _ROLE_DELIMITERS.get(role) or (
        f"{_CUSTOM_ROLE_DELIMITERS[0]} {escape(role)} {_CUSTOM_ROLE_DELIMITERS[1]}",
        "</s>",
    )
    return f"{opening} ", escape(text), f" {closing}\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into a list of (role, text) pairs."""
    parts = _CONTROL_PATTERN.split(formatted)
    turns = []
    for before, tag, after in zip(parts[::2], parts[1::2], parts[2::2], strict=False):
        if tag in _ROLE_BY_OPENING_TAG or tag == _CUSTOM_ROLE_DELIMITERS[1]:
            turns.append(
                (
                    _ROLE_BY_OPENING_TAG.get(tag) or unescape(before[1:-1]),
                    unescape(after[1:-1]),
                )
            )
    return turns
