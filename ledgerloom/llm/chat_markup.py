"""A ChatML-style chat template that escapes texts to prevent turn injection and round-trips losslessly."""

import re
from collections.abc import Sequence

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Double each backslash, and insert one into each ``<|``, the prefix of every special token."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse ``escape`` and the newline escaping applied to roles."""
    return (
        re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)
        if "\\" in text
        else text
    )


def render(turns: Sequence[Turn]) -> str:
    """Render each turn as ``TURN_START``, the escaped role, a newline, the escaped text and ``TURN_END``."""
    return "".join(
        TURN_START + escape(role).replace("\n", "\\n") + "\n" + escape(text) + TURN_END
        for role, text in turns
    )


def parse(formatted: str) -> list[Turn]:
    """Parse the output of ``render`` back into turns."""
    bodies = (
        body.removesuffix(TURN_END).partition("\n")
        for body in formatted.split(TURN_START)[1:]
    )
    return [(unescape(role), unescape(text)) for role, _, text in bodies]
