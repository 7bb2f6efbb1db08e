"""A ChatML-style chat template with reversible escaping, so that message text cannot inject a turn."""

import re
from collections.abc import Sequence
from typing import NamedTuple

_TURN_PATTERN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


class Turn(NamedTuple):
    role: str
    text: str


def render(turns: Sequence[Turn]) -> str:
    return "".join(
        f"<|im_start|>{_escape_role(role)}\n{escape(text)}<|im_end|>\n"
        for role, text in turns
    )


def parse(rendered: str) -> list[Turn]:
    """Parse the output of `render` back into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(rendered)
    ]


def escape(text: str) -> str:
    """Escape backslashes and `<|`, the prefix of every special token."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def _escape_role(role: str) -> str:
    return escape(role).replace("\n", "\\n")
