"""Chat template that wraps each turn in markers and escapes any markers in the message text.

    <<SYS>>Be brief.<</SYS>>[INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[/ROLE]42[/TURN]

Escaping doubles each backslash and inserts one after the first character of each control string.
"""

import re
from collections.abc import Iterable

ASSISTANT_ROLE = "assistant"

# Opening and closing markers for each known role, followed by the generic markers for other roles.
_MARKERS_BY_ROLE = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT_ROLE: ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_END_OF_ROLE = "[/ROLE]"
_END_OF_TURN = "[/TURN]"

MARKERS = (
    *(marker for pair in _MARKERS_BY_ROLE.values() for marker in pair),
    _ROLE,
    _END_OF_ROLE,
    _END_OF_TURN,
)

_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _MARKERS_BY_ROLE.items()}
_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


class ChatTemplate:
    """Formats turns, escaping markers and `reserved` strings such as special tokens."""

    def __init__(self, reserved: Iterable[str] = ()):
        controls = [
            control for control in (*MARKERS, "<s>", *reserved) if len(control) > 1
        ]
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        self._needs_backslash = re.compile("|".join((r"\\", *patterns)))

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def parts(self, role: str, text: str) -> list[str]:
        """Format a turn as alternating markers (even indices) and escaped texts (odd indices).

        The message body is always the last of the texts.
        """
        if role in _MARKERS_BY_ROLE:
            return [
                _MARKERS_BY_ROLE[role][0],
                self.escape(text),
                _MARKERS_BY_ROLE[role][1],
            ]
        return [_ROLE, self.escape(role), _END_OF_ROLE, self.escape(text), _END_OF_TURN]


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) turns."""
    parts = _MARKER_PATTERN.split(formatted)
    turns = []
    index = 1
    while index < len(parts):
        if parts[index] == _ROLE:
            role = unescape(parts[index + 1])
            index = index + 2
        else:
            role = _ROLE_BY_MARKER[parts[index]]
        turns.append((role, unescape(parts[index + 1])))
        index += 4
    return turns
