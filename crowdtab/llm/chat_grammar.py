"""Chat template grammar, with a renderer, a deterministic parser, and escaping that guarantees a round trip.

    conversation = turn*
    turn         = turn_start role role_end text turn_end separator

Rendered roles and texts never contain a control string. Character references such as ``&#60;`` encode one character.
"""

from __future__ import annotations

import re
from typing import NamedTuple

_CHAR_REFERENCE_PATTERN = re.compile(r"&#(\d{1,4}|[1-4]\d{4}|[6-9]\d{4}|[1-9]\d{5});")


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``stop`` are the code point offsets of its escaped text in the parser input."""

    role: str
    text: str
    start: int
    stop: int


class GrammarError(ValueError):
    """Raised when text does not conform to the template's grammar."""


def unescape(text: str) -> str:
    return _CHAR_REFERENCE_PATTERN.sub(lambda match: chr(int(match[1])), text)


class ChatTemplate:
    """Turn delimiters, defaulting to ChatML. ``reserved`` lists additional control strings, such as end of text."""

    def __init__(
        self,
        turn_start: str = "<|im_start|>",
        role_end: str = "\n",
        turn_end: str = "<|im_end|>",
        separator: str = "\n",
        reserved: tuple[str, ...] = ("<|endoftext|>",),
    ):
        control_strings = (turn_start, turn_end, *reserved)
        if any(
            not marker or marker[0] in "&;0123456789" or marker == "#"
            for marker in (*control_strings, role_end)
        ):
            raise ValueError("a marker may not be empty or look like part of an escape")
        self.turn_start = turn_start
        self.role_end = role_end
        self.turn_end = turn_end
        self.separator = separator
        self._control = re.compile("|".join(map(re.escape, control_strings)))
        self._escapes = list(
            zip(
                _build_escape_patterns((*control_strings, role_end)),
                _build_escape_patterns(control_strings),
            )
        )

    def render(self, role: str, text: str) -> tuple[str, int]:
        """Render one turn at the lowest escape level that round-trips, and return the result and that level."""
        for level, (role_pattern, text_pattern) in enumerate(self._escapes):
            parts = (
                role_pattern.sub(_to_char_reference, role),
                self.role_end,
                text_pattern.sub(_to_char_reference, text),
            )
            rendered = "".join((self.turn_start, *parts, self.turn_end, self.separator))
            try:
                if [turn[:2] for turn in self.parse(rendered)] == [(role, text)]:
                    return rendered, level
            except GrammarError:
                continue
        raise GrammarError("the template's markers cannot be told apart")

    def parse(self, rendered: str) -> list[Turn]:
        """Parse rendered text into turns, from left to right without backtracking."""
        turns = []
        position = 0
        terminator = self.turn_end + self.separator
        while position < len(rendered):
            if not rendered.startswith(self.turn_start, position):
                raise GrammarError(f"no turn starts at {position}")
            role_start = position + len(self.turn_start)
            control_match = self._control.search(rendered, role_start)
            role_stop = (
                rendered.find(self.role_end, role_start, control_match.start())
                if control_match
                else -1
            )
            if role_stop < 0 or not rendered.startswith(
                terminator, control_match.start()
            ):
                raise GrammarError(f"the turn at {position} does not end")
            start = role_stop + len(self.role_end)
            stop = control_match.start()
            turns.append(
                Turn(
                    unescape(rendered[role_start:role_stop]),
                    unescape(rendered[start:stop]),
                    start,
                    stop,
                )
            )
            position = stop + len(terminator)
        return turns


def _to_char_reference(match: re.Match) -> str:
    return f"&#{ord(match[0])};"


def _build_escape_patterns(markers: tuple[str, ...]) -> list[re.Pattern]:
    """Build one pattern per escape level: nothing, the start of a full marker or reference, and any possible start."""
    full_pattern = "|".join([*map(re.escape, markers), _CHAR_REFERENCE_PATTERN.pattern])
    first_chars = re.escape("".join(marker[0] for marker in markers) + "&")
    return [
        re.compile(r"\A(?!)"),
        re.compile(f"(?={full_pattern}).", re.DOTALL),
        re.compile(f"[{first_chars}]"),
    ]
