"""Declarative chat templates that define per-role formatting and allowed role transitions."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """Formatting and transition rules for one role in the conversation state machine.

    The role's text is wrapped in ``opening`` and ``closing``. ``followers`` lists the valid next
    roles, and ``may_end`` allows the role to end a conversation. The loss flags control which
    segments contribute to the training loss.
    """

    opening: str
    closing: str
    followers: tuple[str, ...]
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format that begins with ``start`` and a turn from a role in ``first``.

    For a role not in ``roles``, the name and text are delimited by the three ``unknown`` markers
    so that no data is lost.
    """

    start: str
    first: tuple[str, ...]
    roles: Mapping[str, Role]
    unknown: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    def __post_init__(self) -> None:
        openings = [
            self.start,
            self.unknown[0],
            *(role.opening for role in self.roles.values()),
        ]
        if len(set(openings)) < len(openings):
            raise ValueError(
                "the start and every role need an opening marker of their own"
            )
        if any(len(marker) < 2 or ESCAPE in marker for marker in self.markers):
            raise ValueError("a marker needs two characters or more, and no backslash")
        for left, right in product(self.markers, repeat=2):
            overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if overlaps or (left != right and left in right):
                raise ValueError(f"the markers {left!r} and {right!r} can overlap")

    @property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({self.start, *self.unknown, *role_markers})

    @property
    def to_escape(self) -> str:
        """Regex for a backslash or a marker's first character, escaped by appending a backslash."""
        return rf"\\|(?={'|'.join(map(re.escape, self.markers))})[\s\S]"


def unescape(text: str) -> str:
    """Restore the original text by unescaping markers and backslashes."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


INSTRUCTION_TEMPLATE = ChatTemplate(
    start="<s>",
    first=("system", "user"),
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", followers=("user",)),
        "user": Role("[INST]", "[/INST]", followers=("assistant",)),
        "assistant": Role(
            "[ANSWER]", "</s>", followers=("user",), may_end=True, loss_on_text=True
        ),
    },
)
