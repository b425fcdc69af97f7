"""Chat template for formatting conversation turns as training text."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import permutations

import numpy as np

from grainhouse.llm.tokenizer import Tokenizer

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``open``, role, ``close``, text, ``end``, where each control string is one token.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of
    any control string. This prevents a text from injecting another turn and is always reversible.

    Attributes:
        learned_role: The role whose texts are included in the loss mask.
        learn_end: Whether the loss mask also includes the ``end`` token of that role's turns.
    """

    tokenizer: Tokenizer
    open: str = "[INST]"
    close: str = "[/INST]"
    end: str = "</s>"
    learned_role: str = "assistant"
    learn_end: bool = False

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        other_chars = "".join(control[1:] for control in self.controls)
        has_prefix_conflict = any(
            left.startswith(right) for left, right in permutations(self.controls, 2)
        )
        if (
            has_prefix_conflict
            or min(map(len, self.controls)) < 2
            or first_chars & set(other_chars)
            or "\\" in "".join(self.controls)
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and no way to overlap"
            )

    @property
    def controls(self) -> tuple[str, str, str]:
        """The control strings, in the order of their ids, which follow the vocabulary."""
        return self.open, self.close, self.end

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings so that the result contains no control string."""
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def encode(self, turn: Turn) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for a turn."""
        role_ids, text_ids = (self.tokenizer.encode(self.escape(part)) for part in turn)
        open_id, close_id, end_id = range(self.tokenizer.size, self.tokenizer.size + 3)
        token_ids = np.concatenate(
            [[open_id], role_ids, [close_id], text_ids, [end_id]]
        ).astype(np.int32)
        loss_mask = np.zeros(len(token_ids), bool)
        loss_mask[len(role_ids) + 2 : len(token_ids) - (not self.learn_end)] = (
            turn[0] == self.learned_role
        )
        return token_ids, loss_mask

    def decode(self, token_ids: np.ndarray) -> str:
        """Decode token ids to formatted text, including control strings."""
        parts, start = [], 0
        for control_pos in np.flatnonzero(token_ids >= self.tokenizer.size):
            parts += [
                self.tokenizer.decode(token_ids[start:control_pos]),
                self.controls[token_ids[control_pos] - self.tokenizer.size],
            ]
            start = control_pos + 1
        return "".join([*parts, self.tokenizer.decode(token_ids[start:])])

    def parse(self, formatted_text: str) -> list[Turn]:
        """Parse formatted text into unescaped ``(role, text)`` turns."""
        escaped_turns = (
            turn.removeprefix(self.open).split(self.close)
            for turn in formatted_text.split(self.end)[:-1]
        )
        return [
            (self.unescape(role), self.unescape(text)) for role, text in escaped_turns
        ]

    @cached_property
    def _to_escape(self) -> re.Pattern:
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join([r"\\", *first_char_patterns]))
