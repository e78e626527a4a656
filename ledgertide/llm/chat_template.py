"""Chat template that delimits turns and escapes their content so it cannot be mistaken for a marker."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgertide.llm.byte_pairs import BytePairTokenizer


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `turn_start`, the role, `text_start`, the text, `turn_end`.

    Inside roles and texts, these three markers and the `reserved` strings are escaped with a backslash after
    their first character, and backslashes are doubled. The loss mask covers the text of `trained_roles`, plus
    the closing marker if `train_turn_end` is set.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False

    def __post_init__(self):
        if len(set(self.markers)) < 3 or not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", c) for c in self._controls
        ):
            raise ValueError(
                "markers must differ, and each control string must be a name in <> or []"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in self._controls:
            text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn."""
        for role, text in re.findall(
            "(.*?)".join(map(re.escape, self.markers)), formatted, re.DOTALL
        ):
            yield self.unescape(role), self.unescape(text)

    def encode(
        self, role: str, text: str, tokenizer: BytePairTokenizer
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for one turn. The markers use the three ids after the vocabulary."""
        turn_start, text_start, turn_end = np.arange(
            tokenizer.size, tokenizer.size + 3, dtype=np.int32
        )[:, None]
        role_ids, text_ids = (
            tokenizer.encode(self.escape(part)) for part in (role, text)
        )
        ids = np.concatenate([turn_start, role_ids, text_start, text_ids, turn_end])
        mask = np.zeros(len(ids), bool)
        mask[len(role_ids) + 2 : None if self.train_turn_end else -1] = (
            role in self.trained_roles
        )
        return ids, mask

    def decode(self, ids: np.ndarray, tokenizer: BytePairTokenizer) -> str:
        leading_ids, *marker_chunks = (
            chunk.tolist()
            for chunk in np.split(ids, np.flatnonzero(ids >= tokenizer.size))
        )
        decoded = (
            self.markers[chunk[0] - tokenizer.size] + tokenizer.decode(chunk[1:])
            for chunk in marker_chunks
        )
        return tokenizer.decode(leading_ids) + "".join(decoded)

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.markers + self.reserved
