"""Render conversation turns as a single string and parse them back."""

import re
from collections.abc import Iterable, Mapping

# Opening and closing delimiters for each standard role.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}

# Delimiters for any other role: role name prefix, role name suffix and end of turn.
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]", "[/TURN]")

Turn = tuple[str, str]


class ChatTemplate:
    """Delimits turns with control strings, escaping content so that it cannot inject them.

    In turn text and role names, backslashes are doubled and a backslash is inserted after the first
    character of every control string: ``</s>`` becomes ``<\\/s>``.
    """

    def __init__(
        self,
        bos_token: str = "<s>",
        marks: Mapping[str, tuple[str, str]] = ROLE_DELIMITERS,
        named: tuple[str, str, str] = CUSTOM_ROLE_DELIMITERS,
    ):
        self.begin = bos_token
        self._marks = dict(marks)
        self._named = named
        self._roles = {opening: role for role, (opening, _) in marks.items()}
        self.controls = list(
            dict.fromkeys([bos_token, *sum(marks.values(), ()), *named])
        )
        is_distinct = len({bos_token, named[0], *self._roles}) == len(marks) + 2
        is_nested = any(a in b for a in self.controls for b in self.controls if a != b)
        if (
            not is_distinct
            or is_nested
            or any(len(c) < 2 or "\\" in c for c in self.controls)
        ):
            raise ValueError(
                "control strings must be distinct, longer than 1, and free of \\"
            )
        start_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls
        )
        self._to_escape = re.compile("|".join([r"\\", *start_patterns]))
        self._control = re.compile(f"({'|'.join(map(re.escape, self.controls))})")

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(
        self, turns: Iterable[Turn], begins: bool = True
    ) -> tuple[str, list[list[int]]]:
        """Return the rendered text and the UTF-8 byte span of each turn's body within it."""
        parts = [self.begin] if begins else []
        spans, end = [], len("".join(parts).encode())
        for role, text in turns:
            opening, closing = self._marks.get(role) or self._named_marks(role)
            body = self.escape(text)
            start = end + len(opening.encode())
            spans.append([start, start + len(body.encode())])
            end = spans[-1][1] + len(closing.encode())
            parts += [opening, body, closing]
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse rendered text into ``(role, text)`` turns. This is the inverse of ``render``."""
        parts = self._control.split(rendered.removeprefix(self.begin))[1:]
        segments, turns = zip(parts[::2], parts[1::2]), []
        for opening, body in segments:
            role = self._roles.get(opening)
            if role is None:
                role = self.unescape(body)
                body = next(segments)[1]
            turns.append((role, self.unescape(body)))
            next(segments)
        return turns

    def _named_marks(self, role: str) -> tuple[str, str]:
        prefix, suffix, closing = self._named
        return f"{prefix}{self.escape(role)}{suffix}", closing
