r"""Chat turns as training text that can be read back.

Every turn is rendered as ``<|im_start|>role``, a line break, its text and
``<|im_end|>``.  Control strings of this and other common templates must not
occur inside texts, so the rendered turn is parsed again and compared with its
source: if it does not come back identical, or holds a control string of its
own, its content is escaped by a backslash inside each such string (and one
more where there are some already), and tried again.  The parser takes one
backslash away, so every text returns as it was.

The loss mask covers what the assistant says.  A missing role or text counts
as empty, and turns that repeat a number follow in order of role and text.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings that no text may hold unescaped.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_HEADS = "|".join(re.escape(c[0]) + r"(\\*)" + re.escape(c[1:]) for c in CONTROL)
_CONTROL = re.compile(_HEADS)
_ESCAPED = re.compile(_HEADS.replace(r"(\\*)", r"(\\+)"))
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
#: A line break or a backslash, as written in a role.
_IN_ROLE = re.compile(r"\\(n|\\)")

Span = tuple[int, int]


def escape(text: str) -> str:
    """Add a backslash after the first character of every control string, escaped or not."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def parse(formatted: str) -> list[tuple[str, str, Span]]:
    """The turns of a formatted conversation: role, text and where the text stands.

    Raises ``ValueError`` if anything stands between or around the turns.
    """
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        role = _IN_ROLE.sub(lambda m: "\n" if m[1] == "n" else "\\", unescape(turn[1]))
        turns.append((role, unescape(turn[2]), turn.span(2)))
        at = turn.end()
    return turns


def render_turn(role: str, text: str) -> str:
    """One turn, escaped only if it would not be read back as it is."""
    role_line = role.replace("\\", "\\\\").replace("\n", "\\n")
    content = text
    for _ in range(2):
        rendered = f"{START}{role_line}\n{content}{END}\n"
        try:
            back = [(r, t) for r, t, _ in parse(rendered)]
        except ValueError:
            back = []
        if back == [(role, text)] and not any(c in content or c in role_line for c in CONTROL):
            return rendered
        role_line, content = escape(role_line), escape(text)
    raise ValueError(f"the role {role!r} can't be written on a line of its own")


def render(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[Span]]:
    """A conversation as text, and the spans of it that are under the loss mask."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        part = render_turn(role, text)
        if role == learned:
            spans.append((at + part.index("\n") + 1, at + len(part) - len(END) - 1))
        parts.append(part)
        at += len(part)
    return "".join(parts), spans


def format_conversations(conversations: DataFrame, learned: str = "assistant") -> DataFrame:
    """``conv_id``, the ``formatted`` text and its ``loss_spans`` (start and end, in characters)."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf("formatted string, loss_spans array<struct<start: long, end: long>>")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [render(list(zip(r, t)), learned) for r, t in zip(roles, texts)]
        return pd.DataFrame(
            {"formatted": [r[0] for r in rows], "loss_spans": [[{"start": a, "end": b} for a, b in r[1]] for r in rows]}
        )

    return whole.select("conv_id", formatted("turns.role", "turns.text").alias("out")).select("conv_id", "out.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """Formatted conversations parsed again: the ``turns`` (role, text) and the ``learned`` text under the loss mask."""

    @F.pandas_udf("turns array<struct<role: string, text: string>>, learned string")
    def parsed(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "turns": [[{"role": r, "text": t} for r, t, _ in parse(text)] for text in texts],
                "learned": ["".join(unescape(text[s["start"] : s["end"]]) for s in own) for text, own in zip(texts, spans)],
            }
        )

    return formatted.withColumn("back", parsed("formatted", "loss_spans")).select(*formatted.columns, "back.*")
