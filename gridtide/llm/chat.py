"""Render conversations as chat-template text that parses back to exactly the same turns.

A turn is written as ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``. Neither mark may stand in a role or text,
where a tokenizer would take it for the end or start of a turn. Each rendered conversation is parsed
again. If the turns found differ from the source, texts and roles holding something the grammar
reads as its own are escaped, and the result is parsed once more. Escaping puts a backslash
between ``<`` and ``|`` (one more where there are some already), so it can be taken back exactly.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
_BARE = r"<(?!\|im_(?:start|end)\|>)"  # a "<" that begins neither mark
_TURN = re.compile(rf"<\|im_start\|>((?:[^<\n]++|{_BARE})*+)\n((?:[^<]++|{_BARE})*+)<\|im_end\|>\n")
_MARK, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Formatted text, and the character range of each assistant text in it."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head = f"{START}{role}\n"
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(text)))
        out += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(out), spans


def parse(formatted: str) -> list[Turn] | None:
    """The turns of a formatted conversation; None if the text doesn't follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        if not (found := _TURN.match(formatted, at)):
            return None
        turns.append((unescape_role(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Render turns so that ``parse`` gives them back, escaping only if they conflict."""
    formatted, spans = render(turns)
    if parse(formatted) != turns:
        formatted, spans = render([(escape_role(role), escape(text)) for role, text in turns])
        if parse(formatted) != turns:
            raise ValueError("a conversation does not survive its round trip")
    return formatted, spans


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``formatted`` text and ``loss_spans``, the assistant's texts.

    Rows are ordered by turn, then role and text, nulls first; null roles and texts are empty.
    Repeated rows stay. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    A conversation is one text, so its size is bounded by what fits into one value.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    grouped = messages.groupBy("conv_id").agg(turns.alias("turns"))

    @F.pandas_udf("formatted string, loss_spans array<struct<start: long, end: long>>")
    def build(conversations: pd.Series) -> pd.DataFrame:
        done = [format_turns([(t["role"] or "", t["text"] or "") for t in turns]) for turns in conversations]
        spans = [[{"start": a, "end": b} for a, b in s] for _, s in done]
        return pd.DataFrame({"formatted": [f for f, _ in done], "loss_spans": spans})

    return grouped.select("conv_id", build("turns").alias("_built")).select("conv_id", "_built.*")


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of what a trainer reads from formatted conversations: all turns, and the loss text."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(formatted: pd.Series, loss_spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, loss_spans, strict=True):
            turns = parse(text)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            loss = "".join(unescape(text[int(s["start"]) : int(s["end"])]) for s in spans)
            rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return conversations.select("conv_id", digest("formatted", "loss_spans").alias("_read")).select("conv_id", "_read.*")
