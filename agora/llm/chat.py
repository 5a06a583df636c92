"""Formatting conversations for training, with a grammar that reads them back.

A turn is rendered as ``<s>role``, a line break, the text and ``</s>``.  A text may
itself hold such marks, those of other templates, or a tokenizer's special tokens.  Every
rendered turn is therefore parsed again and compared with its source; if they
differ, or a mark would take effect, the content is escaped and tried again
until they agree.  Escaping puts a backslash into a mark after its first
character, and one more where it already has some, so it can always be undone.

Turns are rendered one by one, and a conversation is its turns in order, so no
conversation has to fit into memory.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNED = "assistant"

# Marks of this and other templates, and the special tokens of tokenizers, such as <|endoftext|>; all without their first character.
_MARK = r"(/?s>|/?INST\]|/?SYS>>|\|\w+\|>)"
_ANY_MARK = re.compile(r"([<\[])(\\*)" + _MARK)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _MARK)
_BARE = re.compile(r"[<\[]" + _MARK)
_IN_ROLE = re.compile(r"\\(.)")
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)


def escaped(text: str) -> str:
    return _ANY_MARK.sub(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parsed(formatted: str) -> list[tuple[str, str]] | None:
    """The ``(role, text)`` turns of a formatted text, or None if the grammar doesn't cover all of it."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if turn is None:
            return None
        role = _IN_ROLE.sub(lambda x: "\n" if x[1] == "n" else x[1], unescaped(turn[1]))
        turns.append((role, unescaped(turn[2])))
        at = turn.end()
    return turns


def rendered(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn and where its text starts and ends."""
    head, body = role, text
    while parsed(out := f"<s>{head}\n{body}</s>") != [(role, text)] or _BARE.search(body):
        again = escaped(role.replace("\\", "\\\\").replace("\n", "\\n")), escaped(text)
        if (head, body) == again:
            raise ValueError(f"no escaping makes this turn readable: {out[:200]!r}")
        head, body = again
    start = len(head) + 4
    return out, start, start + len(body)


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, formatted, loss_start, loss_end)`` for each row of ``conversations``.

    The last two span the text that a model learns, in code points of
    ``formatted``; they are null for other roles.  Null roles and texts are
    empty.  Repeated rows are turns of their own.
    """

    def render(batches):
        for batch in batches:
            turns = [(r or "", t or "") for r, t in zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
            out = [(text, a, b) if role == LEARNED else (text, None, None) for (role, _), (text, a, b) in zip(turns, (rendered(*x) for x in turns))]
            columns = [pa.array([x[k] for x in out], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], *columns], ["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(render, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


class _Digest:
    """What is read back from one conversation, turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.text, self.loss = sha256(), sha256()

    def add(self, formatted, start, end):
        for role, text in parsed(formatted):
            self.text.update(f"{role}\n{text}\n".encode())
            self.turns += 1
        self.chars += len(formatted)
        if start is not None:
            learned = unescaped(formatted[start:end])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)

    def row(self):
        return self.conv_id, self.turns, self.text.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``formatted_turns``, all read back from the formatted text.

    Turns come in order of ``turn``, equal ones in order of their text.  They
    stream through in sorted order; a conversation of any length takes the
    memory of one batch.  Rows without ``conv_id`` are one conversation.
    """

    def digest(batches):
        kinds, current = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()], None
        names = [c.split()[0] for c in _DIGESTS.split(", ")]
        as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Digest(conv_id)
                current.add(*turn)
            if done:
                yield as_batch(done)
        if current is not None:
            yield as_batch([current.row()])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(digest, _DIGESTS)
