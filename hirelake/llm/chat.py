"""Conversations as training text with a loss flag for every segment.

A template declares how turns are marked, which role may follow which, and whose
words are learned.  A finite-state machine whose state is the last role walks
through each conversation, checks the order of turns, and emits segments: what
opens a turn, its text, what ends it.  Marks that occur inside texts are escaped,
so the formatted text can be read back exactly.

Conversations stream through the tasks turn by turn; none is held whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

_SEGMENT = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("text", pa.string()),
                      ("learn", pa.bool_()), ("in_order", pa.bool_())])
_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                     ("formatted_chars", pa.int64()), ("in_order", pa.bool_())])
_ROWS = 2_000


@dataclass(frozen=True)
class Template:
    """``begin`` role ``colon`` text ``end`` for each turn.

    ``end`` must not overlap with itself, and the marks must not begin with ``escape``.
    """

    begin: str = "### "
    colon: str = ": "
    end: str = " </turn>\n"
    escape: str = "\\"
    learned: frozenset[str] = frozenset({"assistant"})
    #: Roles that may follow each role; the empty role stands for the start.
    after: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escaped(self, text: str) -> str:
        """``text`` with ``escape`` before itself and before every mark."""
        marks = "|".join(map(re.escape, (self.escape, self.begin, self.end.strip(), self.colon)))
        return re.sub(marks, lambda m: self.escape + m[0], text)

    def plain(self, text: str) -> str:
        """The text that ``escaped`` was given."""
        return re.sub(re.escape(self.escape) + "(.)", r"\1", text, flags=re.S)

    def turn(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The segments of one turn, each with whether it is learned."""
        return [(self.begin + self.escaped(role) + self.colon, False),
                (self.escaped(text), role in self.learned), (self.end, False)]

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Roles and texts of the turns in a formatted text."""
        unescaped = rf"((?:{re.escape(self.escape)}.|[^{re.escape(self.escape)}])*?)"
        turn = re.compile(re.escape(self.begin) + unescaped + re.escape(self.colon)
                          + unescaped + re.escape(self.end), re.S)
        at = 0
        while at < len(formatted):
            found = turn.match(formatted, at)
            if not found:
                raise ValueError(f"no turn at character {at}")
            yield self.plain(found[1]), self.plain(found[2])
            at = found.end()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches of a bounded number."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)],
                                             schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)],
                                         schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments of all conversations: conv_id, segment, text, learn, in_order.

    Rows of (conv_id, turn, role, text) are taken in order of turn, then role and
    text where turns repeat.  The segments of a conversation lie together and in
    order; ``segment`` numbers them.  ``in_order`` says whether the turn's role may
    follow the one before; turns out of order are flagged and formatted as well.

    Null texts and roles count as empty; rows with a null conv_id form one
    conversation; repeated rows are turns of their own.  Other columns are not read.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def segments() -> Iterator[tuple]:
            current, state, number = object(), "", 0
            for conv_id, role, text in _rows(batches):
                if conv_id != current:
                    current, state, number = conv_id, "", 0
                role = role or ""
                in_order = role in template.after.get(state, ())
                state = role
                for part, learn in template.turn(role, text or ""):
                    yield conv_id, number, part, learn, in_order
                    number += 1
        return _batches(segments(), _SEGMENT)

    return (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(emit, "conv_id long, segment long, text string, learn boolean, in_order boolean"))


def conversation_digests(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """What the formatted text of each conversation says when it is read back.

    conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (of all learned text, unescaped), formatted_chars,
    in_order (of all turns).  ``segments`` are rows as ``format_conversations``
    returns them, each conversation's together and in order.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            current, begun = None, False
            for conv_id, number, text, learn, fits in _rows(batches):
                if not begun or number == 0:
                    if begun:
                        yield current, turns, all_turns.hexdigest(), learned, loss.hexdigest(), size, in_order
                    current, begun, held = conv_id, True, []
                    turns = learned = size = 0
                    in_order, all_turns, loss = True, hashlib.sha256(), hashlib.sha256()
                size += len(text)
                in_order = in_order and fits
                if learn:
                    plain = template.plain(text)
                    learned += len(plain)
                    loss.update(plain.encode("utf-8", "surrogatepass"))
                held.append(text)
                if text == template.end:
                    for role, said in template.read("".join(held)):
                        turns += 1
                        all_turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                    held = []
            if begun:
                yield current, turns, all_turns.hexdigest(), learned, loss.hexdigest(), size, in_order
        return _batches(digests(), _DIGEST)

    return segments.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long, in_order boolean")
