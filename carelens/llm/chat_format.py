"""Format conversations for training, with a loss flag on every text segment."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.tables import map_batches

#: Segments that a task hands over at a time.
ROWS_PER_BATCH = 5_000


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles may follow each other, and which are learned.

    ``follows`` is the state machine: for each role the roles that may come
    next, with ``""`` as the state before the first turn.  The three marks
    must not contain a backslash.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = " </turn>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def escape(self, text: str) -> str:
        """Replace backslashes and marks by codes, so that no mark is left in ``text``."""
        text = text.replace("\\", "\\0")
        for code, mark in enumerate(self._marks, 1):
            text = text.replace(mark, f"\\{code}")
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"\\([0-3])", lambda m: ("\\", *self._marks)[int(m[1])], text)

    @property
    def _marks(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end.strip()

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """One turn as segments; only the text of a learned role is under the loss."""
        head, body = f"{self.turn_start}{self.escape(role)}{self.role_end}", self.escape(text)
        if role in self.learned:
            return [(head, False), (body, True), (self.turn_end, False)]
        return [(head + body + self.turn_end, False)]

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        role, _, text = formatted[len(self.turn_start) : -len(self.turn_end)].partition(self.role_end)
        return self.unescape(role), self.unescape(text)


def _by_conversation(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Turn rows (``conv_id``, ``turn``, ``role``, ``text``) into segments to train on.

    Returns ``conv_id``, ``segment`` (from 0), ``text``, ``loss`` and
    ``order_ok``, which turns false at the first turn whose role may not
    come there; such turns are still formatted.  Joined in order, a
    conversation's segments are its formatted text.

    Turns are sorted by number, then role and text, so repeated turns all
    stay and in a fixed order.  Null roles and texts count as empty.  Rows
    stream through a task one by one, so a conversation may have any length.
    Other columns are ignored.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, number, order_ok = object(), "", 0, True
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                ids, numbers, texts, losses, orders = [], [], [], [], []
                for conv, role, text in zip(*(part.column(i).to_pylist() for i in range(3))):
                    role = role or ""
                    if conv != current:
                        current, state, number, order_ok = conv, "", 0, True
                    order_ok = order_ok and role in template.follows.get(state, ())
                    state = role
                    for piece, loss in template.segments(role, text or ""):
                        ids.append(conv)
                        numbers.append(number)
                        texts.append(piece)
                        losses.append(loss)
                        orders.append(order_ok)
                        number += 1
                yield pa.record_batch([pa.array(ids, batch.schema.types[0]), pa.array(numbers, pa.int64()), pa.array(texts, pa.string()), pa.array(losses), pa.array(orders)], names=["conv_id", "segment", "text", "loss", "order_ok"])

    ordered = _by_conversation(turns, "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.transform(map_batches, run, f"conv_id {id_type}, segment long, text string, loss boolean, order_ok boolean")


def conversation_digests(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted segments back and sum up each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline,
    text, newline per turn), ``loss_chars`` and ``loss_sha256`` of the text
    under the loss, both unescaped, ``formatted_chars`` and ``order_ok``.
    """
    id_type = segments.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "order_ok"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, started = None, False
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted = 0
        order_ok, pending = True, ""

        def row() -> list:
            return [current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted, order_ok]

        for batch in batches:
            done = []
            for conv, text, learned, ok in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if not started or conv != current:
                    if started:
                        done.append(row())
                    current, started = conv, True
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                    n_turns = loss_chars = formatted = 0
                    order_ok, pending = True, ""
                formatted += len(text)
                order_ok = order_ok and ok
                pending += text
                if learned:
                    plain = template.unescape(text)
                    loss_chars += len(plain)
                    loss.update(plain.encode())
                elif pending.endswith(template.turn_end):
                    role, body = template.read_turn(pending)
                    turns.update(f"{role}\n{body}\n".encode())
                    n_turns, pending = n_turns + 1, ""
            if done:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
        if started:
            yield pa.record_batch([pa.array([c], t) for c, t in zip(row(), types)], names=names)

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(segments.schema["conv_id"].dataType), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    ordered = _by_conversation(segments, "segment").select("conv_id", "text", "loss", F.coalesce("order_ok", F.lit(True)))
    return ordered.transform(map_batches, run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, order_ok boolean")
