r"""Chat formatting whose output can be read back exactly.

Every turn becomes one piece of text between marks that name its role. A text that
holds a mark itself is escaped with a backslash behind the mark's first character
(``<\/s>``), and one that already looks escaped gets one backslash more. Each piece
is parsed again; where the turn that comes back differs from the source, the
conflicting text is escaped and the check repeated. The pieces of a conversation,
joined in order, are its training text, and the same parser reads that.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import map_rows

# Opening and closing marks by role; any other role is named in its opening mark.
MARKS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER = ("<role>", "<text>", "</text>")
LEARNED = "assistant"

_ALL = sorted({m for pair in MARKS.values() for m in pair} | set(OTHER), key=len, reverse=True)
_MARK = re.compile("|".join(map(re.escape, _ALL)))
_CONFLICT = re.compile("|".join(re.escape(m[0]) + r"\\*" + re.escape(m[1:]) for m in _ALL))
_ESCAPED = re.compile("|".join(re.escape(m[0]) + r"\\+" + re.escape(m[1:]) for m in _ALL))
_ROLE_OF = {marks[0]: role for role, marks in MARKS.items()}


def escape(text: str) -> str:
    """Put one backslash (more) into everything that reads as a mark or an escaped mark."""
    return _CONFLICT.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a formatted conversation: role, text, and where the raw text stands.

    The grammar is one turn after another, each from an opening mark to the mark
    that closes it. Anything else raises ValueError.
    """
    turns, at = [], 0

    def expect(mark: str, start: int) -> int:
        found = _MARK.search(formatted, start)
        if not found or found[0] != mark:
            raise ValueError(f"{mark} expected after character {start}")
        return found.start()

    while at < len(formatted):
        opening = _MARK.match(formatted, at)
        if not opening:
            raise ValueError(f"no turn begins at character {at}")
        start = opening.end()
        if opening[0] in _ROLE_OF:
            role = _ROLE_OF[opening[0]]
            closing = MARKS[role][1]
        elif opening[0] == OTHER[0]:
            end = expect(OTHER[1], start)
            role, start, closing = unescape(formatted[start:end]), end + len(OTHER[1]), OTHER[2]
        else:
            raise ValueError(f"a turn cannot begin with {opening[0]}")
        end = expect(closing, start)
        turns.append((role, unescape(formatted[start:end]), start, end))
        at = end + len(closing)
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn as text that parses back to it, and where its (escaped) text stands in it."""
    name, body = role, text
    while True:
        opening, closing = MARKS.get(role) or (OTHER[0] + name + OTHER[1], OTHER[2])
        piece = opening + body + closing
        try:
            back = parse(piece)
        except ValueError:
            back = []
        if [t[:2] for t in back] == [(role, text)]:
            return piece, len(opening), len(opening) + len(body)
        if (name, body) == (escape(role), escape(text)):
            raise ValueError("a turn does not survive formatting")
        name, body = escape(role), escape(text)


def format_turns(conversations: DataFrame) -> DataFrame:
    """Format every turn (columns ``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``turn``, ``formatted`` and the character range ``loss_start``
    to ``loss_end`` that a model learns from, null outside assistant turns. A null
    role or text counts as empty. Turns are independent of each other, so no
    conversation is gathered; :func:`read_back` puts them in order.
    """
    def start():
        def work(conv, turn, role, text):
            piece, begin, end = render(role or "", text or "")
            learned = role == LEARNED
            return conv, turn, piece, begin if learned else None, end if learned else None
        return work

    kinds = dict(conversations.dtypes)
    return map_rows(conversations.select("conv_id", "turn", "role", "text"),
                    f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, "
                    "loss_start long, loss_end long", start)


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and digest what comes back, one row per conversation.

    Turns are taken by number, unnumbered ones last, ties by their formatted text.
    Conversations stream through sorted partitions, so even a very long one is never
    held as a whole. Rows without ``conv_id`` form one conversation.
    """
    kind = dict(formatted.dtypes)["conv_id"]
    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), "formatted").select(
        "conv_id", "formatted", "loss_start", "loss_end")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, made, none = None, [], object()
        key = none
        for batch in batches:
            for conv, piece, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if key is none or conv != key:
                    if key is not none:
                        made.append(now)
                    key, now = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text, _, _ in parse(piece):
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                if start is not None:
                    learned = unescape(piece[start:end])
                    now[3] += len(learned)
                    now[4].update(learned.encode("utf-8", "replace"))
                now[5] += len(piece)
            yield rows(made, batch.schema.field(0).type)
            made = []
        if key is not none:
            yield rows([now], batch.schema.field(0).type)

    def rows(made, key_type) -> pa.RecordBatch:
        columns = list(zip(*([c.hexdigest() if hasattr(c, "hexdigest") else c for c in row] for row in made)))
        types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns or [[]] * len(types), types)], names)

    return ordered.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, "
                              "loss_chars long, loss_sha256 string, formatted_chars long")
