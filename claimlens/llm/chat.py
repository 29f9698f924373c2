"""Format conversations for training, with a loss flag for every piece of text.

A declarative template says how each role's turns are marked, which roles may
follow one another, and whose text is trained on. A finite-state machine walks
over the turns of a conversation in order and emits text segments. Nothing is
collected per conversation: the rows arrive sorted and only the current state
is held, however long a conversation is.

Control strings inside a text are made harmless by a backslash after their
first character (``[INST]`` becomes ``[\\INST]``, and ``[\\INST]`` becomes
``[\\\\INST]``), which reading back undoes exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"
ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class Turn:
    """Marks around a role's text, the roles it may follow, and whether its text is trained on."""

    opens: str
    closes: str
    follows: tuple[str, ...] = ()
    trained: bool = False


@dataclass(frozen=True)
class Template:
    turns: dict[str, Turn]
    # Any other role carries its name in the mark; no turn order allows it.
    other_opens: str = "[ROLE {}] "
    other_closes: str = " [/ROLE]"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[BOT]", "[ROLE ", "[/ROLE]")
    _escaped: re.Pattern = field(init=False, repr=False)

    def __post_init__(self):
        rests = "|".join(f"(?<={re.escape(c[0])})(\\\\*)(?={re.escape(c[1:])})" for c in self.controls)
        object.__setattr__(self, "_escaped", re.compile(rests))

    def escape(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0][1:], text)


INSTRUCTIONS = Template({
    "system": Turn("<s>[SYS] ", " [/SYS]", follows=(START,)),
    "user": Turn("[INST] ", " [/INST]", follows=(START, "system", "assistant")),
    "assistant": Turn("[BOT] ", "</s>", follows=("user",), trained=True),
})


def format_conversations(rows: DataFrame, template: Template = INSTRUCTIONS, conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Text segments of all conversations, in order within each partition.

    Columns: ``conversation``, ``segment`` (0, 1, ...), ``kind`` (open, text or
    close), ``content``, ``in_loss`` and ``in_order`` (whether the template
    allows this turn here). The concatenated contents are the training text.
    Rows with the same turn number keep the order of role and text; repeated
    rows are turns of their own; null texts are empty; a null role is written
    as an empty name; rows without a conversation id form one conversation.
    """
    columns = {"conversation": conversation, "turn": turn, "role": role, "text": text}
    turns = (rows.select(*[F.col(c).alias(name) for name, c in columns.items()]).repartition("conversation")
             .sortWithinPartitions("conversation", "turn", "role", "text"))
    id_type = turns.schema["conversation"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, segment, begun = None, START, 0, False
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                out = []
                part = batch.slice(start, ROWS_PER_BATCH)
                for conv, _, who, said in zip(*(column.to_pylist() for column in part.columns)):
                    if not begun or conv != current:
                        current, state, segment, begun = conv, START, 0, True
                    who = who or ""
                    rule = template.turns.get(who)
                    allowed = rule is not None and state in rule.follows
                    opens = rule.opens if rule else template.other_opens.format(template.escape(who).replace("]", "\\]"))
                    closes = rule.closes if rule else template.other_closes
                    trained = rule is not None and rule.trained
                    out += [(conv, segment, "open", opens, False, allowed),
                            (conv, segment + 1, "text", template.escape(said or ""), trained, allowed),
                            (conv, segment + 2, "close", closes, False, allowed)]
                    state, segment = who, segment + 3
                ids, *others = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), *map(pa.array, others)],
                                                 ["conversation", "segment", "kind", "content", "in_loss", "in_order"])

    return turns.mapInArrow(run, f"conversation {id_type}, segment bigint, kind string, content string, "
                                 "in_loss boolean, in_order boolean")


def read_back(segments: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per conversation, from segments that lie in order within each partition.

    Reads roles from the opening marks and undoes the escapes. Returns
    ``conversation``, ``n_turns``, ``turns_sha256`` (role, line break, text, line
    break of every turn), ``loss_chars`` and ``loss_sha256`` (all text under the
    loss flags), ``formatted_chars`` and ``in_order`` (every turn was allowed).
    """
    id_type = segments.schema["conversation"].dataType.simpleString()
    roles = {rule.opens: name for name, rule in template.turns.items()}
    before, after = template.other_opens.split("{}")

    def role_of(mark: str) -> str:
        if mark in roles:
            return roles[mark]
        return template.unescape(mark[len(before) : -len(after)].replace("\\]", "]"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, done, schema = None, [], None

        def result() -> pa.RecordBatch:
            rows = [(conv, n, turns.hexdigest(), chars, loss.hexdigest(), total, ok) for conv, n, turns, chars, loss, total, ok in done]
            done.clear()
            ids, *others = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, schema.field(0).type), *map(pa.array, others)],
                ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"])

        for batch in batches:
            schema = batch.schema
            for conv, segment, kind, content, in_loss, in_order in zip(*(column.to_pylist() for column in batch.columns)):
                if segment == 0:
                    if state:
                        done.append(state)
                    state = [conv, 0, sha256(), 0, sha256(), 0, True]
                state[5] += len(content)
                state[6] &= in_order
                plain = template.unescape(content) if kind == "text" else content
                if kind == "open":
                    state[1] += 1
                    state[2].update(f"{role_of(content)}\n".encode())
                elif kind == "text":
                    state[2].update(f"{plain}\n".encode())
                if in_loss:
                    state[3] += len(plain)
                    state[4].update(plain.encode())
            if len(done) >= ROWS_PER_BATCH:
                yield result()
        if state:
            done.append(state)
            yield result()

    return segments.mapInArrow(run, f"conversation {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                    "loss_sha256 string, formatted_chars bigint, in_order boolean")
