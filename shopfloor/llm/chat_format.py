"""Render chat turns for training so that a parser recovers them exactly, and read them back.

A turn is ``<|im_start|>ROLE``, a line break, the text and ``<|im_end|>`` with a
line break. Texts must not hold any control string of this or of other common
templates. Each turn is rendered as it is, parsed again and compared with its
source; only if they differ is its content escaped, with one more backslash
after the first character of each control string.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
_RESERVED = re.compile("|".join(map(re.escape, CONTROL)))
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_ESCAPABLE = re.compile(rf"([<\[]\\*)(?={_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_TAILS}))")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def parse(turn: str) -> tuple[str, str] | None:
    """Role and text of one rendered turn, or None if it is not well formed."""
    match = _TURN.fullmatch(turn)
    if not match or any(_RESERVED.search(part) for part in match.groups()):
        return None
    role, text = (_ESCAPED.sub(r"\1", part) for part in match.groups())
    return role.replace("\\n", "\n").replace("\\-", "\\"), text


def render(role: str, text: str) -> str:
    """The turn as it is if it parses back to the same role and text, else with escaped content."""
    for escaped in (False, True):
        if escaped:
            role_, text_ = (_ESCAPABLE.sub(r"\1\\", x) for x in (role.replace("\\", "\\-").replace("\n", "\\n"), text))
        else:
            role_, text_ = role, text
        turn = f"<|im_start|>{role_}\n{text_}<|im_end|>\n"
        if parse(turn) == (role, text):
            return turn
    raise ValueError(f"a turn of role {role!r} does not survive the round trip")


def format_turns(conversations: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``turn``, ``formatted`` and the part of it to learn from, ``loss_start`` to ``loss_end``.

    The turns of a conversation, joined in order, are its training text. Null
    roles and texts are empty. Turns of other roles have no part to learn from
    (null). Every row is a turn, repeated ones too; other columns are ignored.
    """

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, starts, ends = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                turns.append(render(role or "", text or ""))
                learn = role == loss_role
                starts.append(turns[-1].index("\n") + 1 if learn else None)
                ends.append(len(turns[-1]) - len("<|im_end|>\n") if learn else None)
            yield pa.RecordBatch.from_pydict(
                {"conv_id": batch.column("conv_id"), "turn": batch.column("turn"), "formatted": pa.array(turns, pa.string()), "loss_start": pa.array(starts, pa.int64()), "loss_end": pa.array(ends, pa.int64())}
            )

    rows = conversations.select("conv_id", "turn", "role", "text")
    types = {c: rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    return rows.mapInArrow(rendered, f"conv_id {types['conv_id']}, turn {types['turn']}, formatted string, loss_start long, loss_end long")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, recovered from its formatted turns alone.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_sha256`` and ``loss_chars`` the text to learn from, unescaped;
    ``formatted_chars`` the training text. Turns are ordered by number, then by
    content. They stream through sorted partitions, so a conversation of any
    length needs the memory of one turn batch.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, turn, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
                if state is None or conv != current:
                    if state:
                        done.append((current, *state))
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse(turn)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                if start is not None:
                    learned = _ESCAPED.sub(r"\1", turn[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode("utf-8", "surrogatepass"))
                state[4] += len(turn)
            yield table(done)
        if state:
            yield table([(current, *state)])

    def table(done: list[tuple]) -> pa.RecordBatch:
        rows = [(c, n, turns.hexdigest(), chars, loss.hexdigest(), total) for c, n, turns, chars, loss, total in done]
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [[]] * 6, out, strict=True)], schema=out)

    id_type = formatted.schema["conv_id"].dataType
    out = pa.schema([("conv_id", pa.int64() if id_type.simpleString() == "bigint" else pa.string())] + [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    rows = formatted if id_type.simpleString() == "bigint" else formatted.withColumn("conv_id", F.col("conv_id").cast("string"))
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(digests, schema)
