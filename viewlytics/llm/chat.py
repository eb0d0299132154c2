"""Chat formatting: turns are laid out byte by byte in one Arrow buffer, with a mask over the assistant's words.

A turn reads ``<|role|>``, a newline, its text, ``<|end|>`` and a newline.
Inside roles and texts a backslash is doubled and ``<|`` becomes ``<\\|``; in
roles every ``<`` and ``|`` gets a backslash.  So no text can pose as a mark,
and unescaping gives it back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, ROLE_END, TURN_END = b"<|", b"|>\n", b"<|end|>\n"
FORMATTED = "conv_id long, n_turns long, formatted string, loss array<struct<start: int, end: int>>"
#: Bytes copied together, which bounds the memory of the scatter indices; and the most that one Arrow string array holds.
SLICE = 1 << 20
MOST_BYTES = 2**31 - 1
TURN = re.compile(r"<\|((?:[^\\<]|\\.|<(?!\|))*?)\|>\n((?:[^\\<]|\\.|<(?!\|))*+)<\|end\|>\n", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.replace_substring(pc.fill_null(texts, ""), "\\", "\\\\"), "<|", "<\\|")


def escape_role(roles: pa.Array) -> pa.Array:
    for mark in "\\<|":
        roles = pc.replace_substring(pc.fill_null(roles, ""), mark, f"\\{mark}")
    return roles


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Character data of a string array, and the offsets of its values."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), at


def scatter(out: np.ndarray, places: np.ndarray, data: np.ndarray, sources: np.ndarray, sizes: np.ndarray) -> None:
    """Copy segments of ``data`` to their places in ``out``, a slice of bytes at a time."""
    ends = np.cumsum(sizes)
    shift_out, shift_in = places - ends + sizes, sources - ends + sizes
    for start in range(0, int(ends[-1]) if len(ends) else 0, SLICE):
        at = np.arange(start, min(start + SLICE, int(ends[-1])))
        segment = np.searchsorted(ends, at, "right")
        out[at + shift_out[segment]] = data[at + shift_in[segment]]


def assemble(turns: pa.Table) -> Iterator[pa.RecordBatch]:
    """One row a conversation from whole conversations in order (conv_id, role, text).

    Conversations that don't fit one array together come in several; a single
    one of over 2 GB is an error, as no string can hold it.
    """
    n = turns.num_rows
    column = lambda name: turns[name].combine_chunks()
    roles, texts = escape_role(column("role")), escape(column("text"))
    fixed = lambda mark: (np.frombuffer(mark, np.uint8), np.zeros(n, np.int64), np.full(n, len(mark)))
    parts = []
    for part in (OPEN, roles, ROLE_END, texts, TURN_END):
        if isinstance(part, bytes):
            parts.append(fixed(part))
        else:
            data, at = _bytes(part)
            parts.append((data, at[:-1], np.diff(at)))
    lengths = np.stack([size for _, _, size in parts], axis=1)
    ends = np.cumsum(lengths.ravel())
    starts = (ends - lengths.ravel()).reshape(n, -1)
    ids = column("conv_id").to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    if ends[-1] > MOST_BYTES:
        if len(first) == 1:
            raise ValueError(f"conversation {ids[0]} takes {ends[-1]} bytes, more than a string can hold")
        half = int(first[len(first) // 2])
        yield from assemble(turns.slice(0, half))
        yield from assemble(turns.slice(half))
        return
    out = np.empty(ends[-1], np.uint8)
    for k, (data, source, size) in enumerate(parts):
        scatter(out, starts[:, k], data, source, size)

    row_ends = np.append(first[1:], n)
    offsets = np.append(starts[first, 0], ends[-1]).astype(np.int32)
    # The mask counts code points: bytes that do not continue a character.
    points = lambda a: pc.utf8_length(a).to_numpy(zero_copy_only=False).astype(np.int64)
    text_points = points(texts)
    before = len(OPEN) + points(roles) + len(ROLE_END)
    turn_points = before + text_points + len(TURN_END)
    position = np.cumsum(turn_points) - turn_points
    position -= np.repeat(position[first], row_ends - first)
    spoken = pc.fill_null(pc.equal(column("role"), "assistant"), False).to_numpy(zero_copy_only=False)
    start = (position + before)[spoken].astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(start), pa.array(start + text_points[spoken].astype(np.int32))], ["start", "end"])
    span_offsets = np.append(0, np.cumsum(spoken))[np.append(first, n)].astype(np.int32)
    yield pa.RecordBatch.from_arrays(
        [
            column("conv_id").take(pa.array(first)),
            pa.array(row_ends - first),
            pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out)),
            pa.ListArray.from_arrays(pa.array(span_offsets), spans),
        ],
        ["conv_id", "n_turns", "formatted", "loss"],
    )


def _format_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble sorted turns; the last conversation of a batch waits for its possible rest."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ids = batch.column("conv_id")
        last = ids[-1].as_py()
        if waiting and waiting[-1].column("conv_id")[-1].as_py() == last:
            waiting.append(batch)
            continue
        cut = pc.index(ids, last).as_py()
        whole = [*waiting, batch.slice(0, cut)]
        if sum(x.num_rows for x in whole):
            yield from assemble(pa.Table.from_batches(whole))
        waiting = [batch.slice(cut)]
    if waiting:
        yield from assemble(pa.Table.from_batches(waiting))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row a conversation: its formatted text, and the code-point spans of what the assistant says.

    Turns (conv_id, turn, role, text) are put in order of turn, equal ones by
    role and text.  Null roles and texts count as empty; repeated rows are
    formatted as often as they occur.  Rows without a conv_id are left out, as
    they belong to no conversation.
    """
    ordered = (
        turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    return ordered.mapInArrow(_format_sorted, FORMATTED)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def masked_text(formatted: Column, loss: Column) -> Column:
    """Everything under the loss mask, joined and unescaped."""
    joined = F.array_join(F.transform(loss, lambda s: F.substring(formatted, s["start"] + 1, s["end"] - s["start"])), "")
    return F.regexp_replace(joined, r"(?s)\\(.)", "$1")


def turns_digest(formatted: Column) -> Column:
    """Number of turns read back from a formatted conversation, and the SHA-256 of role, newline, text, newline of each."""

    @F.pandas_udf("n_turns long, turns_sha256 string")
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            turns = [read_back(x) for x in batch]
            joined = ["".join(f"{role}\n{text}\n" for role, text in x) for x in turns]
            yield pd.DataFrame({"n_turns": [len(x) for x in turns], "turns_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in joined]})

    return digest(formatted)
