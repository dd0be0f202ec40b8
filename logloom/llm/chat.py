"""Format conversations as chat training text with a loss mask.

A turn is written as

    <|im_start|>role\\ntext<|im_end|>\\n

and the loss mask covers the texts of assistant turns.  Inside a role or text
a backslash is put between `<` and `|` (`<|` becomes `<\\|`, `<\\|` becomes
`<\\\\|`, and so on), so the template's marks appear nowhere else and taking
one backslash away restores the text.  A line break or backslash in a role is
written as `\\n` or `\\\\`."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrow import slices

START, END = b"<|im_start|>", b"<|im_end|>\n"
LOSS_ROLE = "assistant"
_SPANS = "array<struct<start:bigint,end:bigint>>"


def _escaped(values: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(values, r"<(\\*)\|", r"<\\\1|")


def _bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values as one run of bytes, and where each begins (and the last ends)."""
    _, offsets, data = values.buffers()
    places = np.frombuffer(offsets, dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8)[places[0] : places[-1]], places - places[0]


def _assembled(turns: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Each turn's formatted text, and where in it the escaped text begins and ends.

    The lengths of the five segments of every turn give all offsets at once;
    each kind of segment is then scattered into one buffer."""
    role = pc.fill_null(turns["role"].combine_chunks().cast(pa.large_string()), "")
    role = pc.replace_substring(pc.replace_substring(role, "\\", "\\\\"), "\n", "\\n")
    text = pc.fill_null(turns["text"].combine_chunks().cast(pa.large_string()), "")
    n = len(turns)
    constant = lambda value: (np.tile(np.frombuffer(value, dtype=np.uint8), n), np.arange(n + 1) * len(value))
    segments = [constant(START), _bytes(_escaped(role)), constant(b"\n"), _bytes(_escaped(text)), constant(END)]
    lengths = np.stack([np.diff(places) for _, places in segments], axis=1)
    ends = np.cumsum(lengths).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]), dtype=np.uint8)
    for k, (data, places) in enumerate(segments):
        out[np.arange(len(data)) + np.repeat(starts[:, k] - places[:-1], lengths[:, k])] = data
    offsets = np.append(starts[:, 0], ends[-1, -1])
    turn = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out))
    return turn, starts[:, 3] - starts[:, 0], ends[:, 3] - starts[:, 0]


def format_chats(turns: DataFrame) -> DataFrame:
    """One row a conversation: conv_id, formatted (the text) and loss.

    turns: conv_id, turn, role, text; other columns are left out.  loss lists
    the byte ranges [start, end) of formatted, as UTF-8, that hold assistant
    texts, an empty text's range included.

    Turns are in ascending order of turn, null first; equal turns are ordered
    by role and text, and repeated rows all stay.  A null role or text is
    empty.  Rows with a null conv_id form one conversation."""
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def turn_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows, _ in slices(batch)):
            formatted, start, end = _assembled(pa.Table.from_batches([rows]))
            order = [rows.column(c) for c in ("conv_id", "turn", "role")]
            trained = pc.fill_null(pc.equal(rows.column("role"), LOSS_ROLE), False)
            yield pa.RecordBatch.from_arrays(
                [*order, formatted.cast(pa.string()), trained, pa.array(start), pa.array(end)],
                ["conv_id", "turn", "role", "formatted", "trained", "start", "end"],
            )

    turn_type = turns.schema["turn"].dataType.simpleString()
    written = turns.select("conv_id", "turn", "role", "text").mapInArrow(
        turn_texts,
        f"conv_id {id_type}, turn {turn_type}, role string, formatted string, trained boolean, "
        "start bigint, end bigint",
    )
    grouped = written.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "formatted", "trained", "start", "end")
    )).alias("turns"))
    return grouped.select("conv_id", F.array_join("turns.formatted", "").alias("formatted"), _loss().alias("loss"))


def _loss():
    """The ranges of trained texts, moved by the length of the turns before."""
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(done, turn):
        span = F.struct((done["at"] + turn["start"]).alias("start"), (done["at"] + turn["end"]).alias("end"))
        spans = F.when(turn["trained"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((done["at"] + F.octet_length(turn["formatted"])).alias("at"), spans.alias("spans"))

    return F.aggregate("turns", state, add, lambda done: done["spans"])


def _restored(text: bytes) -> bytes:
    return re.sub(rb"<\\(\\*)\|", rb"<\1|", text)


def parse_chat(formatted: bytes) -> list[tuple[str, str]]:
    """The (role, text) turns that a formatted conversation was made of."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn[: -len(END)].partition(b"\n")
        role = re.sub(rb"\\(.)", lambda m: b"\n" if m[1] == b"n" else m[1], _restored(role))
        turns.append((role.decode(), _restored(text).decode()))
    return turns


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break for
    each turn), loss_chars and loss_sha256 (the texts under the loss mask,
    joined) and formatted_chars."""

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in (part for batch in batches for part in slices(batch, "formatted")):
            rows = []
            for data, loss in zip(texts, batch.column("loss").to_pylist()):
                own = parse_chat(data)
                said = b"".join(_restored(data[s["start"] : s["end"]]) for s in loss)
                rows.append((
                    len(own), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest(),
                    len(said.decode()), hashlib.sha256(said).hexdigest(), len(data.decode()),
                ))
            if rows:
                columns = [pa.array(list(c)) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], [
                    "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
                ])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return format_chats(turns).mapInArrow(
        digests,
        f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint",
    )
