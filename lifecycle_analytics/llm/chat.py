"""Conversations formatted for training by a compiled template, and read back.

Control strings start with ``<|``.  Where a text holds one, a backslash is put
before its bar; where it already holds such backslashes, one more.  No text
can thus open or close a turn, and the original is always recovered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecycle_analytics.llm.template import compile_template

TEMPLATE = ("{% for turn in turns %}<|im_start|>{{ turn.role | line }}\n"
            "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
            "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """Like ``escape``, for a text that must stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS = {"escape": escape, "line": escape_line}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, str))
        if size > limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*waiting), schema.types)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*waiting), schema.types)], schema=schema)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """conv_id, piece, text and learnt: each conversation's formatted text in pieces.

    The pieces of a conversation, in order and joined, are its formatted text;
    ``learnt`` marks what lies under the loss mask.  Turns are ordered by
    ``turn`` (null first), then role and text; a null role or text is empty.
    Conversations are rendered turn by turn, so one may be of any length.
    Further columns are ignored.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("text", pa.string()), ("learnt", pa.bool_())])

    def run(batches):
        render = compile_template(template, FILTERS)

        def pieces():
            for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
                turns = ({"role": role, "text": text} for _, role, text in rows)
                whole = groupby(render({"turns": turns}), key=lambda piece: piece[1])
                for i, (learnt, same) in enumerate(whole):
                    yield conversation, i, "".join(text for text, _ in same), learnt
        yield from _batches(pieces(), schema)

    empty = {c: F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")}
    ordered = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *empty.values())
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return (ordered.select("conv_id", "role", "text")
            .mapInArrow(run, "conv_id long, piece long, text string, learnt boolean"))


def read_turns(texts: Iterator[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation that comes in pieces."""
    waiting = ""
    for text in texts:
        waiting += text
        end = 0
        if "<|im_end|>\n" in text or waiting.endswith("<|im_end|>\n"):
            for turn in _TURN.finditer(waiting):
                if turn.start() != end:
                    raise ValueError("text between turns")
                yield unescape_line(turn[1]), unescape(turn[2])
                end = turn.end()
        waiting = waiting[end:]
    if waiting:
        raise ValueError("a turn has no end")


def read_conversations(pieces: DataFrame) -> DataFrame:
    """Digests of the conversations that formatted pieces hold.

    Columns: conv_id, n_turns, turns_sha256 (each turn's role and text, a line
    end after either), loss_chars and loss_sha256 (the unescaped texts under
    the loss mask) and formatted_chars.
    """
    names = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in names.split(", ")])

    def run(batches):
        def conversations():
            for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
                said, learnt, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

                def texts(rows=rows, learnt=learnt, counts=counts):
                    for _, text, under_mask in rows:
                        counts[2] += len(text)
                        if under_mask:
                            original = unescape(text)
                            counts[1] += len(original)
                            learnt.update(original.encode("utf-8", "surrogatepass"))
                        yield text

                for role, text in read_turns(texts()):
                    counts[0] += 1
                    said.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                yield conversation, counts[0], said.hexdigest(), counts[1], learnt.hexdigest(), counts[2]
        yield from _batches(conversations(), schema)

    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return ordered.select("conv_id", "text", "learnt").mapInArrow(run, names)
