"""Conversations as training examples, one for each assistant turn."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestat.llm.batches import small_batches

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

# Strings that this or another common template reads as control: inside a
# text, a backslash behind the first character takes that meaning away.
CONTROL = re.compile(r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])")
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)

# Formatted characters held before a batch of examples is handed on.
BATCH_CHARS = 4 << 20


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted string."""
    return [(unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]


EXAMPLES = "conv_id long, example int, formatted string, loss_start int, loss_end int, complete boolean"


def expand_replies(turns: DataFrame) -> DataFrame:
    """One example per assistant turn: all turns before it as context, and the
    reply, whose text alone is trained on.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by turn, then role and text, so repeated turns all stay;
    null roles and texts are empty, and rows without conv_id form one
    conversation.  Output: example (from 0), formatted, loss_start and
    loss_end (code points of the trained text), complete (the example holds
    the whole conversation).  When turns follow the last reply, a last example
    without trained text holds them all.

    A conversation passes through one task turn by turn, which holds only the
    text so far.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        current, context, example, pending = object(), "", 0, None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                              names=["conv_id", "example", "formatted", "loss_start", "loss_end", "complete"])

        def close() -> list[tuple]:
            """What is left to emit of the current conversation."""
            if pending and len(pending[2]) == len(context):
                return [(*pending, True)]
            last = [(current, example, context, len(context), len(context), True)] if context else []
            return [(*pending, False), *last] if pending else last

        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != current:
                    rows += close()
                    current, context, example, pending = conv_id, "", 0, None
                elif pending:
                    rows.append((*pending, False))
                    pending = None
                held += len(context)
                body = escape(text or "")
                context += f"{TURN_START}{escape_role(role or '')}\n"
                start = len(context)
                context += f"{body}{TURN_END}\n"
                if role == TRAINED_ROLE:
                    pending = (current, example, context, start, start + len(body))
                    example += 1
                if held > BATCH_CHARS and rows:
                    yield batch_of(rows)
                    rows, held = [], 0
        rows += close()
        if rows:
            yield batch_of(rows)

    ordered = small_batches(turns).select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(expand, EXAMPLES)


def read_examples(examples: DataFrame) -> DataFrame:
    """What the examples say, each read on its own: the trained text
    (``reply``) and, for complete ones, the number of turns and their text,
    each as role, line end, text, line end."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.to_pydict()
            replies, counts, turns = [], [], []
            for text, start, end, complete in zip(*(columns[c] for c in ("formatted", "loss_start", "loss_end", "complete"))):
                parsed = parse(text) if complete else None
                replies.append(unescape(text[start:end]))
                counts.append(len(parsed) if complete else None)
                turns.append("".join(f"{r}\n{t}\n" for r, t in parsed) if complete else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("example"), pa.array(map(len, columns["formatted"]), pa.int64()),
                 pa.array(replies, pa.string()), pa.array(counts, pa.int64()), pa.array(turns, pa.string())],
                names=["conv_id", "example", "n_chars", "reply", "n_turns", "turns"])

    return examples.mapInArrow(
        read, "conv_id long, example int, n_chars long, reply string, n_turns long, turns string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: per conversation the turns and
    the trained text that its examples hold, as digests."""
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda r: r["reply"]), "")
    read = read_examples(expand_replies(turns)).groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max(F.sha2(F.col("turns").cast("binary"), 256)).alias("turns_sha256"),
        replies.alias("replies"), F.sum("n_chars").alias("formatted_chars"))
    return read.select(
        "conv_id", "n_turns", "turns_sha256", F.length("replies").cast("long").alias("loss_chars"),
        F.sha2(F.col("replies").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
