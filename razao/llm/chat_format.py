"""Formatting conversations as token sequences with a loss mask, and reading them back."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# How byte-level vocabularies of this kind cut texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The template's marks. Their reserved ids follow the vocabulary's own, in this order.
MARKS = ("<|turn|>", "<|text|>", "<|end|>")

# Strings that this or a common other template reads as control.
CONTROL_STRINGS = (*MARKS, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                   "<|im_start|>", "<|im_end|>", "<|endoftext|>")

# A control string is escaped by a backslash after its first character. One
# that already has backslashes there gets one more, so that this is reversible.
_OPEN = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS))

_encodings: dict[int, tiktoken.Encoding] = {}


def escape(text: str) -> str:
    return _OPEN.sub(r"\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    key = hash(ranks)
    if key not in _encodings:
        pairs = (line.split() for line in ranks.splitlines())
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        marks = {mark: len(merges) + i for i, mark in enumerate(MARKS)}
        _encodings[key] = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                                            special_tokens=marks)
    return _encodings[key]


def _shared_file(spark: SparkSession, path: str):
    with open(path, "rb") as source:
        return spark.sparkContext.broadcast(source.read())


def format_conversations(turns: DataFrame, ranks_file: str, learn_role: str = "assistant") -> DataFrame:
    """Turn conversations into token sequences, one row per turn in order.

    Role and text of a turn are encoded apart, and the reserved ids of the
    marks are put between them, so no text can produce a mark. Control strings
    in texts are escaped too, which keeps the decoded sequence readable.
    Prefix sums of the segments' lengths place each turn, and its loss span
    ``[loss_start, loss_stop)``, in the conversation's sequence; only the texts
    of ``learn_role`` have one. A conversation of any length needs no memory
    beyond single turns.

    ``turns`` needs ``conv_id, turn, role, text``. Nulls in role and text count
    as empty; turns without a number come first; equal numbers are ordered by
    role and text; repeated rows are repeated turns. Returns ``conv_id,
    turn_no, token_ids, token_start, loss_start, loss_stop``, ids packed as
    little-endian unsigned 32-bit integers.
    """
    ranks = _shared_file(turns.sparkSession, ranks_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        turn, text, end = (encoding.encode_single_token(mark) for mark in MARKS)
        for batch in batches:
            heads = encoding.encode_ordinary_batch(list(map(escape, batch.column("role").to_pylist())), num_threads=1)
            bodies = encoding.encode_ordinary_batch(list(map(escape, batch.column("text").to_pylist())), num_threads=1)
            ids = [np.array([turn, *h, text, *b, end], "<u4").tobytes() for h, b in zip(heads, bodies)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "turn", "role", "text")), pa.array(ids, pa.binary()),
                 pa.array([len(h) + 2 for h in heads], pa.int64()), pa.array(list(map(len, bodies)), pa.int64())],
                ["conv_id", "turn", "role", "text", "token_ids", "n_head", "n_text"])

    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    encoded = rows.mapInArrow(encode, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, "
                                      "text string, token_ids binary, n_head long, n_text long")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    length = F.col("n_head") + F.col("n_text") + 1
    learnt = F.col("role") == learn_role
    return encoded.select(
        "*", F.row_number().over(order).alias("turn_no"),
        (F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0)) - length).alias("token_start")
    ).select("conv_id", "turn_no", "token_ids", "token_start",
             F.when(learnt, F.col("token_start") + F.col("n_head")).alias("loss_start"),
             F.when(learnt, F.col("token_start") + F.col("n_head") + F.col("n_text")).alias("loss_stop"))


def conversation_digests(formatted: DataFrame, ranks_file: str) -> DataFrame:
    """Decode formatted conversations and summarise what they hold, for comparison with their source.

    Returns per conversation ``n_turns``; ``turns_sha256`` of role, line feed,
    text, line feed of each turn; length and digest of all text under the loss
    mask; and the length of the decoded sequence with its marks. Turns stream
    through the digests in order, so long conversations need no memory.
    """
    ranks = _shared_file(formatted.sparkSession, ranks_file)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        turn, text, end = (encoding.encode_single_token(mark) for mark in MARKS)
        now, done = None, []
        schema = None

        def close() -> None:
            done.append((now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]))

        def rows() -> pa.RecordBatch:
            columns = [pa.array(c, t.type) for c, t in zip(zip(*done), schema)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            schema = [batch.schema.field("conv_id"), *(pa.field(n, pa.string() if "sha" in n else pa.int64())
                                                       for n in names[1:])]
            for conv, ids, start, loss_start, loss_stop in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "token_ids", "token_start", "loss_start", "loss_stop"))):
                if now is None or now[0] != conv:
                    if now:
                        close()
                    now = [conv, 0, sha256(), 0, sha256(), 0]
                tokens = np.frombuffer(ids, "<u4").tolist()
                at = tokens.index(text)
                if tokens[0] != turn or tokens[-1] != end:
                    raise ValueError(f"conversation {conv} has a turn without its marks")
                role, body = encoding.decode(tokens[1:at]), encoding.decode(tokens[at + 1:-1])
                now[1] += 1
                now[2].update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                if loss_start is not None:
                    learnt = unescape(encoding.decode(tokens[loss_start - start:loss_stop - start]))
                    now[3] += len(learnt)
                    now[4].update(learnt.encode())
                now[5] += len(role) + len(body) + sum(map(len, MARKS))
            if done:
                yield rows()
        if now:
            close()
            yield rows()

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")


def formatted_conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations and report what is read back from the result."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return conversation_digests(format_conversations(turns, ranks_file), ranks_file)
