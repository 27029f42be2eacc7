"""Chat formatting with a loss mask over tokens.

A conversation is written as one text, turn after turn:

    [INST]role[/INST]text</s>

The control strings are tokens of their own. Where a role or text holds one,
or what an escaped one looks like, a backslash goes after its first character,
so a text cannot open or close a turn and reading undoes the change. The whole
conversation is encoded once, with the place of each token in the text. The
tokens to learn are those that lie in an assistant's text; as turns and tokens
are both in order, binary search finds them.
"""

from __future__ import annotations

import functools
import re
from itertools import chain
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import rows_of

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
_CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/s>)")
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)


def escape(text: str | None) -> str:
    """``text`` without control strings; null is an empty text."""
    return _CONTROL.sub(r"\1\\\2\3", text or "")


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str | None, str | None]], learned: str = "assistant") -> tuple[str, list[int]]:
    """The text of (role, text) turns, and where learned texts begin and end in it.

    The places are in order: begin, end, begin, end and so on.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{escape(role)}{CLOSE}", escape(text)
        if role == learned and body:
            spans += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def token_mask(begins: np.ndarray, spans: list[int]) -> np.ndarray:
    """For each token, by the character where it begins, whether it lies in a span."""
    mask = np.zeros(len(begins), dtype=bool)
    for begin, end in np.searchsorted(begins, spans).reshape(-1, 2):
        mask[begin:end] = True
    return mask


@functools.cache
def _tokenizer(path: str):
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_tokens([AddedToken(c, normalized=False, special=False) for c in (OPEN, CLOSE, END)])
    tokenizer.encode_special_tokens = True
    return tokenizer


def format_conversations(
    conversations: DataFrame, vocabulary: str, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``ids``, ``begins``
    (the character where each token begins) and ``mask`` (1 where the loss
    counts, else 0). The last three are binary: little-endian unsigned 32-bit
    numbers and, for the mask, a byte per token.

    Turns are in order of ``turn``, then of role and text, nulls first. A null
    role or text is an empty one. The control strings have the ids that follow
    the vocabulary's. A conversation is one row, so it has to fit into one. An empty
    table gives no row.
    """
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))))
    whole = conversations.groupBy(F.col(key).cast("long").alias("conv_id")).agg(turns.alias("turns"))
    return whole.select("conv_id", "turns.role", "turns.text").mapInArrow(
        _formatter(vocabulary), "conv_id long, formatted string, ids binary, begins binary, mask binary"
    )


def _formatter(vocabulary: str) -> Callable:
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.binary()]
    names = ["conv_id", "formatted", "ids", "begins", "mask"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        for batch in batches:
            rows = []
            for key, roles, texts in rows_of(iter([batch])):
                formatted, spans = render(list(zip(roles, texts)))
                encoded = tokenizer.encode(formatted, add_special_tokens=False)
                ids = np.array(encoded.ids, dtype="<u4")
                begins = np.fromiter(chain.from_iterable(encoded.offsets), dtype="<u4", count=2 * len(ids))[::2]
                rows.append((key, formatted, ids.tobytes(), begins.tobytes(), token_mask(begins, spans).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return run


def learned_text(formatted: str, begins: bytes, mask: bytes) -> str:
    """The text under the mask, unescaped.

    A run of masked tokens is one turn's text; it ends where the next token begins.
    """
    places = np.append(np.frombuffer(begins, dtype="<u4"), len(formatted))
    turns = np.flatnonzero(np.diff(np.frombuffer(mask, dtype=np.int8), prepend=0, append=0))
    edges = places[turns].tolist()
    return "".join(unescape(formatted[begin:end]) for begin, end in zip(edges[::2], edges[1::2]))
