"""SentencePiece encoding and decoding with a streaming Viterbi search.

The pieces that can end at a character are tried against the best path to
where they begin, and each place keeps one way back. Only places less than the
longest piece away can still be extended, so a window of them is enough. Once
the ways back from the whole window meet at one boundary, all ids before it
are final and leave the search, so a text of any length is encoded in bounded
memory.

The vocabulary ranks merges, not single pieces. A path is therefore allowed
only if each two neighbours stay apart when merges run over their joint text;
then exactly one path leads to each place, and it is the one that merging the
whole text would give.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import column_udf, rows_of

_SPACE = "▁"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Spaces and then Latin letters or other characters, never both.
_PARTS = re.compile(f"{_SPACE}*[{_LATIN}]+|{_SPACE}*[^{_SPACE}{_LATIN}]+|{_SPACE}+")
_LONGEST_KEPT = 48
#: Words in each of two memories, the older of which is given up when the other is full; and pairs of pieces.
_KEPT, _PAIRS = 180_000, 400_000


class PieceCodec:
    """Encodes and decodes with one vocabulary file."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces: dict[str, int] = {}
        self.written: list[bytes] = []
        self.bytes: dict[int, int] = {}
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece, 16) if piece.startswith("0x") else int(piece[1:-1], 16)] = i
                self.written.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.written.append(b"")
            else:
                self.pieces[piece] = i
                self.written.append(piece.replace(_SPACE, " ").encode())
        self.rank = {p: -model.get_score(i) for p, i in self.pieces.items()}
        self.longest = max(map(len, self.pieces))
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._apart: dict[tuple[str, str], bool] = {}
        #: Whether no piece reaches from one part of a text into the next.
        self.by_part = all(map(_PARTS.fullmatch, self.pieces))

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit bytes; null is an empty text."""
        return b"".join(self.search(_SPACE + text.replace(" ", _SPACE))) if text else b""

    def search(self, text: str) -> Iterator[bytes]:
        """The ids of a marked text, in stretches as soon as they are final.

        The window moves over the whole text. Between letters and other characters no
        piece reaches across, so all paths meet there and what lies before is
        final. From such a place a part that was searched before is taken in one step.
        """
        for part in _PARTS.finditer(text) if self.by_part else [re.match("(?s).*", text)]:
            part = part[0]
            ids = self._known.get(part)
            if ids is None and len(part) > _LONGEST_KEPT:
                yield from self._steps(part)
                continue
            if ids is None:
                ids = self._older.get(part)
                if ids is None:
                    ids = b"".join(self._steps(part))
                if len(self._known) >= _KEPT:
                    self._known, self._older = {}, self._known
                self._known[part] = ids
            yield ids

    def _steps(self, text: str) -> Iterator[bytes]:
        """Searches a text character by character; ids leave the window where all paths meet."""
        pieces, longest, apart = self.pieces, self.longest, self._apart.get
        #: The piece that ends at each place since ``base``.
        back: list[str] = [""]
        base = 0
        for end in range(1, len(text) + 1):
            # Just one of the pieces that end here is allowed, and most are short.
            for begin in range(end - 1, max(base, end - longest) - 1, -1):
                piece = text[begin:end]
                if piece in pieces or begin == end - 1:
                    before = back[begin - base]
                    known = apart((before, piece)) if before else True
                    if self.stay_apart(before, piece) if known is None else known:
                        back.append(piece)
                        break
            if end - base >= 2 * longest:
                boundary = self._meeting(back, base, end)
                if boundary > base:
                    yield self._ids(back, base, boundary)
                    back, base = back[boundary - base :], boundary
        yield self._ids(back, base, len(text))

    def _meeting(self, back: list[str], base: int, end: int) -> int:
        """The last boundary that the paths to all places of the window share."""
        places = set(range(end - self.longest + 1, end + 1))
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - len(back[last - base]) if last > base else base)
        return places.pop()

    def _ids(self, back: list[str], base: int, end: int) -> bytes:
        found = []
        while end > base:
            piece = back[end - base]
            found.append(piece)
            end -= len(piece)
        ids = []
        for piece in reversed(found):
            if piece in self.pieces:
                ids.append(self.pieces[piece])
            else:
                ids += [self.bytes[b] for b in piece.encode()]
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the joint text of two pieces gives just these two."""
        if len(self._apart) >= _PAIRS:
            self._apart.clear()
        found = self._apart[left, right] = self._merged(left + right) == [left, right]
        return found

    def _merged(self, text: str) -> list[str]:
        parts, rank = list(text), self.rank
        while True:
            ranks = [rank.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
            best = min(ranks, default=float("inf"))
            if best == float("inf"):
                return parts
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def decode(self, ids: bytes) -> str:
        """The text of ids; the space that encoding puts before it goes."""
        text = b"".join(map(self.written.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")
        return text.removeprefix(" ")


@functools.cache
def codec(path: str) -> PieceCodec:
    """The codec of a vocabulary file; each Python worker keeps one."""
    return PieceCodec(path)


def encoded(text: Column | str, vocabulary: str) -> Column:
    """Ids of a text column, as little-endian unsigned 32-bit bytes.

    A null text is an empty one. The character U+2581 means a space to the
    vocabulary and is encoded as one.
    """
    return column_udf(lambda t: codec(vocabulary).encode(t), "binary")(text)


def decoded(ids: Column | str, vocabulary: str) -> Column:
    """The texts that :func:`encoded` was given."""
    return column_udf(lambda i: codec(vocabulary).decode(i), "string")(ids)
