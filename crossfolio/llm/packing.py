"""Packing of tokenised documents into sequences of one length.

Documents give full windows of their own first. What remains of each is packed
by multiway differencing (Karmarkar-Karp): partial partitions with the largest
imbalance are merged so that heavy windows meet light ones, and there is one
window more whenever one would overflow. Then the lightest windows are cut up
to fill the gaps of the others exactly; what is left goes on to the documents
that follow. The last left-over of a task becomes sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import rows_of
from .tokens import word_encoder

#: Remainders are packed when they would fill so many windows.
WINDOWS_AT_ONCE = 48

_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


class Piece(NamedTuple):
    """Consecutive ids of one document, four bytes each."""

    doc_id: int
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def size(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` ids and the rest."""
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Splits items into ``windows`` parts of near-equal total size.

    Returns the items' positions by part. The two partial partitions with the
    widest gap between their heaviest and lightest part are merged, heaviest
    with lightest, until one partition is left.
    """
    heap = []
    for i, size in enumerate(sizes):
        heap.append((-size, i, [(size, [i])] + [(0, [])] * (windows - 1)))
    if windows == 1 or not heap:
        return [list(range(len(sizes)))] + [[]] * (windows - 1)
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, one = heapq.heappop(heap)
        other = heap[0][2]
        merged = [(a + b, x + y if y else x) for (a, x), (b, y) in zip(one, reversed(other))]
        merged.sort(key=lambda part: -part[0])
        heapq.heapreplace(heap, (merged[-1][0] - merged[0][0], order, merged))
    return [items for _, items in heap[0][2]]


def near_equal_windows(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Pieces in as few windows as differencing fits them into, fullest first."""
    sizes = [p.size for p in pieces]
    count = max(1, -(-sum(sizes) // capacity))
    while True:
        parts = differencing(sizes, count)
        over = sum(max(0, sum(sizes[i] for i in part) - capacity) for part in parts)
        if not over:
            break
        count += max(1, over // capacity)
    parts.sort(key=lambda part: -sum(sizes[i] for i in part))
    return [[pieces[i] for i in part] for part in parts if part]


def filled(windows: list[list[Piece]], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Fills windows to the brim with the pieces of the lightest ones.

    Returns the full windows and the pieces that are left, less than one window.
    """
    full, spare, light = [], [], len(windows)
    for i, window in enumerate(windows):
        if i >= light:
            break
        gap = capacity - sum(p.size for p in window)
        while gap:
            if not spare:
                light -= 1
                if light <= i:
                    return full, window
                spare = list(windows[light])
            piece = spare.pop()
            if piece.size > gap:
                piece, rest = piece.cut(gap)
                spare.append(rest)
            window.append(piece)
            gap -= piece.size
        full.append(window)
    return full, spare


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cuts pieces into sequences whose lengths are falling powers of two."""
    pieces = pieces[::-1]
    left = sum(p.size for p in pieces)
    while left:
        room = size = 1 << (left.bit_length() - 1)
        sequence = []
        while room:
            piece = pieces.pop()
            if piece.size > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            sequence.append(piece)
            room -= piece.size
        left -= size
        yield sequence


def sequences(documents: Iterator[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Packs whole documents into sequences; holds a few dozen windows at a time."""
    waiting, size = [], 0
    for piece in documents:
        whole = piece.size // capacity * capacity
        for at in range(0, whole, capacity):
            yield [piece._replace(start=piece.start + at, ids=piece.ids[4 * at : 4 * (at + capacity)])]
        piece = piece.cut(whole)[1]
        if piece.size:
            waiting.append(piece)
            size += piece.size
        if size >= WINDOWS_AT_ONCE * capacity:
            full, waiting = filled(near_equal_windows(waiting, capacity), capacity)
            size = sum(p.size for p in waiting)
            yield from full
    full, waiting = filled(near_equal_windows(waiting, capacity), capacity)
    yield from full
    yield from powers_of_two(waiting)


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 2048,
    key: str = "doc_id",
    text: str = "text",
    ordinary: bool = False,
) -> DataFrame:
    """Packs the token ids of all documents into sequences.

    Each document is its text's ids and ``end_id``; a null text counts as an
    empty one. One row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (ids of the whole document), ``sequence_id`` and ``offset``
    in that sequence. Sequences have ``capacity`` ids, but for a few of each
    task whose length is a power of two. Each task packs the documents that it
    reads, so nothing is shuffled. Repeated keys are documents of their own, and an
    empty table gives no piece. A special token's string in a text gives that
    token, unless texts are taken as ``ordinary`` ones throughout.
    """
    return documents.select(F.col(key).cast("long"), F.col(text)).mapInArrow(
        _packer(vocabulary, end_id, capacity, ordinary), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def _packer(vocabulary: str, end_id: int, capacity: int, ordinary: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(vocabulary, ordinary).encode
        end = end_id.to_bytes(4, "little")
        encoded = ((key, encode(text) + end) for key, text in rows_of(batches))
        documents = (Piece(key, 0, ids, len(ids) // 4) for key, ids in encoded)
        first = TaskContext.get().partitionId() << 40
        rows, size = [], 0
        for number, sequence in enumerate(sequences(documents, capacity), first):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, p.size, p.ids, p.doc_tokens, number, offset))
                offset += p.size
            size += offset
            if size >= 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    return run
