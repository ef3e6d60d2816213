"""Packing documents into training windows of one length."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from sunledger.llm.tokens import ID_BYTES, word_encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[: at * ID_BYTES]),
                self._replace(ids=self.ids[at * ID_BYTES:], start=self.start + at))


Window = list[Piece]


class SumOfSquaresPacker:
    """Places pieces online so that few partly filled windows share a fill level.

    The level array counts the open windows at every fill.  A piece goes to
    the level at which the sum of the squared counts grows least, which keeps
    windows of every fill at hand, so that later pieces find an exact fit.
    """

    def __init__(self, width: int, open_limit: int = 1024):
        self.width = width
        self.open_limit = open_limit
        self._open: list[list[Window]] = [[] for _ in range(width)]
        self._n_open = 0
        # What the sum of squares gains by one more window at a level, and
        # loses by one less; full windows are no longer counted.
        self._rise = np.ones(width + 1, np.int64)
        self._rise[width] = 0
        self._fall = np.full(width, -(2**40), np.int64)

    def _recount(self, level: int) -> None:
        count = len(self._open[level])
        self._rise[level] = 2 * count + 1
        self._fall[level] = 2 * count - 1 if count else -(2**40)

    def _best_level(self, length: int) -> int:
        change = self._rise[length + 1:] - self._fall[1: self.width - length + 1]
        if len(change):
            best = len(change) - 1 - int(change[::-1].argmin())  # of equals the fullest
            if change[best] <= self._rise[length]:
                return best + 1
        return 0

    def place(self, piece: Piece) -> Iterator[Window]:
        """Take a document in; yields the windows that it fills."""
        while piece.length >= self.width:
            full, piece = piece.cut(self.width)
            yield [full]
        if not piece.length:
            return
        level = self._best_level(piece.length)
        window: Window = []
        if level:
            window = self._open[level].pop()
            self._n_open -= 1
            self._recount(level)
        window.append(piece)
        fill = level + piece.length
        if fill == self.width:
            yield window
            return
        self._open[fill].append(window)
        self._n_open += 1
        self._recount(fill)
        if self._n_open > self.open_limit:
            yield from self._refilled()

    def _refilled(self) -> Iterator[Window]:
        """Fill the open windows up with one another's pieces; less than one stays open."""
        rest: Window = []
        room = self.width
        for level in range(self.width - 1, 0, -1):
            for window in self._open[level]:
                for piece in window:
                    while piece.length >= room:
                        head, piece = piece.cut(room)
                        yield [*rest, head]
                        rest, room = [], self.width
                    if piece.length:
                        rest.append(piece)
                        room -= piece.length
            if self._open[level]:
                self._open[level] = []
                self._recount(level)
        self._n_open = 0
        if rest:
            self._open[self.width - room].append(rest)
            self._n_open = 1
            self._recount(self.width - room)

    def close(self) -> Iterator[Window]:
        """The last windows: full ones, then ones whose fill is a power of two."""
        yield from self._refilled()
        pieces = [p for level in self._open for window in level for p in window]
        left = sum(p.length for p in pieces)
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                head, tail = pieces[0].cut(min(room, pieces[0].length))
                window.append(head)
                room -= head.length
                pieces[:1] = [tail] if tail.length else []
            yield window


def pack_documents(docs: DataFrame, tokenizer: str, *, width: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack the token ids of all documents into windows of ``width`` ids.

    ``tokenizer`` is the content of a tokenizer file.  Each document's ids are
    followed by ``end_id``; a document longer than a window is cut.  Windows
    are filled within each partition of ``docs``, so no row moves.  Only the
    last windows of a partition may be shorter than ``width``: their length is
    then a power of two, which needs no padding either.

    Returns one row per piece with its ids as little-endian unsigned 32-bit
    integers.  A null or empty text is a document of the end id alone; repeated
    rows and null ids are packed like any others; an empty table gives no row.
    Columns of ``docs`` besides ``doc_id`` and ``text`` are left out.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches):
        encoder = word_encoder(tokenizer)
        packer = SumOfSquaresPacker(width)
        sequence = TaskContext.get().partitionId() << 33

        def rows(windows):
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for p in window:
                    out.append((p.doc_id, p.start, p.length, p.ids, p.doc_tokens, sequence, offset))
                    offset += p.length
                sequence += 1
            return out

        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                out = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(part, 1000).columns)):
                    ids = encoder.encode(text) + end
                    out += rows(packer.place(Piece(doc_id, 0, ids, len(ids) // ID_BYTES)))
                yield _batch(out)
        yield _batch(rows(packer.close()))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


_ARROW_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                           ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _ARROW_PIECES]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW_PIECES)], schema=_ARROW_PIECES)
