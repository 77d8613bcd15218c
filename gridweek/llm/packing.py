"""Packs tokenised documents into training sequences of one length.

Each task streams its documents and keeps a fixed number of windows open. A
piece goes where it leaves the least room (best fit); if it fits nowhere, the
fullest window is emitted and a new one opened. What is still open at the end
of the tasks is a bounded amount per task; those pieces are dealt to few tasks,
which fill all their windows but one, until a single window is left.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweek.llm.staging import staged
from gridweek.llm.tokens import ID_TYPE, word_encoder

WIDTH = ID_TYPE.itemsize
#: Tokens of unfinished windows that one merging task takes.
MERGE_TOKENS = 1 << 22
#: A window is passed over for a cut piece if it has less room than this.
LEAST_CUT = 16

PIECES = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("ids", pa.binary()),
        ("unfinished", pa.bool_()),
    ]
)
PIECE_COLUMNS = "sequence_id long, offset long, doc_id long, start long, doc_tokens long, ids binary, unfinished boolean"

#: Of a document: id, number of ids before the piece, number of its ids, the piece's ids.
Piece = tuple[int | None, int, int, bytes]


class Windows:
    """Open windows of ``length`` tokens, at most ``limit`` of them (None: no limit)."""

    def __init__(self, length: int, limit: int | None = None):
        self.length, self.limit = length, limit
        self.room: list[tuple[int, int]] = []  # (free tokens, window), fullest first
        self.pieces: dict[int, list[Piece]] = {}
        self.opened = 0

    def add(self, piece: Piece) -> list[list[Piece]]:
        """Place a piece best-fit; returns the windows that are emitted for it or filled by it."""
        size, emitted = len(piece[3]) // WIDTH, []
        at = bisect_left(self.room, (size,))
        if at < len(self.room):
            free, window = self.room.pop(at)
        else:
            if len(self.room) == self.limit:
                emitted.append(self.pieces.pop(self.room.pop(0)[1]))
            free, window = self.length, self.opened
            self.opened += 1
            self.pieces[window] = []
        self.pieces[window].append(piece)
        if free > size:
            insort(self.room, (free - size, window))
        else:
            emitted.append(self.pieces.pop(window))
        return emitted


def cut(piece: Piece, tokens: int) -> tuple[Piece, Piece]:
    doc_id, start, total, ids = piece
    return (doc_id, start, total, ids[: tokens * WIDTH]), (doc_id, start + tokens, total, ids[tokens * WIDTH :])


def filled(pieces: list[Piece], length: int) -> list[list[Piece]]:
    """Windows of ``pieces``, of which all but the last are full or nearly so.

    Pieces are placed by falling length, best-fit. The emptiest windows are then
    emptied into the room that the fullest have left, cutting pieces to size.
    """
    windows = Windows(length)
    done = []
    for piece in sorted(pieces, key=lambda p: (-len(p[3]), p[0] is None, p[0] or 0, p[1])):
        done += windows.add(piece)
    room = list(windows.room)
    while len(room) > 1:
        free, window = room.pop(0)
        while free >= LEAST_CUT and room:
            left, source = room[-1]
            piece = windows.pieces[source].pop()
            size = len(piece[3]) // WIDTH
            if size > free:
                piece, rest = cut(piece, free)
                windows.pieces[source].append(rest)
                size = free
            windows.pieces[window].append(piece)
            free -= size
            room[-1] = (left + size, source)
            if not windows.pieces[source]:
                room.pop()
        done.append(windows.pieces[window])
    return done + [windows.pieces[window] for _, window in room]


class _Rows:
    """Collects rows of pieces; sequence ids are unique over rounds and tasks."""

    def __init__(self, merge_round: int):
        self.next = (merge_round << 56) + (TaskContext.get().partitionId() << 32)
        self.rows: list[tuple] = []

    def add(self, window: list[Piece], unfinished: bool = False) -> None:
        offset = 0
        for doc_id, start, total, ids in window:
            self.rows.append((self.next, offset, doc_id, start, total, ids, unfinished))
            offset += len(ids) // WIDTH
        self.next += 1

    def batch(self) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [[] for _ in PIECES]
        arrays = [pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)]
        self.rows = []
        return pa.record_batch(arrays, schema=PIECES)


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, length: int = 2048, open_windows: int = 64
) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``length`` tokens.

    A document is its text's ids (``tokenizer``: path of a file for the
    tokenizers library, see ``tokens``) and ``end_id``; a null or empty text is
    ``end_id`` alone. Returns ``sequence_id``, ``offset`` (where the piece begins
    there), ``doc_id``, ``start`` (where it begins in its document),
    ``doc_tokens`` (length of the document) and ``ids`` (little-endian unsigned
    32-bit numbers). Documents are only cut if they are longer than a sequence or
    to fill up leftovers. Repeated rows and null ids are packed like any other
    row. Only ``doc_id`` and ``text`` are read.
    """
    end = end_id.to_bytes(WIDTH, "little")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        windows, out = Windows(length, open_windows), _Rows(0)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
                ids = encoder.encode(text.as_py()) + end
                rest = (doc_id, 0, len(ids) // WIDTH, ids)
                while len(rest[3]) >= length * WIDTH:
                    whole, rest = cut(rest, length)
                    out.add([whole])
                for done in windows.add(rest) if rest[3] else []:
                    out.add(done)
            yield out.batch()
        for window in windows.pieces.values():
            out.add(window, unfinished=True)
        yield out.batch()

    def merge(merge_round: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
            out = _Rows(merge_round)
            windows = filled(pieces, length)
            for n, window in enumerate(windows, 1):
                out.add(window, unfinished=n == len(windows) and not last)
            yield out.batch()

        return run

    source = documents.select(F.col("doc_id").cast("long"), "text")
    packed = staged(source.mapInArrow(stream, PIECE_COLUMNS), "packed")
    finished = packed.filter("NOT unfinished")
    merge_round, tasks = 0, None
    while tasks != 1:
        merge_round += 1
        left = packed.filter("unfinished").select("doc_id", "start", "doc_tokens", "ids")
        tokens = left.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
        tasks = 1 + tokens // WIDTH // MERGE_TOKENS
        merged = left.repartition(tasks).mapInArrow(merge(merge_round, tasks == 1), PIECE_COLUMNS)
        packed = staged(merged, "packed")
        finished = finished.unionByName(packed.filter("NOT unfinished"))
    return finished.drop("unfinished")
