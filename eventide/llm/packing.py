"""Pack examples into training sequences under several limits at once.

Each sequence holds at most so many tokens, so many segments (pieces of
examples) and so many tokens that bear loss.  Filling it is vector bin
packing: of the waiting pieces that fit, the one whose demands have the
largest dot product with the sequence's free room goes in next, so a piece
that needs much of what is plentiful is preferred.  The gap that is left is
closed by cutting a waiting piece.

Sequences that end short, because a limit other than tokens is reached or a
task's input ends, are split into lengths that are powers of two, which
training needs no padding for.

Every task packs its own rows, with a bounded number of pieces waiting: there
is no shuffle, and a repeated task gives the same sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.encoding import encoder
from eventide.session import ship_package

_WAITING = 1024
_TASK_SEQUENCES = 40  # bits for a task's own sequence numbers


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class _Waiting:
    """Pieces that are not placed yet, each within the limits."""

    def __init__(self, limits: Limits):
        self.caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.need = np.zeros((4 * _WAITING, 3))
        self.pieces: list[tuple] = []

    def add(self, piece: tuple) -> None:
        if len(self.pieces) == len(self.need):
            self.need = np.concatenate([self.need, np.zeros_like(self.need)])
        self.need[len(self.pieces)] = piece[2] - piece[1], 1, _loss(piece)
        self.pieces.append(piece)

    def take(self, k: int) -> tuple:
        piece, last = self.pieces[k], self.pieces.pop()
        if k < len(self.pieces):
            self.pieces[k] = last
            self.need[k] = self.need[len(self.pieces)]
        return piece

    def sequence(self) -> list[tuple]:
        """The pieces of the next sequence."""
        room, placed = self.caps.copy(), []
        while self.pieces and room[0] > 0 and room[1] > 0:
            need = self.need[: len(self.pieces)]
            fits = (need <= room).all(axis=1)
            if fits.any():
                worth = np.where(fits, need @ (room / self.caps**2), -1.0)
                piece = self.take(int(worth.argmax()))
            else:
                piece = self.take(int(need[:, 0].argmax()))
                cut = min(piece[1] + int(room[0]), _longest(piece, int(room[2])))
                if cut == piece[1]:
                    self.add(piece)
                    break
                self.add((piece[0], cut, piece[2]))
                piece = (piece[0], piece[1], cut)
            placed.append(piece)
            room -= piece[2] - piece[1], 1, _loss(piece)
        return placed


# A piece is (example, start, end); an example is (row id, ids, position from which its tokens bear loss).
def _loss(piece: tuple) -> int:
    return piece[2] - min(max(piece[1], piece[0][2]), piece[2])


def _longest(piece: tuple, loss_room: int) -> int:
    """Where a piece must end at the latest to bear at most so much loss."""
    return min(piece[2], max(piece[1], piece[0][2]) + loss_room)


def _in_powers_of_two(pieces: list[tuple], limit: int) -> Iterator[list[tuple]]:
    """The sequence itself if it is full, else sequences whose lengths are powers of two."""
    left = sum(end - start for _, start, end in pieces)
    if left == limit:
        yield pieces
        return
    pieces = pieces[::-1]
    while left:
        room, out = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            example, start, end = pieces.pop()
            cut = min(end, start + room)
            if cut < end:
                pieces.append((example, cut, end))
            out.append((example, start, cut))
            room -= cut - start
        yield out


def pack_texts(
    texts: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: Limits = Limits(),
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Encode each row's text, close it with ``end_id`` and pack the ids into sequences.

    ``prompt`` names a column that stands before the text and bears no loss,
    as in instruction data.  The result has a row for each piece: the row's
    key (named ``doc_id``), ``start`` and ``length`` of the piece within the
    row's ids, a CRC-32 of its ids (little-endian, unsigned 32 bits),
    ``doc_tokens`` of the whole row, ``sequence_id`` and ``offset`` in the
    sequence, ``loss_tokens`` and, if asked for, ``input_ids``.

    A null text or prompt is empty, so its row is one ``end_id``; null and
    repeated keys are kept as they are.  Other columns are ignored.  An empty
    table gives no rows.
    """
    ship_package(texts.sparkSession)
    columns = [F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text")]
    columns.append((F.col(f"`{prompt}`") if prompt else F.lit(None)).cast("string").alias("prompt"))
    rows = texts.select(*columns)
    numbers = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens")
    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in numbers)])
    if with_ids:
        schema = schema.add("input_ids", T.ArrayType(T.IntegerType()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, waiting = encoder(tokenizer).encode, _Waiting(limits)
        sequence = TaskContext.get().partitionId() << _TASK_SEQUENCES
        key_type, out = None, []

        def close(at_most: int) -> None:
            nonlocal sequence
            while len(waiting.pieces) > at_most:
                for pieces in _in_powers_of_two(waiting.sequence(), limits.tokens):
                    offset = 0
                    for piece in pieces:
                        (row, ids, _), start, end = piece
                        part = ids[4 * start : 4 * end]
                        out.append((row, start, end - start, zlib.crc32(part), len(ids) // 4, sequence, offset, _loss(piece)))
                        if with_ids:
                            out[-1] += (np.frombuffer(part, "<i4"),)
                        offset += end - start
                    sequence += 1

        def written() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * len(schema)
            kinds = [key_type] + [pa.int64()] * len(numbers) + [pa.list_(pa.int32())] * with_ids
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)

        for batch in batches:
            key_type = batch.column(0).type
            for row, own, asked in zip(*batch.columns):
                before = encode(asked.as_py())
                ids = before + encode(own.as_py()) + np.array([end_id], "<u4").tobytes()
                example = (row.as_py(), ids, len(before) // 4)
                start, end = 0, len(example[1]) // 4
                while start < end:
                    cut = _longest((example, start, min(end, start + limits.tokens)), limits.loss_tokens)
                    waiting.add((example, start, cut))
                    start = cut
                if len(waiting.pieces) > 2 * _WAITING:
                    close(_WAITING)
                if len(out) > 10_000:
                    yield written()
        if key_type is not None:
            close(0)
            yield written()

    return rows.mapInArrow(pack, schema)
