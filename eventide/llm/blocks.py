"""Blocks of texts that look up hashes in a table spread over the cluster.

Some operators need to know of each hash in a text what the whole corpus says
about it.  A row for each hash would be far too many rows, so texts are put
into blocks of some megabytes.  A block sends its distinct hashes, sorted, in
slices by their leading bits; each slice number is a shard, which sees all
hashes that begin so, and answers each slice with an array in the same order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.tables import settle
from eventide.llm.wordbytes import text_bytes
from eventide.session import ship_package

BLOCK_BYTES = 4 << 20
_SHARD_BYTES = 8 << 20
MESSAGE = "shard bigint, block bigint, kind int, data binary, number bigint"
_MESSAGE = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("kind", pa.int32()), ("data", pa.binary()), ("number", pa.int64())])


def make_blocks(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``block``, the rows' ``keys``, their texts' compressed bytes and where each text starts.

    Block numbers rise with the partition and the row order.  A null text is empty.
    """
    ship_package(texts.sparkSession)
    rows = texts.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("keys", T.ArrayType(rows.schema["key"].dataType)),
            T.StructField("data", T.BinaryType()),
            T.StructField("starts", T.ArrayType(T.LongType())),
        ]
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            first = 0
            while first < len(batch):
                last = int(np.searchsorted(starts, starts[first] + BLOCK_BYTES, "right")) - 1
                last = min(max(last, first + 1), len(batch))
                own = starts[first : last + 1]
                keys = batch.column(0).slice(first, last - first)
                columns = [
                    pa.array([number]),
                    pa.ListArray.from_arrays([0, len(keys)], pa.concat_arrays([keys])),
                    pa.array([pa.compress(data[own[0] : own[-1]].tobytes(), "zstd", asbytes=True)], pa.binary()),
                    pa.array([own - own[0]], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                number, first = number + 1, last

    return settle(rows.mapInArrow(build, schema), "text-blocks")


def shard_bits(blocks: DataFrame) -> int:
    """How many leading bits name a shard, so that shards stay small at any size."""
    size = blocks.agg(F.sum(F.element_at("starts", -1))).first()[0] or 0
    return max(0, int(size // _SHARD_BYTES).bit_length())


def unpack(blocks: pa.Table) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Each block's number, keys, bytes and starts."""
    for batch in blocks.to_batches():
        for k in range(len(batch)):
            keys = batch.column("keys").slice(k, 1).flatten()
            starts = batch.column("starts").slice(k, 1).flatten().to_numpy()
            data = pa.decompress(batch.column("data")[k].as_buffer(), int(starts[-1]), "zstd")
            yield batch.column("block")[k].as_py(), keys, np.frombuffer(data, np.uint8), starts


def pack_hashes(keys: np.ndarray) -> bytes:
    """Sorted 64-bit hashes as differences, byte by byte: the leading bytes are zeros, which compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def open_hashes(data: pa.Buffer, n: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, 8 * n).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, byte by byte, since most are small."""
    return np.ascontiguousarray(numbers.astype("<u4")).view(np.uint8).reshape(-1, 4).T.tobytes()


def open_numbers(data: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def squeeze(data: bytes) -> bytes:
    """Compressed bytes, with their full length before them."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def expand(data: pa.Buffer) -> pa.Buffer:
    return pa.decompress(data.slice(8), int.from_bytes(data.slice(0, 8).to_pybytes(), "little"), "zstd")


def slices(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The shards that sorted 64-bit hashes belong to, and where each one's are."""
    shards = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    edges = np.flatnonzero(np.diff(shards, prepend=-1, append=-1)) if len(keys) else [0]
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(shards[a]), slice(int(a), int(b))


def messages(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of (shard, block, kind, data), or (shard, None, kind, None, number) for a total."""
    columns = list(zip(*((*row, None)[:5] for row in rows))) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _MESSAGE)], schema=_MESSAGE)


def send(blocks: DataFrame, questions: Callable[..., Iterator[tuple]]) -> DataFrame:
    """The messages ``questions(block, keys, data, starts)`` makes of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in unpack(pa.Table.from_batches([batch])):
                yield messages(list(questions(*one)))

    return blocks.mapInArrow(run, MESSAGE)


def answer(asked: DataFrame, answers: Callable[[int, list[tuple]], Iterator[tuple]]) -> DataFrame:
    """What ``answers`` makes of each shard's messages ``(block, kind, data)``."""

    def run(table: pa.Table) -> pa.Table:
        rows = [(b.as_py(), k.as_py(), d.as_buffer()) for b, k, d in zip(*(table.column(c) for c in ("block", "kind", "data")))]
        return pa.Table.from_batches([messages(list(answers(table.column("shard")[0].as_py(), rows)))])

    return asked.groupBy("shard").applyInArrow(run, MESSAGE)


def totals(replies: DataFrame) -> dict[int, int]:
    """The sum of the numbers of each kind."""
    sums = replies.where("number is not null").groupBy("kind").agg(F.sum("number").alias("total"))
    return {row["kind"]: row["total"] for row in sums.collect()}


def finish(blocks: DataFrame, replies: DataFrame, result: Callable[..., pa.Table], schema: T.StructType | str) -> DataFrame:
    """``result(block, keys, data, starts, replies)`` of each block.

    Replies are (shard, kind, data) in the shards' order, as the hashes were.
    """

    def run(own: pa.Table, got: pa.Table) -> pa.Table:
        columns = zip(*(got.column(c) for c in ("shard", "kind", "data")))
        rows = sorted(((s.as_py(), k.as_py(), d.as_buffer()) for s, k, d in columns), key=lambda x: x[:2])
        return pa.concat_tables([result(*one, rows) for one in unpack(own)])

    return blocks.groupBy("block").cogroup(replies.where("block is not null").groupBy("block")).applyInArrow(run, schema)
