"""Remove byte strings of 50 or more that an earlier document already has.

This is suffix sorting by a difference cover, as far as 50 bytes need it.
Strings are named by recursion on triples: three bytes make a name, three such
names one for nine bytes, and so on.  First only sampled positions are sorted,
by the names of the 20 bytes that follow.  The samples form a difference cover
of 31: wherever two equal strings of 50 bytes stand, both have a sample at the
same distance from their start, with 20 bytes left.  So only around repeated
samples can there be repeated strings, and only there the remaining suffixes
are merged in, sorted by the names of 50 bytes and compared with their
neighbours of the same name.

Names are hashes, so that each task makes them alone; suffixes with a common
beginning come together as in the alphabet's order, which is all that matters
here.  Sorting is spread over shards by the names' leading bits (``blocks``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm import blocks as B
from eventide.llm.tables import settle
from eventide.llm.wordbytes import distinct, mix, parts

LENGTH = 50
_PERIOD = 31
_COVER = (1, 5, 11, 24, 25, 27)  # every difference modulo 31 lies between two of these
_SEED = LENGTH - _PERIOD + 1
_SAMPLES, _STRINGS = 0, 1
_SAMPLE_BITS = 29  # of a sample's name beyond its shard: one in some hundred seems to repeat in a full shard and does not
_SPANS = "array<struct<start: bigint, end: bigint>>"


def _triple(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    name = a * np.uint64(0x9E3779B97F4A7C17)
    name += b
    name *= np.uint64(0xC2B2AE3D27D4EB4F)
    name += c
    name ^= name >> np.uint64(29)
    return name


def _names(data: np.ndarray, size: int, width: int, place: np.ndarray) -> np.ndarray:
    """Names of the strings of ``size`` bytes from these positions, from names for ``width`` bytes."""
    name, covered = data.astype(np.uint64) + np.uint64(1), 1
    while covered < width:
        n = max(0, len(name) - 2 * covered)
        name, covered = _triple(name[:n], name[covered : covered + n], name[2 * covered : 2 * covered + n]), 3 * covered
    return mix(_triple(name[place], name[place + min(width, size - width)], name[place + size - width]))


def _fitting(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Whether the ``size`` bytes from each of the first ``n`` positions lie in one text."""
    fits = np.zeros(starts[-1] + 1, np.int32)
    long = np.diff(starts) >= size
    np.add.at(fits, starts[:-1][long], 1)
    np.add.at(fits, starts[1:][long] - size + 1, -1)
    return np.cumsum(fits[:n]) > 0


def _samples(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions under the difference cover of each text, and the names of what follows."""
    covered = np.isin(np.arange(_PERIOD), _COVER)
    places, names = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, some, own in parts(data, starts):
        n = max(0, len(some) - _SEED + 1)
        within = np.arange(n) - np.repeat(own[:-1], np.diff(own))[:n]
        place = np.flatnonzero(covered[within % _PERIOD] & _fitting(own, n, _SEED))
        places.append(place + starts[first])
        names.append(_names(some, _SEED, 9, place))
    return np.concatenate(places), np.concatenate(names)


def _spared(bits: int) -> np.uint64:
    """How many last bits samples go without: they only leave out what can't repeat."""
    return np.uint64(max(0, 64 - bits - _SAMPLE_BITS))


def _bits(replies: list[tuple], kind: int) -> np.ndarray:
    """Answers of yes or no, each slice with its length before it."""
    found = [np.zeros(0, bool)]
    for _, own, data in replies:
        if own == kind:
            n = int(np.frombuffer(data, "<u8", 1)[0])
            found.append(np.unpackbits(np.frombuffer(data, np.uint8, offset=8), count=n).astype(bool))
    return np.concatenate(found)


def _yes_or_no(values: np.ndarray) -> bytes:
    return np.array([len(values)], "<u8").tobytes() + np.packbits(values).tobytes()


def _strings(data: np.ndarray, starts: np.ndarray, replies: list[tuple], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, names and text numbers of the strings that may occur twice."""
    place, name = _samples(data, starts)
    short = name >> _spared(bits)
    _, number, count = np.unique(short, return_inverse=True, return_counts=True)
    seed = place[(_bits(replies, _SAMPLES) | (count > 1))[number]]
    near = np.zeros(len(data) + 1, np.int32)
    np.add.at(near, np.maximum(seed - (_PERIOD - 1), 0), 1)
    np.add.at(near, seed + 1, -1)
    near = np.cumsum(near) > 0
    places, names = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, some, own in parts(data, starts):
        here = near[starts[first] : starts[first] + max(0, len(some) - LENGTH + 1)]
        if here.any():
            here = np.flatnonzero(here & _fitting(own, len(here), LENGTH))
            places.append(here + starts[first])
            names.append(_names(some, LENGTH, 27, here))
    place = np.concatenate(places)
    return place, np.concatenate(names), np.searchsorted(starts, place, "right") - 1


def _ask_samples(bits: int):
    def ask(block: int, keys: pa.Array, data: np.ndarray, starts: np.ndarray):
        names = distinct(_samples(data, starts)[1] >> _spared(bits)) << _spared(bits)
        for shard, own in B.slices(names, bits):
            yield shard, block, _SAMPLES, B.squeeze(B.pack_hashes(names[own]))

    return ask


def _ask_strings(bits: int):
    def ask(block: int, keys: pa.Array, data: np.ndarray, starts: np.ndarray, replies: list[tuple]) -> pa.Table:
        names = distinct(_strings(data, starts, replies, bits)[1])
        rows = [(shard, block, _STRINGS, B.squeeze(B.pack_hashes(names[own]))) for shard, own in B.slices(names, bits)]
        return pa.Table.from_batches([B.messages(rows)])

    return ask


def _answer(shard: int, rows: list[tuple]):
    """Samples: does another block have it?  Strings: does an earlier block?"""
    rows = sorted(rows, key=lambda r: r[0])
    packed = [B.expand(data) for _, _, data in rows]
    names = [B.open_hashes(data, data.size // 8) for data in packed]
    owner = np.repeat(np.arange(len(rows)), [len(n) for n in names])
    joined = np.concatenate(names)
    order = np.argsort(joined, kind="stable")
    ordered = joined[order]
    again = np.zeros(len(ordered) + 1, bool)
    again[1:-1] = ordered[1:] == ordered[:-1]
    answers = np.zeros(len(ordered), bool)
    answers[order] = again[:-1] | again[1:] if rows[0][1] == _SAMPLES else again[:-1]
    ends = np.cumsum(np.bincount(owner, minlength=len(rows)))
    for (block, kind, _), own, end in zip(rows, names, ends):
        yield shard, block, kind, _yes_or_no(answers[end - len(own) : end])


def _remove(bits: int):
    def remove(block: int, keys: pa.Array, data: np.ndarray, starts: np.ndarray, replies: list[tuple]) -> pa.Table:
        place, name, text = _strings(data, starts, replies, bits)
        order = np.argsort(name)
        new = np.diff(name[order], prepend=~name[order[:1]]) != 0
        first = np.minimum.reduceat(text[order], np.flatnonzero(new)) if len(name) else text
        number = np.cumsum(new) - 1
        earlier = _bits(replies, _STRINGS)[number] if len(name) else np.zeros(0, bool)
        gone = place[order[earlier | (text[order] > first[number])]]
        edges = np.zeros(len(data) + 1, np.int32)
        np.add.at(edges, gone, 1)
        np.add.at(edges, gone + LENGTH, -1)
        covered = np.cumsum(edges[:-1]) > 0
        spans, kept = [], []
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            own = covered[a:b]
            turns = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
            spans.append([{"start": x, "end": y} for x, y in zip(turns[::2], turns[1::2])])
            kept.append(data[a:b][~own].tobytes() if turns else data[a:b].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = [keys, pa.array(np.diff(starts)), pa.array(spans, kind), pa.array(kept, pa.binary())]
        return pa.Table.from_arrays(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    return remove


def remove_repeated_strings(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of each text.

    A byte goes if a string of 50 bytes that covers it also stands in a text
    with a smaller key.  Strings never run across texts.  Equal texts are
    sorted once; their copies go as a whole.

    Null texts are empty.  Rows with a null key are neither cut nor compared.
    Rows that repeat a key count as documents one after the other.  What is
    kept may end within a character, so it is binary.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = documents.select(F.col(f"`{key}`").alias("doc_id"), body.alias("text"))
    size = F.octet_length("text")
    sorted_ = (size >= LENGTH) & F.col("doc_id").isNotNull()
    hashed = settle(rows.where(sorted_).select("doc_id", size.cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("text")), "text-hashes")
    firsts = settle(hashed.groupBy("text").agg(F.min("doc_id").alias("first")), "first-texts")

    distinct = rows.where(sorted_).join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    blocks = B.make_blocks(distinct.repartitionByRange("doc_id").sortWithinPartitions("doc_id"), "doc_id", "text")
    bits = B.shard_bits(blocks)
    samples = settle(B.answer(B.send(blocks, _ask_samples(bits)), _answer), "repeated-samples")
    strings = settle(B.answer(B.finish(blocks, samples, _ask_strings(bits), B.MESSAGE), _answer), "repeated-strings")
    number = T.StructField("n_bytes", T.LongType())
    span = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "end")])
    schema = T.StructType([rows.schema["doc_id"], number, T.StructField("spans", T.ArrayType(span)), T.StructField("kept", T.BinaryType())])
    cut = B.finish(blocks, samples.union(strings), _remove(bits), schema)

    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("n_bytes").alias("end"))).cast(_SPANS)
    copies = hashed.join(firsts, "text").where("doc_id > first").select("doc_id", "n_bytes", whole.alias("spans"), F.lit(b"").alias("kept"))
    short = rows.where(~sorted_).select("doc_id", size.cast("bigint").alias("n_bytes"), F.array().cast(_SPANS).alias("spans"), F.col("text").cast("binary").alias("kept"))
    return cut.union(copies).union(short)
