"""Find documents that share most of their word shingles.

Each distinct set of shingles gets a HyperMinHash: per bucket the smallest
hash, kept as its count of leading zeros and the ten bits after its first one,
16 bits in all.  Runs of four registers are the bands; sets that share a band
are candidates.  Their similarity is first estimated from equal registers,
corrected for registers that are equal by chance, and then confirmed on the
full sets.

A group of copies never lists its pairs.  Equal sets count as one.  The sets
of a band are searched from the most copied one on, and each is compared only
with those that no link has reached yet.  Bands too large for a task are searched
in parts; parts meet each other only where they are not yet joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from eventide.llm.components import components
from eventide.llm.tables import discard, settle
from eventide.llm.textcolumn import add_from_text
from eventide.llm.wordbytes import SPACED, hashed_words, mix, shingles, text_bytes

BUCKETS = 128
BAND = 4  # with 32 bands of 4, two sets of similarity 0.8 share none with a probability of 5e-8
_MANTISSA = 10
_ROUNDS = 4

_SKETCH = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("first_sum", T.LongType()),
        T.StructField("second_sum", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())),  # the registers, four in each number
    ]
)
_FIELDS = list(to_arrow_type(_SKETCH))


def _sets(column: pa.Array, size: int):
    """Sorted distinct shingles and their texts, for some texts at a time."""
    for first, n, words, text in hashed_words(*text_bytes(column), SPACED):
        value, owner = shingles(words, text, size)
        order = np.lexsort((value, owner))
        value, owner = value[order], owner[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        yield first, n, value[new], owner[new]


def registers(value: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The HyperMinHash of each of ``n`` sets: BUCKETS numbers of 16 bits.

    Small sets leave buckets empty; those are filled from the set's hashes
    under other seeds, first dealt to buckets again, at last all to each.
    """
    empty = np.uint64(2**63)
    least = np.full(n * BUCKETS, empty)
    for seed in range(_ROUNDS):
        hashed = mix(value + np.uint64(seed))
        spot = owner * BUCKETS + (hashed & np.uint64(BUCKETS - 1)).astype(np.int64)
        new = np.full(n * BUCKETS, empty)
        np.minimum.at(new, spot, hashed >> np.uint64(7))
        least = np.where(least == empty, new, least)
        unfilled = (least == empty).reshape(n, BUCKETS).any(axis=1)
        more = unfilled[owner]
        value, owner = value[more], owner[more]
        if not len(value):
            break
    least = least.reshape(n, BUCKETS)
    if len(value):
        some = np.unique(owner)
        first = np.searchsorted(owner, some)
        for bucket in range(BUCKETS):
            lowest = np.minimum.reduceat(mix(value + np.uint64(1000 + bucket)) >> np.uint64(7), first)
            least[some, bucket] = np.where(least[some, bucket] == empty, lowest, least[some, bucket])
    fraction, exponent = np.frexp(least.astype(float))
    return ((57 - exponent).clip(0, 63) << _MANTISSA | ((fraction - 0.5) * 2 ** (_MANTISSA + 1)).astype(np.int64)).astype("<u2")


def level_shares(size: np.ndarray) -> np.ndarray:
    """How often a register of sets of these sizes has each count of leading zeros."""
    edge = 2.0 ** -np.arange(58)
    low, high = np.append(edge[1:], 0), edge
    per_bucket = np.maximum(size / BUCKETS, 1)[:, None]
    return (1 - low) ** per_bucket - (1 - high) ** per_bucket


def estimate(a: np.ndarray, b: np.ndarray, shares_a: np.ndarray, shares_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from equal registers, less those expected to be equal by chance."""
    chance = (shares_a * shares_b).sum(axis=1) / 2**_MANTISSA
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _sketches(size: int):
    def sketch(column: pa.Array) -> pa.Array:
        found = [(np.zeros(0, np.int64),) * 3 + (np.zeros((0, BUCKETS // BAND), np.int64),)]
        for _, n, value, owner in _sets(column, size):
            count = np.bincount(owner, minlength=n)
            ends = np.cumsum(count)
            sums = []
            for hashed in (value, mix(value ^ np.uint64(77))):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed)])
                sums.append((total[ends] - total[ends - count]).view(np.int64))
            found.append((count, *sums, registers(value, owner, n).view("<i8")))
        *numbers, bands = (np.concatenate(x) for x in zip(*found))
        edges = np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1]
        bands = pa.ListArray.from_arrays(edges, bands.ravel())
        return pa.StructArray.from_arrays([*map(pa.array, numbers), bands], fields=_FIELDS)

    return sketch


def _full_sets(size: int):
    def full(column: pa.Array) -> pa.Array:
        values, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, n, value, owner in _sets(column, size):
            values.append(value)
            counts.append(np.bincount(owner, minlength=n))
        ends = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(values).view(np.int64))

    return full


def joining_links(label: np.ndarray, registers_: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets reachable from each other, one for each label that is joined.

    Sets with equal labels count as joined already.  From each set the search
    goes on only to those that nothing has reached yet, so a group of copies
    is done after a few steps and never lists its pairs.
    """
    least = percent / 100 - 7 * (0.25 / BUCKETS) ** 0.5  # seven standard errors below the threshold
    size = np.array([len(x) for x in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    shares, ends = level_shares(size), np.cumsum(size)
    codes = [codes[end - n : end] for end, n in zip(ends, size)]
    marked = np.zeros(ends[-1], bool)
    by_label = np.argsort(label, kind="stable")
    places = np.searchsorted(label[by_label], np.arange(label.max() + 2))
    waiting, found, rest = np.ones(len(sets), bool), [], None

    def reach(which: int) -> list[int]:
        members = by_label[places[which] : places[which + 1]]
        waiting[members] = False
        return members.tolist()

    for first in range(len(sets)):
        if not waiting[first]:
            continue
        queue, rest = reach(label[first]), None
        while queue:
            if rest is None:
                rest = np.flatnonzero(waiting)
                if not len(rest):
                    return found
                those = np.concatenate([codes[i] for i in rest])
                begins = np.cumsum(size[rest]) - size[rest]
            one = queue.pop()
            near = 100 * np.minimum(size[one], size[rest]) >= percent * np.maximum(size[one], size[rest])
            near &= estimate(registers_[one], registers_[rest], shares[one], shares[rest]) >= least
            if not near.any():
                continue
            marked[codes[one]] = True
            common = np.add.reduceat(marked[those], begins, dtype=np.int64)
            marked[codes[one]] = False
            for other in rest[near & (100 * common >= percent * (size[one] + size[rest] - common))]:
                if waiting[other]:
                    found.append((one, int(other)))
                    queue += reach(label[other])
                    rest = None
    return found


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join the similar sets within each ``band, value, part, other_part``."""

    def joined(group):
        group = group.take(np.argsort(-group["copies"].to_numpy(), kind="stable"))  # originals first
        label = group["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        rows = np.stack(group["bands"].to_numpy()).view("<u2").reshape(-1, BUCKETS)
        pairs = np.array(joining_links(label, rows, list(group["shingles"].to_numpy()), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": group["id"].take(pairs[:, 0]), "b": group["id"].take(pairs[:, 1])})

    key = sets.schema["id"].dataType
    schema = T.StructType([T.StructField("a", key), T.StructField("b", key)])
    whole = members.join(sets, "id")
    return settle(whole.groupBy("band", "value", "part", "other_part").applyInArrow(joined, schema), "links")


def near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, part_size: int = 1 << 21) -> DataFrame:
    """Each row's key (as ``doc_id``), ``n_shingles``, ``component_id`` and ``kept``.

    Words end at white space and are lower-cased in ASCII.  A text's set holds
    its distinct runs of ``words`` words; with fewer words, the whole sequence.
    Two texts are linked if ``percent`` of the union of their sets, or more, is
    common; ``component_id`` is the smallest key reachable over links and
    ``kept`` marks the row that has it.

    Texts that are null or have no word have an empty set and no links: each
    is its own component and is kept.  Rows with a null key take part in no
    group and are kept.  Rows that repeat a key get a row each; their texts may
    count as linked, since links join keys.  Other columns are ignored.

    ``part_size`` bounds the shingles that a task compares at a time.
    """
    id_ = F.col(f"`{key}`").alias("doc_id")
    sketched = add_from_text(documents.select(id_, F.col(f"`{text}`").alias("text")), "text", "sketch", _SKETCH, lambda: _sketches(words), ["doc_id"])
    sketched = settle(sketched.select("doc_id", "sketch.*"), "sketches")
    same = ["n_shingles", "first_sum", "second_sum"]
    useful = sketched.where("n_shingles > 0 and doc_id is not null")
    sketches = useful.groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.count("*").alias("copies"))
    sketches = settle(sketches, "distinct-sets")

    # The sets that share a band; where several bands have the same ones, a single band stands for all.
    place = ["band", "value"]
    weight = F.col("n_shingles") + BUCKETS
    banded = sketches.select("id", "copies", weight.alias("weight"), F.xxhash64("id", *same).alias("mark"), F.posexplode("bands").alias(*place))
    found = banded.groupBy(*place).agg(
        F.count("*").alias("n"), F.sum("weight").alias("total"), F.bit_xor("mark").alias("mark"), F.max_by("id", F.struct("copies", "mark")).alias("original")
    )
    found = found.where("n > 1").groupBy("n", "total", "mark").agg(F.min(F.struct(*place, "original")).alias("first"))
    found = found.select("first.*", F.ceil(F.col("total") / part_size).alias("parts"))
    banded = settle(banded.select("id", *place).join(found, place), "bands")

    wanted = banded.select(F.col("id").alias("doc_id")).distinct()
    # Grows with the corpus, so the hint plans it alike at every size.
    texts = documents.select(id_, F.col(f"`{text}`").alias("text")).join(wanted.hint("merge"), "doc_id")
    sets = add_from_text(texts, "text", "shingles", T.ArrayType(T.LongType()), lambda: _full_sets(words), ["doc_id"])
    sets = sets.select(F.col("doc_id").alias("id"), "shingles", F.size("shingles").cast("bigint").alias("n_shingles"))
    sets = settle(sets.join(sketches.select("id", "n_shingles", "copies", "bands"), ["id", "n_shingles"]).drop("n_shingles"), "sets")

    # A large band is searched in parts, each of which also has the band's most copied set.
    part = F.pmod(F.xxhash64("id"), "parts")
    every = F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    parts = F.when(F.col("id") == F.col("original"), every).otherwise(F.array(part))
    members = banded.select("id", *place, F.col("id").alias("component"), F.explode(parts).alias("part"))
    links = _links(members.withColumn("other_part", F.col("part")), sets, percent)
    labels, joined = components(links), [links]
    large = banded.where("parts > 1")
    if large.limit(1).count():
        # Where such a band still has several components, each part meets each other part.
        large = large.join(labels, large.id == labels.node, "left").withColumn("component", F.coalesce("component", "id"))
        split = large.groupBy(*place).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        pairs = large.join(split.select(*place), place).withColumn("part", part).withColumn("met", F.explode(every)).where("part != met")
        pairs = pairs.select("id", *place, "component", F.least("part", "met").alias("part"), F.greatest("part", "met").alias("other_part"))
        joined += [_links(pairs, sets, percent), labels]
        labels = components(links.union(joined[1]))

    reached = sketches.join(labels, sketches.id == labels.node, "left").select(*same, F.coalesce("component", "id").alias("reached"))
    own = F.when(F.col("doc_id").isNull() | (F.col("n_shingles") == 0), F.col("doc_id")).otherwise(F.col("reached"))
    result = sketched.drop("bands").join(reached, same, "left").select("doc_id", "n_shingles", own.alias("component_id"))
    result = settle(result.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))), "near-copies")
    discard(sketched, sketches, banded, sets, labels, *joined)
    return result


def keep_first(documents: DataFrame, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """The rows of ``documents`` that ``near_copies`` keeps, with their columns as they were."""
    found = near_copies(documents, key, text, **options)
    gone = settle(found.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id"), "later-copies")
    discard(found)
    return documents.alias("d").join(gone.alias("g"), F.col(f"d.`{key}`") == F.col("g.doc_id"), "left_anti")
