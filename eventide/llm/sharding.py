"""Deal documents into equally large shards, keeping equal texts together.

Documents with the same text are linked.  In each round linked documents move
to the shard where most of their group is, as far as that shard has room; the
part of a group that finds none goes on to the next best shard.  Documents
without links fill the shards up.  So row counts differ by one at most, and a
group is cut only where a shard is full.

Places in an order are found in two steps, counts by bucket and then ranks
inside each bucket, so neither a shard nor a group is sorted in one task.  A
group larger than a bucket's usual part is sorted in several pieces, which
follow each other; so each group stands together in the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import settle

_BUCKETS, _PARTS = 256, 64


def _ranked(rows: DataFrame, by: str, name: str) -> DataFrame:
    """``rows`` with their place (from 0) among the rows that share ``by``, groups together."""
    large = F.col("pieces") > 1
    piece = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.greatest("pieces", F.lit(1)))
    order = {
        "bucket": F.pmod("text_group", F.lit(_BUCKETS)),
        "own": F.when(large, F.col("text_group")).otherwise(0),
        "part": F.when(large, piece).otherwise(F.pmod(F.xxhash64("text_group"), F.lit(_PARTS))),
    }
    rows = rows.withColumns(order)
    place = [by, *order]
    before = Window.partitionBy(by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*place).count().select(*place, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(*place).orderBy("text_group", "doc_id"))
    ranked = rows.withColumn("inside", inside).join(counts, place)
    return ranked.withColumn(name, F.col("before") + F.col("inside") - 1).drop(*order, "before", "inside")


def _by_shard(values: list[int], shard: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("bigint") for v in values]), shard + 1)


def deal_into_shards(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text", rounds: int = 4) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each row.

    ``size`` is the text's length in UTF-8 bytes plus one, ``slot`` the place in
    the shard, without gaps from 0.  Null texts count as empty ones, null and
    repeated keys are dealt out like others.  An empty table gives no rows.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = settle(
        documents.select(
            F.col(f"`{key}`").alias("doc_id"),
            (F.octet_length(body) + 1).cast("bigint").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.xxhash64(body, F.octet_length(body)).alias("text_group"),
            F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(shards)).cast("int").alias("label"),
        ).withColumn("placed", F.lit(False)),
        "shard-rows",
    )
    total = rows.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    pieces = F.ceil(F.col("count") / (total // (_BUCKETS * _PARTS) + 1)).alias("pieces")
    linked = settle(rows.groupBy("text_group").count().where("count > 1").select("text_group", pieces), "linked-texts")
    waiting = rows.join(linked, "text_group")
    singles = rows.join(linked, "text_group", "left_anti").withColumn("pieces", F.lit(1).cast("bigint"))
    settled: list[DataFrame] = []
    waiting = settle(waiting, "linked-rows")
    for _ in range(rounds):
        free = _by_shard(room, F.col("label"))
        members = waiting.groupBy("text_group", "label").count()
        best = members.where(free > 0).groupBy("text_group").agg(F.max_by("label", F.struct("count", (-F.col("label")).alias("low"))).alias("wish"))
        wishes = waiting.where("not placed").drop("label").join(settle(best, "wishes"), "text_group", "left")
        emptiest = max(range(shards), key=lambda s: room[s])
        ranked = _ranked(wishes.withColumn("label", F.coalesce("wish", F.lit(emptiest))).drop("wish"), "label", "rank")
        moved = ranked.withColumn("placed", F.col("rank") < _by_shard(room, F.col("label"))).drop("rank")
        moved = settle(moved.select(waiting.columns), "moved-rows")
        placed = {r["label"]: r["count"] for r in moved.where("placed").groupBy("label").count().collect()}
        room = [n - placed.get(s, 0) for s, n in enumerate(room)]
        settled.append(moved.where("placed"))
        waiting = moved.where("not placed")
        if not waiting.limit(1).count():
            break
    # Those left over take the free places in order.
    left = _ranked(singles.unionByName(waiting).withColumn("all", F.lit(0)), "all", "rank").drop("all")
    ends = [sum(room[: s + 1]) for s in range(shards)]
    shard = sum(((F.col("rank") >= end).cast("int") for end in ends[:-1]), F.lit(0))
    dealt = left.withColumn("label", shard).drop("rank")
    for part in settled:
        dealt = dealt.unionByName(part)
    dealt = _ranked(settle(dealt, "dealt-rows"), "label", "slot")
    return dealt.select("doc_id", "size", "text_crc32", F.col("label").alias("shard"), "slot")
