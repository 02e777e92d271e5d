"""Groups of equal texts where a shard is full."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from eventide.llm import sharding


def test_only_the_group_at_the_edge_of_a_full_shard_is_cut(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BUCKETS", 1)
    # All rows wish for shard 0, which has room for half of them.
    keys = spark.range(1000).where(F.pmod(F.xxhash64("id"), F.lit(2)) == 0).limit(241)
    texts = keys.selectExpr("id as doc_id", "concat('text ', if(id % 3 = 0, 'common', string(id % 40))) as text")
    text = {r.doc_id: r.text for r in texts.collect()}
    shards = defaultdict(set)
    for r in sharding.deal_into_shards(texts, 2).collect():
        shards[text[r.doc_id]].add(r.shard)
    assert len(shards) > 30 and sum(len(s) > 1 for s in shards.values()) <= 1
