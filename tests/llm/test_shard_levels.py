"""Byte balance of shards whose blocks are combined in several levels; the texts are made up."""

import random
from collections import defaultdict

from tenantspark.llm import sharding


def test_levels_keep_groups_whole_and_bytes_even(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_GROUPS", 20)
    monkeypatch.setattr(sharding, "BLOCKS_TOGETHER", 3)
    rng = random.Random(8)
    texts = ["é" * rng.randrange(1, 400) + str(rng.randrange(300)) for _ in range(580)] + [None, "", "again"] + ["again"] * 17
    rows = sharding.shard_by_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))  # 31 blocks make 11, 4, 2 and 1
    shards, sizes, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["size"] == len(text.encode()) + 8
        shards[text].add(r["shard"])
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in shards.values()) and set(sizes) == set(range(4))
    assert max(sizes.values()) - min(sizes.values()) <= 0.002 * sum(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
