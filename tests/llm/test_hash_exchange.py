import random

from pyspark.sql import functions as F

from nimbus.llm.hash_exchange import in_blocks
from nimbus.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import prose


def rows(missing=None):
    """Made-up documents: long ones side by side, many with one id, and a passage that many share."""
    rng = random.Random(4)
    shared = prose(rng, 20)
    own = lambda words: prose(rng, words) + rng.choice(["", shared])
    return [*((k, own(400 if 50 < k < 70 else 10)) for k in range(1, 200)), *((80, own(60)) for _ in range(150)), *((missing, own(60)) for _ in range(150))]


def test_blocks_are_bounded_by_bytes(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string")
    blocks, ranks = in_blocks(docs, "doc_id", "text", 10_000)
    found = blocks.groupBy("block").agg(F.sum(F.octet_length("text")).alias("size"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).orderBy("block").collect()
    assert max(r["size"] for r in found) < 20_000 and sum(r["size"] for r in found) == sum(len(t.encode()) for _, t in rows())
    for a, b in zip(found, found[1:]):
        assert a["high"] is None or (a["high"] < b["low"] if ranks[a["block"]] < ranks[b["block"]] else a["low"] == a["high"] == b["low"] == b["high"])


def test_rows_of_one_id_do_not_repeat_each_other(spark):
    docs = spark.createDataFrame(rows(missing=0), "doc_id long, text string")
    one, many = (sorted(map(str, remove_repeated_passages(docs, 12, block_bytes=size).collect())) for size in (1 << 20, 10_000))
    assert one == many and any("n_removed=20" in r for r in one)
