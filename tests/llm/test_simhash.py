import random
import re

import numpy as np
import xxhash

from nimbus.llm.components import smallest_reachable
from nimbus.llm.simhash import merge_links, near_duplicates, near_links
from tests.llm.samples import documents, texts


def fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    parts = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(parts[i : i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(marks, distance):
    groups = {k: k for k in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if bin(marks[a] ^ marks[b]).count("1") <= distance and groups[b] < groups[a]:
                    groups[a], changed = groups[b], True
    return groups


def test_equals_brute_force(spark):
    docs = documents(spark, texts())
    marks = {r.doc_id: fingerprint(r.text) for r in docs.collect()}
    for distance in (4, 20):
        got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs, 4, distance).collect()}
        groups = components(marks, distance)
        assert got == {k: (marks[k], groups[k]) for k in marks}


def test_many_tiles_with_equal_bit_counts(spark):
    """Made-up fingerprints with few bits: one or two of them fill a tile, and many tiles a square."""
    rng = random.Random(4)
    marks = {k: sum(1 << b for b in {rng.randrange(64) for _ in range(5)}) for k in range(150)}
    marks |= {150 + k: marks[k] ^ 1 << rng.randrange(64) for k in range(20)}
    rows = [(m - (m >> 63 << 64), k) for k, m in marks.items()]
    links = near_links(spark.createDataFrame(rows, "fingerprint long, owner long"), distance=4, tile_rows=1)
    found = {r.node: r.component for r in smallest_reachable(links).collect()}
    groups = components(marks, 4)
    assert {k: found.get(k, k) for k in marks} == groups and len(set(groups.values())) > 20


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ["a"]).where("false")).count() == 0


def test_smallest_reachable_of_chains_and_loops(spark):
    edges = [(k, k + 1) for k in range(40, 80)] + [(5, 5), (9, 7), (7, 8), (8, 9), (3, 9), (None, 4)]
    got = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 40 for k in range(40, 81)} | {k: 3 for k in (3, 7, 8, 9)}


def test_merge_links():
    labels = np.arange(8)
    merge_links(labels, np.array([7, 6, 5, 1]), np.array([6, 5, 4, 2]))
    assert labels.tolist() == [0, 1, 1, 3, 4, 4, 4, 4]
