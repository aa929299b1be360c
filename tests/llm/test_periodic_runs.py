import random

import numpy as np

from nimbus.llm.periodic_runs import collapse_runs, find_runs, run_digests
from tests.llm.samples import documents, texts


def expected(words):
    """Every run by trying each period at each place; a stretch counts for its smallest period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            k = i
            while k + q < len(words) and words[k] == words[k + q]:
                k += 1
            if k > i and k + q - i >= max(24, 3 * q):
                found.setdefault((i, k + q - i), q)
            i = k + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def repetitive(rng):
    """Made-up words that repeat at several levels, with a few broken places."""
    out = []
    for _ in range(rng.randrange(1, 5)):
        piece = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randrange(1, 30))]
        if rng.random() < 0.4:
            piece = piece[:4] * rng.randrange(1, 7) + piece[4:]
        out += (piece * rng.randrange(1, 12))[: rng.randrange(1, 300)]
    for _ in range(rng.choice([0, 0, 1, 3])):
        out[rng.randrange(len(out))] = 99
    return out


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(150):
        batch = [repetitive(rng) for _ in range(rng.randrange(1, 6))] + [[]]
        first = np.cumsum([0, *map(len, batch)])
        got = find_runs(np.array(sum(batch, []), np.int64), first).tolist()
        want = [(int(first[k]) + s, n, q) for k, words in enumerate(batch) for s, n, q in expected(words)]
        assert [tuple(r) for r in got] == sorted(want, key=lambda r: (r[0], r[2]))


def test_documents(spark):
    """Digits stand for words; includes null, empty and very long texts and white space of all kinds."""
    rng = random.Random(2)
    rows = [*texts(), "ab " * 30, "a b\tc\x0b" * 9 + "a d", "x " * 60_000] + [" ".join(map(str, repetitive(rng))) for _ in range(20)]
    docs = documents(spark, rows)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(rows)
    for k, text in docs.select("doc_id", "text").collect():
        words = [part.decode() for part in (text or "").encode().split()]
        runs = expected(words) if len(words) < 5000 else [(0, 60_000, 1)] if words[0] == "x" else []
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        kept = " ".join(word for i, word in enumerate(words) if i not in dropped)
        assert (got[k].n_words, sorted(map(tuple, got[k].runs)), got[k].kept_text) == (len(words), runs, kept)


def test_digests(spark):
    rows = {r.doc_id: r for r in run_digests(documents(spark, ["a " * 24 + "b " + "c d " * 12, None])).collect()}
    first, none = rows[10], rows[13]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 0, 24, 1, 24000)
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None) and none.runs_sha256 == none.collapsed_sha256


def test_empty_table(spark):
    assert collapse_runs(documents(spark, ["a"]).where("false")).count() == 0
