import math
from collections import Counter

import pytest

from nimbus.llm.lm_scoring import score_documents
from tests.llm.samples import documents, texts


def expected(rows, order, backoff):
    words = {k: (t or "").encode().lower().split() for k, t in rows}
    grams = {k: Counter(tuple(x[i : i + n]) for n in range(1, order + 1) for i in range(len(x) - n + 1)) for k, x in words.items()}
    total, size, out = sum(grams.values(), Counter()), sum(map(len, words.values())), {}
    for k, own in words.items():
        count, rest, score = lambda g: total[g] - grams[k][g], size - len(own), 0.0
        for i in range(len(own)):
            longest = min(i + 1, order)
            for n in range(longest, 0, -1):
                gram = tuple(own[i - n + 1 : i + 1])
                if count(gram):
                    score += math.log(count(gram) / (count(gram[:-1]) if n > 1 else rest)) + (longest - n) * math.log(backoff)
                    break
            else:
                score += math.log(1 / (rest + 1)) + (longest - 1) * math.log(backoff)
        out[k] = (len(own), score)
    return out


def test_equals_brute_force(spark):
    docs = documents(spark, texts())
    want = expected([(r.doc_id, r.text) for r in docs.collect()], 3, 0.4)
    for block_bytes in (1 << 20, 5000):
        got = {r.doc_id: (r.n_words, r.log_score) for r in score_documents(docs, block_bytes=block_bytes).collect()}
        assert got.keys() == want.keys()
        assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1]) for k in want)


def test_empty_table(spark):
    assert score_documents(documents(spark, ["a"]).where("false")).count() == 0
