import random

import pytest

from nimbus.llm import line_dedup
from nimbus.llm.line_dedup import MIN_WORDS, NEAR_WORDS, drop_repeated_lines
from tests.llm.samples import documents, prose

#: Made-up lines. In each text the last is one word from the second, while the first has the same words in another order.
REORDERED = [
    "a b c d f e g h i j\na b c d e f g h i k\na b c d e f g h i m",
    "l n o p r q s t u v w\nl n o p q r s t u v\nl n o p q r s t u v w",
    "A A B C D E F G H I J\nB C D E F G H I J K K\nB C D E F G H I J L K",
]


def apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k + 1 :] == b[k:] or a[k:] == b[k + 1 :]


def expected(rows):
    lines = [(doc_id, k, [x for x in line.split(" ") if x]) for doc_id, text in sorted(rows) for k, line in enumerate((text or "").split("\n"))]
    gone = {
        (d, k) for n, (d, k, x) in enumerate(lines) if len(x) >= MIN_WORDS
        and any(x == y or min(len(x), len(y)) >= NEAR_WORDS and apart(x, y) for _, _, y in lines[:n])
    }
    return {d: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (d, k) not in gone) for d, t in rows}


def sample():
    """Made-up lines; many repeat, move, lose, gain or change words."""
    rng = random.Random(8)
    pool = [" ".join(prose(rng, rng.choice([1, 2, 3, 9, 10, 11, 12, 30])).split()) for _ in range(60)]
    for line in pool[:60]:
        words = line.split()
        k = rng.randrange(len(words))
        pool += [" ".join(words[:k] + words[k + 1 :]), " ".join([*words[:k], "new", *words[k:]]), " ".join([*words[:k], "other", *words[k + 1 :]]), " ".join(words[::-1])]
    rows = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 12))) for _ in range(70)]
    return [*rows, None, "", "\n\n", rows[0], "  " + pool[5] + " \t" + "\n" + pool[5], *REORDERED]


@pytest.mark.parametrize("broadcast_bytes", [0, line_dedup.BROADCAST_BYTES])
def test_equals_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", broadcast_bytes)
    docs = documents(spark, sample())
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c\nx", 1), (1, "a b c\nx", 1), (None, "a b c", 2), (None, None, 3)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, line int")).collect()
    assert sorted((str(r.doc_id), str(r.text), r.line) for r in got) == [("1", "x", 1), ("1", "x", 1), ("None", "None", 3), ("None", "a b c", 2)]


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, ["a"]).where("false")).count() == 0
