import re

from nimbus.llm.decontamination import find_leaks, remove_leaks
from tests.llm.samples import documents, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, width=10):
    own, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        parts = words_of(item)
        n = min(width, len(parts))
        for j in range(len(parts) - n + 1 if parts else 0):
            for i in range(len(own) - n + 1):
                if own[i : i + n] == parts[j : j + n]:
                    hit.update(range(i, i + n))
                    found.add(item_id)
    return len(own), len(hit), sorted(str(x) for x in found if x is not None), hit


def benchmark(spark, rows):
    items = [
        (1, " ".join(rows[20].split()[:30])), (2, (rows[21] or "").upper()), (10, "One!"), (11, None), (12, "..."),
        (None, " ".join(rows[22].split()[5:17])), (2, (rows[21] or "")), (13, " ".join(rows[20].split()[3:14])),
    ]
    return items, spark.createDataFrame(items, "item_id long, text string")


def test_equals_brute_force(spark):
    rows = texts()
    items, table = benchmark(spark, rows)
    docs = documents(spark, rows)
    for block_bytes in (1 << 20, 300):
        got = {r.doc_id: r for r in find_leaks(docs, table, block_bytes=block_bytes).collect()}
        assert len(got) == len(rows)
        for r in docs.collect():
            n, hits, found, places = expected(r.text, items)
            row = got[r.doc_id]
            assert (row.n_words, row.n_hit, row.item_ids) == (n, hits, found)
            assert words_of(row.clean_text) == [x for k, x in enumerate(words_of(r.text)) if k not in places]
            assert hits or row.clean_text == r.text


def test_removal_keeps_other_columns(spark):
    rows = texts()
    docs, (_, table) = documents(spark, rows), benchmark(spark, rows)
    clean = {r.doc_id: r.clean_text for r in find_leaks(docs, table).collect()}
    got = remove_leaks(docs, table)
    assert got.columns == docs.columns
    assert sorted(got.collect(), key=lambda r: r.doc_id) == sorted((r.__class__(r.doc_id, clean[r.doc_id], *r[2:]) for r in docs.collect()), key=lambda r: r[0])


def test_empty_tables(spark):
    docs = documents(spark, ["one two"])
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).first().n_hit == 0
    assert find_leaks(docs.where("false"), none).count() == 0
