import re

from nimbus.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import documents, texts


def expected(rows, width):
    words = {doc_id: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc_id, text in rows}
    first = {}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - width + 1):
            first.setdefault(tuple(words[doc_id][i : i + width]), doc_id)
    out = {}
    for doc_id, own in words.items():
        gone = {j for i in range(len(own) - width + 1) if first[tuple(own[i : i + width])] < doc_id for j in range(i, i + width)}
        out[doc_id] = (len(own), len(gone), " ".join(x for k, x in enumerate(own) if k not in gone))
    return out


def test_equals_brute_force(spark):
    docs = documents(spark, texts())
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for width, block_bytes in ((50, 1 << 20), (50, 4000), (8, 9000)):
        got = remove_repeated_passages(docs, width, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected(rows, width)
        assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in got)


def test_missing_id_comes_first(spark):
    docs = spark.createDataFrame([(3, "a b c d e f"), (None, "a b c d e g"), (5, "x a b c d e")], "doc_id long, text string")
    for block_bytes in (1 << 20, 12):
        got = {r.doc_id: r.kept_text for r in remove_repeated_passages(docs, 5, block_bytes=block_bytes).collect()}
        assert got == {None: "a b c d e g", 3: "f", 5: "x"}


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, ["a"]).where("false")).count() == 0
