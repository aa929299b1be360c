import hashlib

from nimbus.llm.exact_dedup import DigestIndex, label_copies
from tests.llm.samples import documents, texts


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return {
        doc_id: (max(groups[text or ""]), len(groups[text or ""]), doc_id == max(groups[text or ""]), hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in rows
    }


def test_keeps_the_largest_id_of_equal_texts(spark, scratch):
    docs = documents(spark, texts())
    got = {r[0]: tuple(r)[1:] for r in label_copies(docs, DigestIndex(spark, f"{scratch}/index", 4)).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_later_batches_meet_the_stored_index(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", 4)
    label_copies(documents(spark, ["a", "b", "b", None]), index).collect()
    later = {r.doc_id: r for r in label_copies(documents(spark, ["b", "c", ""], 100), DigestIndex(spark, f"{scratch}/index", 4)).collect()}
    assert [(later[k].keep_id, later[k].kept) for k in (100, 103, 106)] == [(16, False), (103, True), (19, False)]
    assert index.rows().count() == 4


def test_missing_ids_and_repeated_rows_lose_no_text(spark, scratch):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (None, "b"), (1, "b"), (2, "c"), (2, "c"), (1, "c")], "doc_id long, text string")
    found = label_copies(docs.withColumn("digest", docs.doc_id), DigestIndex(spark, f"{scratch}/index", 4)).collect()
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found)
    assert got == [
        ("1", "1", 2, True), ("1", "2", 3, False), ("2", "2", 3, True), ("2", "2", 3, True),
        ("None", "1", 2, False), ("None", "None", 2, True), ("None", "None", 2, True),
    ]


def test_empty_table(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", 4)
    assert label_copies(documents(spark, ["a"]).where("false"), index).count() == 0
    assert label_copies(documents(spark, ["a"]), index).count() == 1
