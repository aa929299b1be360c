import corpus_pipeline
from tests.llm.samples import prose


def test_stages_pass_documents_on(spark, scratch):
    """Made-up documents: clean ones, marked-up junk, a near copy, repeated lines, a benchmark passage."""
    import random

    rng = random.Random(2)
    clean = [" ".join(prose(rng, 80).split()) for _ in range(60)]
    junk = [" ".join(x + "$$$" for x in prose(rng, 60).split()) for _ in range(30)]
    item = " ".join(prose(rng, 25).split())
    rows = clean + junk + [clean[3] + "\n" + clean[61 % 60][:200], item + "\n" + clean[4][::-1], None]
    docs = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(rows)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k < 60), 0) for k in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        kept[name] = {r.doc_id: getattr(r, "text", None) for r in docs.collect()}
        assert name == "packing" or docs.columns == columns
    assert set(range(60)) <= kept["quality"].keys() and not set(range(60, 90)) & kept["quality"].keys()
    assert kept["line_dedup"].keys() == kept["quality"].keys() and clean[3] not in kept["line_dedup"][90]
    assert set(range(60)) <= kept["near_dedup"].keys()
    assert kept["decontamination"][91].strip() and item not in kept["decontamination"][91]
    assert kept["packing"].keys() == kept["decontamination"].keys()
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == kept["packing"].keys()


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    """Made-up rows: a repeated one, its copy under a greater id and one without an id, and another text."""
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (7, "g h i j k l m")]
    kept = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["3", "3", "7", "None"]
