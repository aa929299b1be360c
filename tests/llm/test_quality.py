import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from nimbus.llm.quality import fit_quality, is_held_out, isotonic, keep_good, score_quality, text_statistics
from tests.llm.samples import documents, prose, texts


def labelled(spark):
    """Made-up prose (label 1) and the same with marks after words or repeated words (label 0)."""
    rng = random.Random(5)
    good = [prose(rng, rng.randrange(5, 120)) for _ in range(300)]
    bad = [" ".join(x + "***" for x in prose(rng, 40).split()) if k % 2 else "again " * rng.randrange(5, 99) for k in range(100)]
    docs = documents(spark, good + bad)
    return docs, docs.select("doc_id", (F.col("doc_id") < 10 + 3 * 300).cast("int").alias("label"))


def test_held_out_accuracy(spark):
    docs, labels = labelled(spark)
    held_out = is_held_out(F.col("doc_id"))
    model = fit_quality(docs, labels.where(~held_out))
    rows = score_quality(docs, model).join(labels, "doc_id").where(held_out).collect()
    assert len(rows) > 40 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.3) == r.label for r in rows]) > 0.95
    kept = keep_good(docs, model)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in score_quality(docs, model).where("score >= 0.3").collect()}


def test_odd_rows_and_no_labels(spark):
    docs, labels = labelled(spark)
    odd = documents(spark, texts())
    repeated = labels.union(labels).union(spark.createDataFrame([(10, None), (None, 1)], "doc_id long, label int"))
    scores = score_quality(odd, fit_quality(docs, repeated)).collect()
    assert len(scores) == odd.count() and all(0 <= r.score <= 1 for r in scores)
    assert {r.score for r in score_quality(odd, fit_quality(docs, labels.where("false"))).collect()} == {0.5}
    assert score_quality(odd.where("false"), fit_quality(docs, labels)).count() == 0


def test_statistics_do_not_depend_on_neighbours():
    rows = texts()
    together = text_statistics(pa.array(rows))
    alone = np.concatenate([text_statistics(pa.array([t], pa.string())) for t in rows])
    assert np.allclose(together, alone)


def test_isotonic_shares_rise():
    scores, shares = isotonic(np.arange(6.0), np.array([1.0, 2, 1, 1, 4, 1]), np.array([0.0, 1, 0, 1, 2, 1]))
    assert (np.diff(shares) > 0).all() and (np.diff(scores) > 0).all()
    assert shares.tolist() == [0, 1 / 3, 0.6, 1]
