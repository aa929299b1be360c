"""A text quality classifier on document statistics.

Random Fourier features of the statistics approximate a Gaussian kernel. Tasks sum up their part of
the normal equations, the summed ones give ridge weights, and isotonic regression turns the scores
into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import words as w
from nimbus.session import shared_dir
from nimbus.sources.tables import read_table

#: Number of random features, the kernel's width in standard deviations, and the ridge penalty per row.
FEATURES, WIDTH, RIDGE = 256, 3.0, 1e-4
#: Scores are calibrated in so many steps.
STEPS = 2000
#: A text is good from this probability on.
GOOD_FROM = 0.3

#: Kinds of bytes that are counted: each ASCII mark on its own line of the list, then letters and the rest.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"|", b"#$%&*+=<>@^_~\\/", b"\"'()-:;[]{}`", b" \t", b"\n\r", bytes(range(128, 256))]
_KIND = np.full(256, len(_KINDS), np.uint8)
for _k, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _k


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of kinds of characters, lengths, and how much its words repeat."""
    data, offsets = w.text_buffer(texts)
    starts, ends, first = w.find_words(data, offsets, w.NOT_SPACE)
    n, size, count = len(texts), np.diff(offsets), np.diff(first)
    text_of = np.repeat(np.arange(n), count)
    kinds = np.bincount(np.repeat(np.arange(n) * (len(_KINDS) + 1), size) + _KIND[data], minlength=n * (len(_KINDS) + 1)).reshape(n, -1)
    hashes = w.word_hashes(w.LOWER[data], starts, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    order = np.lexsort((hashes, text_of))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text_of[1:] != text_of[:-1])
    marked = ~w.ALPHANUMERIC[w.LOWER[data[ends - 1]]] if len(ends) else np.zeros(0, bool)
    sums = [np.bincount(text_of, x, n) / np.maximum(count, 1) for x in (again, new, marked, ends - starts)]
    return np.column_stack([kinds / np.maximum(size, 1)[:, None], *sums[:3], np.log1p(sums[3]), np.log1p(count)])


@dataclass
class QualityModel:
    """Standardised statistics, random features, ridge weights, and the calibration's corner points."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    scores: np.ndarray | None = None
    shares: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(7)
        turns, shift = rng.normal(0, 1 / WIDTH, (len(self.mean), FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos(np.clip((statistics - self.mean) / self.spread, -8, 8) @ turns + shift) * np.sqrt(2 / FEATURES)
        return np.column_stack([np.ones(len(statistics)), waves])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -0.5, 1.5)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good; 0.5 when there was nothing to learn from."""
        if self.weights is None:
            return np.full(len(texts), 0.5)
        return np.interp(self.raw(text_statistics(texts)), self.scores, self.shares)


def isotonic(score: np.ndarray, weight: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring steps until the shares ``total / weight`` rise; mean score and share of each pool."""
    pools: list[list[float]] = []
    for s, n, t in zip(score, weight, total):
        pools.append([s * n, n, t])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums, counts, totals = np.array(pools).T
    return sums / counts, totals / counts


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and mean label (0 to 1) of every labelled text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.batches_of_text(batches, 1):
            rows = text_statistics(batch.column(1))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "statistics"])

    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, "doc_id long, statistics array<double>")
    known = labels.groupBy("doc_id").agg(F.avg("label").alias("label")).where("label IS NOT NULL")
    return measured.join(known, "doc_id").select("statistics", "label")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from every row of ``labels`` (``doc_id``, ``label`` 0 or 1) whose text is in ``docs``.

    Nothing but sums reaches the driver: their size depends on the number of features alone.
    Rows without a label are left out; several labels of a text are averaged.
    """
    shared_dir(docs.sparkSession)
    rows = _labelled(docs, labels).checkpoint()
    width = len(_KINDS) + 6
    sums = rows.agg(F.count("*"), *(f(F.col("statistics")[k]) for k in range(width) for f in (F.avg, F.stddev_pop))).first()
    if not sums[0]:
        return QualityModel(np.zeros(width), np.ones(width))
    model = QualityModel(np.array(sums[1::2]), np.maximum(np.array(sums[2::2]), 1e-6))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            known = model.features(_matrix(batch.column(0)))
            total += known.T @ np.column_stack([known, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "sums"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table([table["row"][:1], pa.array([_matrix(table["sums"].combine_chunks()).sum(0)], pa.list_(pa.float64()))], ["row", "sums"])

    kind = "row long, sums array<double>"
    summed = rows.mapInArrow(equations, kind).groupBy("row").applyInArrow(add, kind)
    left = np.array([r.sums for r in sorted(summed.collect())])
    model.weights = np.linalg.solve(left[:, :-1] + RIDGE * sums[0] * np.eye(len(left)), left[:, -1])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.round(model.raw(_matrix(batch.column(0))) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column(1)], names=["step", "label"])

    counted = rows.mapInArrow(steps, "step long, label double").groupBy("step").agg(F.count("*"), F.sum("label")).orderBy("step").collect()
    step, weight, total = np.array(counted, float).T
    model.scores, model.shares = isotonic(step / STEPS, weight, total)
    return model


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good, for every row; null is empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.batches_of_text(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.predict(batch.column(1)))], names=["doc_id", "score"])

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", good_from: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is good with a probability of ``good_from``."""
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.batches_of_text(batches, place):
            yield batch.filter(pa.array(model.predict(batch.column(place)) >= good_from))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that a model never learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learned_quality(spark: SparkSession, tables: str) -> QualityModel:
    """The model of the labelled documents that are not held out."""
    labels = read_table(spark, tables, "labels").where(~is_held_out(F.col("doc_id")))
    return fit_quality(read_table(spark, tables, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, and whether its label was held out."""
    scored = score_quality(read_table(spark, tables, "documents"), learned_quality(spark, tables))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
