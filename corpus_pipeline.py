"""From raw documents to packed training windows.

Each stage takes what the one before kept, as reread from Parquet. All but the last return the
columns of the documents table, with ``n_chars`` following the text.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.decontamination import remove_leaks
from nimbus.llm.line_dedup import drop_repeated_lines
from nimbus.llm.packing import pack_documents, word_bpe
from nimbus.llm.quality import fit_quality, is_held_out, keep_good
from nimbus.llm.simhash import near_duplicates
from nimbus.session import new_work_dir
from nimbus.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, does not reject."""
    labels = read_table(spark, tables, "labels").where(~is_held_out(F.col("doc_id")))
    return keep_good(docs, fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label"))))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without lines that an earlier line repeats."""
    return _measured(drop_repeated_lines(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id.

    Rows that share an id are one document and stay or go together; rows without an id always stay.
    """
    others = near_duplicates(docs, shingle=4, distance=4).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without passages of benchmark items."""
    return _measured(remove_leaks(docs, read_table(spark, tables, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens in training windows of at most 4,096, one row per piece."""
    return pack_documents(docs, word_bpe())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table, writing each stage's result to the shared folder."""
    folder, docs = new_work_dir(spark, "corpus"), read_table(spark, tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
