"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New texts are reduced to one row per
digest, anti-joined with the index by sort-merge (the index side is neither shuffled nor sorted
again), and what is new is appended.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.session import new_work_dir
from nimbus.sources.tables import read_table


def text_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the SHA-256 of each whole text, unchanged, as binary; null counts as empty."""
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)).alias("digest"),
    )


class DigestIndex:
    """Digests of every text accepted so far, kept in ``folder`` as a bucketed, sorted table.

    A later session opens the same index by the same folder and bucket count. Each row holds a
    digest, the id of the row that stays for it, and how many equal rows came with it.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, self.folder).hex}"
        if not spark.catalog.tableExists(self.table):
            spark.sql(
                f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, group_size BIGINT) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{self.folder}'"
            )

    def rows(self) -> DataFrame:
        """The index as it stands."""
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests not yet known; of equal new rows the one with the largest id stays.

        Takes ``doc_id`` and ``digest``. Equal rows are counted before the shuffle, so a text that
        fills a third of the input costs one row per task. An empty input adds nothing.
        """
        fresh = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        fresh = fresh.join(self.rows().hint("merge").select("digest"), "digest", "left_anti")
        (
            fresh.repartition(self.buckets, "digest").select("digest", "keep_id", "group_size")
            .write.format("parquet").mode("append")
            .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.folder).saveAsTable(self.table)
        )


def label_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the texts of ``docs`` to the index and say of every row which row stays for its text.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (equal rows that came
    in the batch which brought the text), ``kept`` and ``text_sha256``. A text that an earlier batch
    brought keeps that batch's row. Rows without an id give way to any with one; a text that only they
    have keeps them all, with ``keep_id`` null. Rows that repeat both id and text count as one document
    and are kept alike. The join reads the index without its buckets, so that Spark
    may split a digest with very many rows over several tasks.
    """
    digests = text_digests(docs)
    index.add(digests)
    known = docs.sparkSession.read.schema(index.rows().schema).parquet(index.folder)
    return digests.join(known, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the copy that stays, from an index built anew over the whole table."""
    index = DigestIndex(spark, new_work_dir(spark, "digest-index"))
    return label_copies(read_table(spark, tables, "documents"), index)
