"""Remove long passages that an earlier document already has.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. The hashes of the whole corpus
are compared in Spark; windows that an earlier document also has merge into maximal intervals,
which are cut out.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import hash_exchange as x
from nimbus.llm import words as w
from nimbus.sources.tables import read_table

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
RESULT = "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_text string"


def _windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each text, first word of each window, and each window's hash."""
    data, offsets = w.text_buffer(texts)
    starts, ends, first = w.find_words(data, offsets, w.NOT_SPACE)
    at = w.window_starts(first, width)
    return first, at, w.rolling_hashes(w.word_hashes(data, starts, ends), at, at + width)


def _send(width: int, buckets: int):
    def send(block: pa.Table) -> pa.Table:
        hashes = x.distinct(_windows(block["text"], width)[2])
        rows = [(k, block["block"][0].as_py(), x.pack(hashes[part], rising=True)) for k, part in x.bucket_slices(hashes, buckets)]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary()))], ["bucket", "block", "hashes"])

    return send


def _answer(ranks: np.ndarray):
    def answer(bucket: pa.Table) -> pa.Table:
        """For each hash that a block sent, one bit: does a block of lower rank have it?"""
        bucket = bucket.sort_by("block")
        sent = [x.unpack(h.as_py(), rising=True) for h in bucket["hashes"]]
        hashes, sizes = np.concatenate(sent), [len(s) for s in sent]
        order = np.argsort(hashes, kind="stable")
        rank = np.repeat(ranks[bucket["block"].to_numpy()], sizes)[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]]))
        seen = np.zeros(len(hashes), bool)
        seen[order] = rank > np.repeat(rank[first], np.diff(first, append=len(hashes)))
        answers = [np.packbits(part).tobytes() for part in np.split(seen, np.cumsum(sizes)[:-1])]
        return pa.table([bucket["block"], bucket["bucket"], pa.array(answers, pa.binary())], ["block", "bucket", "seen"])

    return answer


def _remove(width: int, buckets: int):
    def remove(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids = block["doc_id"].fill_null(x.NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, block = ids[order], block.take(order)
        first, at, hashes = _windows(block["text"], width)
        owner = ids[np.searchsorted(first, at, side="right") - 1]
        distinct, earliest, which = np.unique(hashes, return_index=True, return_inverse=True)
        seen = np.zeros(len(distinct), bool)
        said = dict(zip(answers["bucket"].to_pylist(), answers["seen"].to_pylist()))
        for k, part in x.bucket_slices(distinct, buckets):
            seen[part] = np.unpackbits(np.frombuffer(said[k], np.uint8), count=part.stop - part.start)
        repeated = at[seen[which] | (owner > owner[earliest][which])]
        cover = np.zeros(int(first[-1]) + 1, np.int64)
        np.add.at(cover, repeated, 1)
        np.add.at(cover, repeated + width, -1)
        gone = np.cumsum(cover)[:-1] > 0
        counts, removed, spans, kept = np.diff(first), [], [], []
        for k, text in enumerate(block["text"]):
            own, parts = gone[first[k] : first[k + 1]], (text.as_py() or "").encode().split()
            removed.append(int(own.sum()))
            edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist()
            spans.append([{"start": a, "end": b} for a, b in edges])
            kept.append(b" ".join(compress(parts, (~own).tolist()) if removed[-1] else parts).decode())
        return pa.table(
            [block["doc_id"], pa.array(counts), pa.array(removed, pa.int64()), pa.array(spans, SPANS), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "removed", "kept_text"],
        )

    return remove


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, doc_id: str = "doc_id", text: str = "text", block_bytes: int = x.BLOCK_BYTES
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``kept_text``.

    Words end at ASCII white space and are compared unchanged. A word is removed when it lies in a
    window of ``width`` words that also starts in a document with a smaller id, judged on the texts
    as given; a missing id is smaller than all others. Repeats inside one document stay. ``removed`` holds the maximal intervals of removed
    words, ``kept_text`` the other words joined by one space. Null has no words. Windows are told
    apart by 64-bit hashes.
    """
    blocks, ranks = x.in_blocks(docs, doc_id, text, block_bytes)
    buckets = len(ranks)
    sent = blocks.groupBy("block").applyInArrow(_send(width, buckets), "bucket int, block int, hashes binary")
    answers = sent.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_answer(ranks), "block int, bucket int, seen binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_remove(width, buckets), RESULT)


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 50 words that earlier documents have."""
    found = remove_repeated_passages(read_table(spark, tables, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
