"""Score documents by an n-gram language model of all other documents, with stupid backoff.

Counts of every n-gram of the corpus are summed in tables partitioned by hash and joined back to the
n-grams of each document, whose log scores are summed. A document's own n-grams do not count for it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nimbus.llm import hash_exchange as x
from nimbus.llm import words as w
from nimbus.sources.tables import read_table

#: N-grams are told apart by so many bits of their hash: among 10**12 different ones, one in 4,500 shares its count
#: with another. Steps between the sorted hashes of a block then fit into four bytes.
HASH_BITS = 52
#: Stands for "any word"; its count is the number of words.
ANY_WORD = np.uint64(0)


def _ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """First word of each text; for each length, the n-grams' last words and their hashes."""
    data, offsets = w.text_buffer(texts)
    data = w.LOWER[data]
    starts, ends, first = w.find_words(data, offsets, w.NOT_SPACE)
    values, last, hashes = w.word_hashes(data, starts, ends), [], []
    for n in range(1, order + 1):
        at = w.window_starts(first, n)
        last.append(at + n - 1)
        hashes.append(w.rolling_hashes(values, at, at + n) >> np.uint64(64 - HASH_BITS))
    return first, last, hashes


def _count(order: int, buckets: int):
    def count(block: pa.Table) -> pa.Table:
        first, _, hashes = _ngrams(block["text"], order)
        distinct, counts = np.unique(np.concatenate([[ANY_WORD], *hashes]), return_counts=True)
        counts[0] += int(first[-1]) - 1
        rows = [
            (k, block["block"][0].as_py(), x.pack(distinct[part], rising=True), x.pack(counts[part].astype(np.uint64)))
            for k, part in x.bucket_slices(distinct, buckets, HASH_BITS)
        ]
        columns = zip(*rows) if rows else ([], [], [], [])
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["bucket", "block", "hashes", "counts"])

    return count


def _total(bucket: pa.Table) -> pa.Table:
    """For each n-gram that a block sent, its count in the corpus."""
    sent = [x.unpack(h.as_py(), rising=True) for h in bucket["hashes"]]
    distinct = x.distinct(np.concatenate(sent))
    totals = np.zeros(len(distinct), np.uint64)
    for hashes, counts in zip(sent, bucket["counts"]):
        totals[np.searchsorted(distinct, hashes)] += x.unpack(counts.as_py())
    answers = [x.pack(totals[np.searchsorted(distinct, hashes)]) for hashes in sent]
    return pa.table([bucket["block"], bucket["bucket"], pa.array(answers, pa.binary())], ["block", "bucket", "totals"])


def _score(order: int, buckets: int, backoff: float):
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        first, last, hashes = _ngrams(block["text"], order)
        words, lengths = int(first[-1]), np.diff(first)
        distinct = x.distinct(np.concatenate([[ANY_WORD], *hashes]))
        said, totals = dict(zip(answers["bucket"].to_pylist(), answers["totals"].to_pylist())), np.zeros(len(distinct))
        for k, part in x.bucket_slices(distinct, buckets, HASH_BITS):
            totals[part] = x.unpack(said[k])
        text_of = np.repeat(np.arange(len(lengths)), lengths)
        others = []
        for n in range(order):
            ngram = np.searchsorted(distinct, hashes[n])
            _, pair, own = np.unique(text_of[last[n]] * len(distinct) + ngram, return_inverse=True, return_counts=True)
            others.append(np.zeros(words))
            others[n][last[n]] = totals[ngram] - own[pair]
        rest = totals[0] - np.repeat(lengths, lengths)
        context = np.minimum(np.arange(words) - np.repeat(first[:-1], lengths), order - 1)
        logs, open_ = np.log(1 / (rest + 1)) + context * np.log(backoff), np.ones(words, bool)
        for n in range(order - 1, -1, -1):
            found = np.flatnonzero(open_ & (others[n] > 0) & (context >= n))
            given = others[n - 1][found - 1] if n else rest[found]
            logs[found] = np.log(others[n][found] / given) + (context[found] - n) * np.log(backoff)
            open_[found] = False
        sums = np.bincount(text_of, logs, len(lengths))
        mean = np.divide(sums, lengths, out=np.zeros(len(lengths)), where=lengths > 0)
        return pa.table([block["doc_id"], pa.array(lengths), pa.array(sums), pa.array(mean)], ["doc_id", "n_words", "log_score", "mean_log_score"])

    return score


def score_documents(
    docs: DataFrame, order: int = 3, backoff: float = 0.4, doc_id: str = "doc_id", text: str = "text", block_bytes: int = x.BLOCK_BYTES
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``log_score`` and ``mean_log_score`` (natural logs).

    Words end at ASCII white space, with A-Z lower-cased. A word scores the share of its longest
    context's occurrences in other documents that it follows; each context word given up costs a
    factor of ``backoff``, and a word that no other document has counts as one in all words of the
    others and itself. A document without words scores 0.
    """
    blocks, ranks = x.in_blocks(docs, doc_id, text, block_bytes)
    buckets = len(ranks)
    sent = blocks.groupBy("block").applyInArrow(_count(order, buckets), "bucket int, block int, hashes binary, counts binary")
    answers = sent.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_total, "block int, bucket int, totals binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(order, buckets, backoff), "doc_id long, n_words long, log_score double, mean_log_score double"
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of all documents, each by trigrams of all others."""
    return score_documents(read_table(spark, tables, "documents"))
