"""Pack tokenised documents into training windows of several lengths, without padding.

Each document is routed to the shortest window that holds it; full windows are cut off documents
longer than the longest. A window's gap is filled with whole documents of shorter tiers, the
largest that fits first, and what is then left with a piece cut off one more document.
"""

import bisect
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import words as w
from nimbus.llm.tokens import WordTokenizer
from nimbus.sources.tables import read_table

#: Window lengths in tokens, longest first, each half the one before.
TIERS = (4096, 2048, 1024, 512)
#: Documents packed together hold about so many tokens.
BLOCK_TOKENS = 1 << 19
#: Tokens of one training step; its windows are spread so that steps cost about the same.
STEP_TOKENS = 32 * 4096

SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long, sequence_length long, step_id long"
)
_tokenizers: dict[str, WordTokenizer] = {}


def fill_windows(lengths: list[int], tiers: tuple[int, ...], last: bool) -> tuple[list[list[tuple]], list[tuple]]:
    """Windows, each a list of (document, start, length), and the pieces left for the next block.

    Every window is exactly as long as one of ``tiers``. In the ``last`` block nothing is left over:
    the final window is cut into windows of ever smaller powers of two.
    """
    longest, windows, pool = tiers[0], [], []
    for k, n in enumerate(lengths):
        windows += [[(k, at, longest)] for at in range(0, n - longest + 1, longest)]
        if n % longest:
            pool.append((n % longest, k, n - n % longest))
    pool.sort()
    while pool:
        length, k, start = pool.pop()
        window = [(k, start, length)]
        gap = min(t for t in tiers if t >= length) - length
        while gap and pool:
            at = bisect.bisect_right(pool, (gap, len(lengths), 0)) - 1
            length, k, start = pool.pop(max(at, 0))
            taken = min(gap, length)
            window.append((k, start, taken))
            gap -= taken
            if length > taken:
                bisect.insort(pool, (length - taken, k, start + taken))
        if not gap:
            windows.append(window)
        elif not last:
            return windows, window
        else:
            windows += _halving(window)
    return windows, []


def _halving(pieces: list[tuple]) -> list[list[tuple]]:
    """Cut pieces into windows whose lengths are the powers of two that add up to their length."""
    total, out, pieces = sum(p[2] for p in pieces), [], pieces[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        window = []
        while room:
            k, start, length = pieces.pop()
            taken = min(room, length)
            window.append((k, start, taken))
            room -= taken
            if length > taken:
                pieces.append((k, start + taken, length - taken))
        out.append(window)
    return out


def spread_steps(windows: list[list[tuple]], step_tokens: int) -> list[int]:
    """A step for each window, so that steps have about equal attention cost (sum of squares)."""
    cost = [sum(p[2] ** 2 for p in x) for x in windows]
    steps = [(0, k) for k in range(1 + sum(p[2] for x in windows for p in x) // step_tokens)]
    out = [0] * len(windows)
    for k in sorted(range(len(windows)), key=cost.__getitem__, reverse=True):
        load, step = heapq.heappop(steps)
        out[k] = step
        heapq.heappush(steps, (load + cost[k], step))
    return out


class _Packer:
    """Packs one task's documents block by block; numbers windows and steps from the task's own."""

    def __init__(self, tiers: tuple[int, ...], first_id: int):
        self.tiers, self.next_sequence, self.next_step = tiers, first_id, first_id
        self.ids, self.rows, self.tokens = [], [], 0

    def add(self, doc_id: int | None, start: int, total: int, ids: np.ndarray) -> None:
        self.rows.append((doc_id, start, total))
        self.ids.append(ids)
        self.tokens += len(ids)

    def pack(self, last: bool) -> pa.RecordBatch:
        windows, left = fill_windows([len(x) for x in self.ids], self.tiers, last)
        steps = spread_steps(windows, STEP_TOKENS)
        out = []
        for number, (window, step) in enumerate(zip(windows, steps)):
            length, offset = sum(p[2] for p in window), 0
            for k, start, taken in window:
                doc_id, base, total = self.rows[k]
                content = self.ids[k][start : start + taken].astype("<u4").tobytes()
                out.append((doc_id, base + start, taken, total, content, self.next_sequence + number, offset, length, self.next_step + step))
                offset += taken
        self.next_sequence += len(windows)
        self.next_step += max(steps, default=-1) + 1
        rows, ids = self.rows, self.ids
        self.ids, self.rows, self.tokens = [], [], 0
        for k, start, length in left:
            self.add(rows[k][0], rows[k][1] + start, rows[k][2], ids[k][start : start + length])
        kinds = [pa.binary() if c == "ids" else pa.int64() for c in (f.split()[0] for f in SCHEMA.split(", "))]
        columns = zip(*out) if out else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in SCHEMA.split(", ")])


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 2, tiers: tuple[int, ...] = TIERS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack whole documents; returns one row per piece of a document.

    ``tokenizer`` is the content of a tokenizer file whose tokens never span white space; ``end_id``
    follows each document, so an empty or null text has one token. A piece holds ``length`` tokens
    (``ids``: little-endian unsigned 32-bit) of a document of ``doc_tokens``, from its token
    ``start``, and lies at ``offset`` in window ``sequence_id``. Each task packs the documents that
    it reads, so nothing is shuffled; its last window is cut into powers of two instead of padded.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokenizers:
            _tokenizers[tokenizer] = WordTokenizer(tokenizer)
        packer = _Packer(tiers, TaskContext.get().partitionId() << 33)
        for batch in w.batches_of_text(batches, 1):
            ids, bounds = _tokenizers[tokenizer].ids(batch.column(1), end_id)
            for k, name in enumerate(batch.column(0).to_pylist()):
                packer.add(name, 0, int(bounds[k + 1] - bounds[k]), ids[bounds[k] : bounds[k + 1]])
                if packer.tokens >= BLOCK_TOKENS:
                    yield packer.pack(last=False)
        yield packer.pack(last=True)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, SCHEMA)


def word_bpe(folder: str | None = None) -> str:
    """The content of the word-end BPE tokenizer in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in windows of at most 4,096 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, tables, "documents"), word_bpe())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_length", "step_id",
    )
