"""Find passages that repeat one stretch of words over and over, and collapse them to its first copy.

A run is a stretch of words that repeats with a period, at least three times. Each text gets a suffix
array. For each length 2**k the text is cut into blocks; a wavelet tree over the suffix array finds
where a block's words occur next within a neighbouring window. Occurrences so close together are
evenly spaced, so the first, second and last of them give every period that can be at work.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm import words as w

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of the shortest blocks. A run of ``LEAST_WORDS`` holds an aligned one and its next occurrence.
SHORTEST = 8
#: Most comparisons made at once while runs are extended.
COMPARISONS = 1 << 18

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
RESULT = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, kept_text string"


class RangeSuccessor:
    """A wavelet tree over numbers below ``2**bits``: counts and ranks within any part of the sequence."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(packed[at >> 6] & below)

    def smaller(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many of the numbers at ``low`` to ``high`` are smaller than ``value``."""
        count = np.zeros(len(low), np.int64)
        for bit, packed, before, zeros in self.levels:
            a, b = self._ones(packed, before, low), self._ones(packed, before, high)
            one = (value >> bit & 1).astype(bool)
            count += np.where(one, high - low - b + a, 0)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return count

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number at ``low`` to ``high`` that ``rank`` others there precede by size."""
        value = np.zeros(len(low), np.int64)
        for bit, packed, before, zeros in self.levels:
            a, b = self._ones(packed, before, low), self._ones(packed, before, high)
            smaller = high - low - b + a
            one = rank >= smaller
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - smaller, rank)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return value


def repeated_blocks(keys: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort the suffixes of each text by doubling, and list the aligned blocks that occur again.

    ``keys`` are word numbers that differ between texts, ``ends`` the end of each word's text. Returns the
    suffixes that share ``SHORTEST`` words with another, sorted, and of each block its first word, its
    length, and which of these suffixes start with it (from, to).
    """
    n, width = len(keys), 1
    order = np.argsort(keys, kind="stable")
    group, slots, rank = keys[order], np.arange(n), np.empty(n, np.int64)
    held, blocks = slots[:0], []
    while True:
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])[: len(group)])
        sizes = np.diff(first, append=len(group))
        rank[order[slots]] = np.repeat(slots[first], sizes)
        shared = np.repeat(sizes > 1, sizes)
        slots, sizes = slots[shared], np.repeat(sizes, sizes)[shared]
        suffix = order[slots]
        if width == SHORTEST:
            held = slots
        if width >= SHORTEST:
            aligned = suffix % width == 0
            low = np.searchsorted(held, rank[suffix[aligned]])
            blocks.append(np.stack([suffix[aligned], np.full(len(low), width), low, low + sizes[aligned]]))
        if not len(slots):
            return order[held], list(np.concatenate(blocks, axis=1)) if blocks else [slots] * 4
        after = suffix + width
        group = rank[suffix] * (n + 1) + np.where(after < ends[suffix], rank[np.minimum(after, n - 1)] + 1, 0)
        by_next = np.argsort(group, kind="stable")
        order[slots], group = suffix[by_next], group[by_next]
        width *= 2


def matching(keys: np.ndarray, at: np.ndarray, lag: np.ndarray, way: int, most: np.ndarray | None = None) -> np.ndarray:
    """How many words in a row, from ``at`` on and ``way`` 1 or -1, equal the word ``lag`` after them.

    Counting may stop once it has reached ``most``.
    """
    count, going, width = np.zeros(len(at), np.int64), np.arange(len(at)), 8
    while len(going):
        i = (at[going] + way * count[going])[:, None] + way * np.arange(width)
        j = i + lag[going, None]
        same = (i >= 0) & (j < len(keys))
        same &= keys[np.where(same, i, 0)] == keys[np.where(same, j, 0)]
        run = np.where(same.all(1), width, np.argmin(same, 1))
        count[going] += run
        going = going[(run == width) & (True if most is None else count[going] < most[going])]
        width = max(8, min(2 * width, COMPARISONS // max(len(going), 1)))
    return count


def _periods(keys: np.ndarray, suffixes: np.ndarray, blocks: list[np.ndarray]) -> np.ndarray:
    """Rows of block start, block length and period: the block occurs again one period later."""
    start, width, low, high = blocks
    tree = RangeSuccessor(suffixes, len(keys).bit_length())
    found = []

    # Periods shorter than the shortest block: the next occurrence overlaps the block.
    near = np.flatnonzero(width == SHORTEST)
    skipped = tree.smaller(low[near], high[near], start[near] + 1)
    count = tree.smaller(low[near], high[near], np.minimum(start[near] + SHORTEST, len(keys))) - skipped
    near, skipped = near[count > 0], skipped[count > 0]
    found.append((start[near], width[near], tree.ranked(low[near], high[near], skipped) - start[near]))

    # Periods of one to two block lengths.
    skipped = tree.smaller(low, high, np.minimum(start + width, len(keys)))
    count = tree.smaller(low, high, np.minimum(start + 2 * width, len(keys))) - skipped
    start, width, low, high, skipped, count = (a[count > 0] for a in (start, width, low, high, skipped, count))
    first, last = tree.ranked(low, high, skipped), tree.ranked(low, high, skipped + count - 1)
    few, many = count < 3, np.flatnonzero(count >= 3)
    found += [(start[few], width[few], at[few] - start[few]) for at in (first, last)]

    # Evenly spaced occurrences form a stretch with a shorter period, as the block does; one period
    # of the run takes the start or the end of the block's stretch to that of the other.
    start, width, first, last = start[many], width[many], first[many], last[many]
    step = tree.ranked(low[many], high[many], skipped[many] + 1) - first
    for way, edge, most in ((-1, -1, width), (1, width - step, 3 * width)):
        own, other = matching(keys, start + edge, step, way, most), matching(keys, first + edge, step, way, most)
        period = first - start + way * (other - own)
        fits = (own < most) & (other < most) & (start + period >= first) & (start + period <= last) & ((start + period - first) % step == 0)
        found.append((start[fits], width[fits], period[fits]))
    return np.concatenate([np.stack(f, axis=1) for f in found])


def find_runs(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of texts given as word numbers: rows of first word, length and smallest period, in this order.

    ``first`` holds the number of each text's first word, and of the end. A run is as long as its period
    allows, and no run spans two texts.
    """
    lengths = np.diff(first)
    keys = codes + np.repeat(np.arange(len(lengths)), lengths) * (int(codes.max(initial=0)) + 1)
    suffixes, blocks = repeated_blocks(keys, np.repeat(first[1:], lengths))
    if not len(blocks[0]):
        return np.zeros((0, 3), np.int64)
    start, width, period = np.unique(_periods(keys, suffixes, blocks)[:, [2, 1, 0]], axis=0).T[::-1]
    # Neighbouring blocks with one period lie in one run.
    begins = np.concatenate([[True], (np.diff(start) != width[1:]) | (np.diff(width) != 0) | (np.diff(period) != 0)])[: len(start)]
    ends = np.concatenate([begins[1:], [True]])[: len(start)]
    low, high, period = start[begins], (start + width)[ends], period[begins]
    low = low - matching(keys, low - 1, period, -1)
    high = high + matching(keys, high, period, 1) + period
    long = high - low >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = np.unique(np.stack([low, high - low, period], axis=1)[long], axis=0)
    smallest = np.concatenate([[True], (np.diff(found[:, :2], axis=0) != 0).any(1)])[: len(found)]
    found = found[smallest]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.batches_of_text(batches, 1):
        parts = pc.ascii_split_whitespace(pc.fill_null(batch.column(1), ""))
        filled = pc.not_equal(parts.flatten(), "")
        places = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        first = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])[places]
        words = parts.flatten().filter(filled)
        runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), first)

        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
        np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(cover)[:-1] == 0
        kept_before = np.concatenate([[0], np.cumsum(kept)])[first]
        kept_text = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_before, pa.int32()), words.filter(pa.array(kept))), " ")
        text_of = np.searchsorted(first, runs[:, 0], side="right") - 1
        columns = (runs[:, 0] - first[text_of], runs[:, 1], runs[:, 2])
        items = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(RUNS.value_type))
        runs_of = pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of, np.arange(len(batch) + 1)), pa.int32()), items)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(first)), runs_of, kept_text], ["doc_id", "n_words", "runs", "kept_text"]
        )


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``runs`` and ``kept_text``.

    Words end at ASCII white space and are compared unchanged. ``runs`` lists every stretch of at least
    ``LEAST_WORDS`` words that repeats with a smallest ``period``, ``LEAST_PERIODS`` times or more, and goes as far as
    it can, by ``start`` and then ``period``. ``kept_text`` joins by one space the words that lie in no run or in the first
    period of every run that holds them. A null or empty text has no words, no runs and an empty
    ``kept_text``. Every row is treated by itself: repeated rows and ids stay, nothing is shuffled, and
    memory grows with the longest text. Other columns are ignored.
    """
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(_collapse, RESULT)


def run_digests(docs: DataFrame) -> DataFrame:
    """Describe every document's runs: their number, the one with most periods, and digests of runs and kept words."""
    found = collapse_runs(docs)
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    top = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("collapsed_sha256"),
    )
