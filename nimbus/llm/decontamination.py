"""Find and remove passages of benchmark items in training documents.

Benchmark texts are cut into windows of n normalised words. Their hashes are broadcast in blocks
of bounded size; each document's windows are hashed the same way, looked up, and compared word by
word on a hit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.llm import words as w
from nimbus.session import shared_dir
from nimbus.sources.tables import read_table

#: Benchmark text, in bytes, that one broadcast block holds; more text makes more blocks.
BLOCK_BYTES = 4 << 20


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of letters, digits and non-ASCII characters."""
    kept = bytes(b if w.ALPHANUMERIC[b] else 32 for b in range(256))
    return (text or "").encode().translate(w.LOWER_TABLE).translate(kept).split(b" ")


def benchmark_windows(items: list[tuple], width: int) -> dict[bytes, list]:
    """Every window (its words joined by a space) with the ids of the items that hold it."""
    found: dict[bytes, set] = {}
    for item_id, text in items:
        parts = [x for x in normalised_words(text) if x]
        for i in range(max(1, len(parts) - width + 1) if parts else 0):
            found.setdefault(b" ".join(parts[i : i + width]), set()).add(item_id)
    return {k: sorted((x for x in v if x is not None), key=str) for k, v in found.items()}


def _hashed(windows: dict[bytes, list]) -> dict[int, np.ndarray]:
    """Sorted window hashes for each number of words."""
    by_length: dict[int, list[bytes]] = {}
    for text in windows:
        by_length.setdefault(text.count(b" ") + 1, []).append(text)
    out = {}
    for length, texts in by_length.items():
        data, offsets = w.text_buffer(pa.array([t.decode() for t in texts]))
        starts, ends, first = w.find_words(data, offsets, w.ALPHANUMERIC)
        out[length] = np.unique(w.rolling_hashes(w.word_hashes(data, starts, ends), first[:-1], first[:-1] + length))
    return out


def _scan(texts: pa.Array, windows: dict[bytes, list], hashes: dict[int, np.ndarray]):
    """Word bounds in the buffer, first word of each text, hit words, and the items found per text."""
    data, offsets = w.text_buffer(texts)
    data = w.LOWER[data]
    starts, ends, first = w.find_words(data, offsets, w.ALPHANUMERIC)
    hit, items = np.zeros(len(starts) + 1, np.int64), [set() for _ in range(len(texts))]
    values = w.word_hashes(data, starts, ends)
    for length, known in hashes.items():
        at = w.window_starts(first, length)
        if not len(at):
            continue
        found = w.rolling_hashes(values, at, at + length)
        place = np.minimum(np.searchsorted(known, found), len(known) - 1)
        for i in at[known[place] == found].tolist():
            same = b" ".join(data[a:b].tobytes() for a, b in zip(starts[i : i + length], ends[i : i + length]))
            if same in windows:
                hit[i] += 1
                hit[i + length] -= 1
                items[np.searchsorted(first, i, side="right") - 1].update(windows[same])
    return offsets, starts, ends, first, np.cumsum(hit)[:-1] > 0, items


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list[tuple]]:
    """The benchmark's rows in lists of about ``block_bytes`` of text; an item is never cut."""
    rows = benchmark.select(F.col(item_id).alias("item"), F.col(text).alias("text")).where("text IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // block_bytes
    for k in range(count):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k).collect()]


def _marked(docs: DataFrame, carried: Column, text: str, benchmark: DataFrame, columns: tuple[str, str], width: int, block_bytes: int) -> DataFrame:
    """``carried`` of every document beside its word counts, items found and text without hit passages."""
    shared_dir(docs.sparkSession)
    out = docs.select(
        carried.alias("carried"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.expr("CAST(array() AS array<string>)").alias("item_ids"), F.expr("CAST(array() AS array<int>)").alias("hit_words"),
    )
    for k, items in enumerate(_blocks(benchmark, *columns, block_bytes)):
        if k:
            out = out.checkpoint()
        out = out.mapInArrow(_marker(items, width), out.schema)
    kinds = {"carried": out.schema["carried"].dataType, "n_words": T.LongType(), "n_hit": T.LongType(), "item_ids": T.ArrayType(T.StringType()), "clean_text": T.StringType()}
    return out.mapInArrow(_without_hits, T.StructType([T.StructField(name, kind) for name, kind in kinds.items()]))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``clean_text``.

    A word is hit when it lies in a run of ``width`` words that a benchmark item also has; an item
    with fewer words counts as one window. ``item_ids`` are the items found, as strings in string
    order; an item without an id marks words but is not listed. ``clean_text`` is the text without
    its hit passages, and equals the text when nothing is hit; null stays null and has no words.
    Other columns are left out. The benchmark is read in blocks of ``block_bytes``, each a pass
    over the documents, so what is broadcast stays bounded however large the benchmark is.
    """
    found = _marked(docs, F.col(doc_id), text, benchmark, (item_id, item_text), width, block_bytes)
    return found.withColumnRenamed("carried", "doc_id")


def remove_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, text: str = "text",
    item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows and columns of ``docs``, their texts without the passages that ``find_leaks`` finds."""
    others = F.struct(F.lit(0).alias("_"), *(docs[c].alias(f"_{c}") for c in docs.columns if c != text))
    found = _marked(docs, others, text, benchmark, (item_id, item_text), width, block_bytes)
    return found.select(*(F.col("clean_text").alias(text) if c == text else F.col("carried")[f"_{c}"].alias(c) for c in docs.columns))


def _marker(items: list[tuple], width: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = benchmark_windows(items, width)
        hashes = _hashed(windows)
        for batch in w.batches_of_text(batches, 1):
            _, _, _, first, hit, found = _scan(batch.column(1), windows, hashes)
            ids, marks = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for k in {*np.flatnonzero(np.add.reduceat(np.append(hit, False), first[:-1]) * (np.diff(first) > 0)).tolist()}:
                ids[k] = sorted({*ids[k], *map(str, found[k])})
                marks[k] = sorted({*marks[k], *np.flatnonzero(hit[first[k] : first[k + 1]]).tolist()})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(first)), pa.array(ids, pa.list_(pa.string())), pa.array(marks, pa.list_(pa.int32()))],
                schema=batch.schema,
            )

    return mark


def _without_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, marks = batch.column(1), batch.column(4)
        counts = np.diff(marks.offsets.to_numpy()) if len(marks) else np.zeros(0, np.int64)
        changed = np.flatnonzero(counts).tolist()
        if changed:
            clean = texts.to_pylist()
            for k in changed:
                clean[k] = _cut(clean[k].encode(), marks[k].as_py())
            texts = pa.array(clean, texts.type)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(counts.astype(np.int64)), batch.column(3), texts],
            names=["carried", "n_words", "n_hit", "item_ids", "clean_text"],
        )


def _cut(text: bytes, hit: list[int]) -> str:
    """The text without each run of hit words, from the run's first byte to its last."""
    data = w.LOWER[np.frombuffer(text, np.uint8)]
    starts, ends, _ = w.find_words(data, np.array([0, len(data)]), w.ALPHANUMERIC)
    kept, at = [], 0
    for run in np.split(np.array(hit), np.flatnonzero(np.diff(hit) > 1) + 1):
        kept.append(text[at : starts[run[0]]])
        at = ends[run[-1]]
    return b"".join([*kept, text[at:]]).decode()


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
