"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Distinct fingerprints are dealt into tiles by the number of bits set in each half. Two
fingerprints within the radius differ by no more than the radius in these counts, so all other
tile pairs are skipped; the rest are compared with numpy's exclusive-or and bit counts. The pairs
are dealt in squares of a few tiles by a few tiles, so that common counts are no task's burden.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import words as w
from nimbus.llm.components import smallest_reachable
from nimbus.session import shared_dir
from nimbus.sources.tables import read_table

#: Fingerprints in one tile, on average.
TILE_ROWS = 16384
#: Tiles on each side of a square, a task's smallest unit of work.
SQUARE_TILES = 8


def text_fingerprint(text: bytes, shingle: int) -> int:
    """64 bits, each set when it is set in over half of the text's shingle hashes.

    Shingles are ``shingle`` consecutive words, lower-cased (A-Z), joined by one space, hashed by
    XXH64 with seed 42; repeats count. A text of fewer words is one shingle, and one of none gives 0.
    """
    parts = text.translate(w.LOWER_TABLE).split()
    if not parts:
        return 0
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    width = min(shingle, len(parts))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(parts) - width + 1]
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[width - 1 :].tolist())), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the fingerprint of each whole text, as a signed 64-bit integer; null is empty."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((text_fingerprint((t.as_py() or "").encode(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=["doc_id", "fingerprint"])

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(fingerprint, "doc_id long, fingerprint long")


def merge_links(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[k]`` and ``b[k]`` in place; a group's label is its smallest member."""
    while True:
        one, two = labels[a], labels[b]
        open_ = one != two
        if not open_.any():
            return
        a, b, one, two = a[open_], b[open_], one[open_], two[open_]
        np.minimum.at(labels, np.maximum(one, two), np.minimum(one, two))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _link_tiles(distance: int):
    """Per pair of tiles: each fingerprint's owner linked to the smallest owner of its group there."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                marks, owners = ([batch.column(k)[row].values.to_numpy() for k in ks] for ks in ((0, 2), (1, 3)))
                marks = [m.view(np.uint64) for m in marks]
                owner, place = np.unique(np.concatenate(owners), return_inverse=True)
                left, right = place[: len(marks[0])], place[len(marks[0]) :]
                labels, rows = np.arange(len(owner)), max(1, (4 << 20) // max(1, len(marks[1])))
                for at in range(0, len(left), rows):
                    near = np.bitwise_count(marks[0][at : at + rows, None] ^ marks[1]) <= distance
                    a, b = np.nonzero(near)
                    merge_links(labels, left[a + at], right[b])
                linked = np.flatnonzero(labels != np.arange(len(owner)))
                yield pa.RecordBatch.from_arrays([pa.array(owner[linked]), pa.array(owner[labels[linked]])], names=["a", "b"])

    return link


def near_links(distinct: DataFrame, distance: int = 4, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all owners whose fingerprints differ in ``distance`` bits or fewer.

    Takes one row per fingerprint: ``fingerprint`` and ``owner``. A group of close fingerprints
    gives one link per member and pair of tiles, never all its pairs.
    """
    halves = distinct.select(
        "fingerprint", "owner",
        F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high"),
        F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
    )
    sizes = halves.groupBy("high", "low").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    tiles = (
        halves.join(F.broadcast(sizes), ["high", "low"])
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "tiles"))
        .groupBy("high", "low", "tile")
        .agg(F.collect_list("fingerprint").alias("marks"), F.collect_list("owner").alias("owners"))
        .checkpoint()
    )
    band = F.floor(F.col("tile") / SQUARE_TILES).cast("int")
    # At most 33 x 33 rows, one for each pair of bit counts.
    squares = tiles.groupBy("high", "low").agg((F.max(band) + 1).alias("squares"))
    steps = [(i, j) for i in range(distance + 1) for j in range(-distance, distance + 1) if i + abs(j) <= distance and (i, j) >= (0, 0)]
    near = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps)))

    def dealt(sign: int, own: str, across: str) -> DataFrame:
        """Every tile, once for each square that it is a side of. A square is named by the bit counts of
        its rows' tiles, the step from there to its columns' tiles, and its row and column."""
        faced = tiles.withColumn("step", near).select(
            "step", "tile", "marks", "owners", F.struct("high", "low").alias("home"),
            (F.col("high") + sign * F.col("step.i")).alias("high"), (F.col("low") + sign * F.col("step.j")).alias("low"),
        )
        rows_at = F.col("home") if sign > 0 else F.struct("high", "low")
        return faced.join(F.broadcast(squares), ["high", "low"]).select(
            rows_at.alias("counts"), "step", band.alias(own), F.explode(F.sequence(F.lit(0), F.col("squares") - 1)).alias(across), "tile", "marks", "owners"
        )

    left = dealt(1, "row", "column")
    right = dealt(-1, "column", "row").withColumnsRenamed({c: f"other_{c}" for c in ("tile", "marks", "owners")})
    pairs = left.join(right, ["counts", "step", "row", "column"]).where("step.i <> 0 OR step.j <> 0 OR other_tile >= tile")
    return pairs.select("marks", "owners", "other_marks", "other_owners").mapInArrow(_link_tiles(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, its ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in ``distance`` bits or fewer;
    ``component_id`` is the smallest id that links lead to, the document's own included. Equal
    fingerprints are compared once. Texts without words have fingerprint 0 and are linked like any
    other; a document without an id gets the component of its fingerprint.
    """
    shared_dir(docs.sparkSession)
    marks = fingerprints(docs, shingle, doc_id, text).checkpoint()
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("owner"))
    components = smallest_reachable(near_links(distinct.where("owner IS NOT NULL"), distance))
    owners = distinct.join(components, F.col("owner") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "owner").alias("component_id")
    )
    return marks.join(owners, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    found = near_duplicates(read_table(spark, tables, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
