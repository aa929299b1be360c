"""Ask the whole corpus about every hash of a block of documents.

Documents are dealt into blocks, contiguous ranges of ids with bounded bytes. Each block sends its
distinct hashes, cut into buckets by value, as sorted, packed arrays; each bucket answers every
block that wrote to it. A hash that all documents share costs one entry per block, so no key is hot.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text of one block, in bytes.
BLOCK_BYTES = 6 << 20


#: Sizes are estimated from about so many samples per block, drawn by bytes.
SAMPLES = 64
#: Stands for a missing id, which comes before all others.
NO_ID = -(1 << 63)


def _ranges(sizes: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """First id of each range of ids and the number of its blocks, from the samples of each id in rising order.

    A range has one block, unless it is a single id with more text than that.
    """
    firsts, parts, filled = [NO_ID], [1], 0
    for place, size in sizes:
        if place > firsts[-1] and filled + size > SAMPLES:
            firsts.append(place)
            parts.append(1)
            filled = 0
        filled += size
        if size > SAMPLES:
            parts[-1] = -(-size // SAMPLES)
            if place < -NO_ID - 1:
                firsts.append(place + 1)
                parts.append(1)
            filled = 0
    return firsts, parts


def _numbers(values: list[int]) -> Column:
    """A constant array, handed over as one text."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast("array<long>")


def in_blocks(docs: DataFrame, doc_id: str, text: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, np.ndarray]:
    """``doc_id``, ``text`` and ``block``; and each block's rank, which rises with the id.

    Documents without an id come first. Equal ids share a block; when their text is more than one
    block holds, they have several blocks of the same rank to themselves, dealt by text.
    """
    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    place = F.coalesce("doc_id", F.lit(NO_ID))
    drawn = chosen.select(place.alias("place"), F.floor(F.octet_length("text") * F.lit(SAMPLES / block_bytes) + F.rand(1)).alias("size"))
    sizes = drawn.where("size > 0").groupBy("place").agg(F.sum("size").alias("size")).toArrow()
    firsts, parts = _ranges(sorted(zip(sizes["place"].to_pylist(), sizes["size"].to_pylist())))
    steps = _numbers([1 << k for k in reversed(range(len(firsts).bit_length()))])
    first_ids = _numbers(firsts)
    at = F.aggregate(steps, F.lit(0).cast("long"), lambda k, step: F.when(F.get(first_ids, k + step) <= place, k + step).otherwise(k))
    ranked = chosen.withColumn("rank", at)
    part = F.when(F.get(_numbers(parts), "rank") > 1, F.pmod(F.xxhash64("text"), F.get(_numbers(parts), "rank"))).otherwise(0)
    block = F.get(_numbers([0, *np.cumsum(parts).tolist()]), "rank") + part
    ranks = np.repeat(np.arange(len(parts), dtype=np.int32), parts)
    return ranked.select("doc_id", "text", block.cast("int").alias("block")).repartition(len(ranks), "block"), ranks


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different hashes in rising order."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]]


def bucket_slices(hashes: np.ndarray, buckets: int, bits: int = 64) -> Iterator[tuple[int, slice]]:
    """The part of sorted hashes, each below ``2**bits``, that lies in each of ``buckets``."""
    bounds = np.array([(k << bits) // buckets for k in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(hashes, bounds).tolist(), len(hashes)]
    return ((k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a)


def pack(numbers: np.ndarray, rising: bool = False) -> bytes:
    """Unsigned 64-bit numbers byte plane by byte plane, so that their zero bytes compress away."""
    if rising:
        numbers = np.diff(numbers, prepend=np.uint64(0))
    return np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(content: bytes, rising: bool = False) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    numbers = np.ascontiguousarray(np.frombuffer(content, np.uint8).reshape(8, -1).T).view("<u8").ravel()
    return np.cumsum(numbers, dtype=np.uint64) if rising else numbers
