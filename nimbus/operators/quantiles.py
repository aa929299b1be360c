"""Exact quantiles of many columns by selection on the leading bits of their values.

Spark's exact ``percentile`` merges every distinct value of a column into one final task. Here
doubles are read as 64-bit numbers in the same order, and each wanted rank is found digit by digit
from the top: a round counts, for all columns in one pass, the next digit of the values that share
the digits found so far. Six rounds settle every value. A task holds and sends counters only,
2048 for each rank at most, and nothing else is kept between rounds.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DIGIT_BITS = 11
_SIGN = np.uint64(1 << 63)


def ordered_keys(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers in the order of the doubles; both zeros are equal, NaN comes last."""
    bits = np.where(np.isnan(values), np.nan, values + 0.0).view(np.uint64)
    return np.where(bits < _SIGN, bits | _SIGN, ~bits)


def key_value(key: int) -> float:
    """The double that has this ordered key."""
    key = np.uint64(key)
    return float((key ^ _SIGN if key >= _SIGN else ~key).view(np.float64))


def _count_digits(prefixes: list[np.ndarray], shift: int, width: int):
    """Per column and prefix (sorted), count the values that have it by the ``width`` bits after it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(len(known) << width, np.int64) for known in prefixes]
        for batch in batches:
            for column, known, total in zip(batch.columns, prefixes, totals):
                if not len(known):
                    continue
                heads = ordered_keys(column.drop_null().to_numpy()) >> np.uint64(shift)
                before, digit = heads >> np.uint64(width), (heads & np.uint64((1 << width) - 1)).astype(np.int64)
                place = np.minimum(np.searchsorted(known, before), len(known) - 1)
                total += np.bincount((place << width | digit)[known[place] == before], minlength=len(total))
        for number, total in enumerate(totals):
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(slots), number, np.int32)), pa.array(slots), pa.array(total[slots])], names=["number", "slot", "n"]
            )

    return count


def exact_quantiles(rows: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Per column of ``columns``, quantiles of its values interpolated linearly at (count - 1) * q.

    Returns ``column_name`` and ``q_0``..``q_{m-1}`` for the ``m`` probabilities. Nulls do not count;
    columns without a value are absent. ``rows`` is read once a round and must give the same values each time.
    """
    values = rows.select(*(F.col(c).cast("double") for c in columns))
    prefixes = [np.zeros(1, np.uint64) for _ in columns]
    places: list[list[float]] = []
    found: dict[tuple[int, int], tuple[int, int]] = {}  # column and rank: digits so far, rank among the values that have them
    shift = 64
    while shift:
        width = min(_DIGIT_BITS, shift)
        shift -= width
        digits = values.mapInArrow(_count_digits(prefixes, shift, width), "number int, slot long, n long")
        counted = digits.groupBy("number", "slot").agg(F.sum("n").alias("n")).toArrow()
        number, slot, n = (counted[c].to_numpy() for c in ("number", "slot", "n"))
        totals = [np.zeros((len(known), 1 << width), np.int64) for known in prefixes]
        for k, total in enumerate(totals):
            total.reshape(-1)[slot[number == k]] = n[number == k]
        if not found:
            places = [[(int(total.sum()) - 1) * q for q in probs] if total.any() else [] for total in totals]
            found = {(k, rank): (0, rank) for k, own in enumerate(places) for at in own for rank in (math.floor(at), math.ceil(at))}
        for (k, rank), (prefix, rest) in found.items():
            upto = totals[k][np.searchsorted(prefixes[k], np.uint64(prefix))].cumsum()
            digit = int(np.searchsorted(upto, rest, side="right"))
            found[k, rank] = prefix << width | digit, rest - (int(upto[digit - 1]) if digit else 0)
        prefixes = [np.array(sorted({prefix for (c, _), (prefix, _) in found.items() if c == k}), np.uint64) for k in range(len(columns))]

    def at_place(k: int, place: float) -> float:
        low, high = (key_value(found[k, rank][0]) for rank in (math.floor(place), math.ceil(place)))
        return low if low == high else low + (high - low) * (place - math.floor(place))

    result = [(columns[k], *(at_place(k, place) for place in own)) for k, own in enumerate(places) if own]
    return rows.sparkSession.createDataFrame(result, ", ".join(["column_name string", *(f"q_{i} double" for i in range(len(probs)))]))
