import random
import tracemalloc

import numpy as np
import pyarrow as pa

from nimbus.llm import words as w

MODULUS = 1 << 64


def polynomial(values):
    return sum(int(v) * pow(w._BASE, k, MODULUS) for k, v in enumerate(values)) % MODULUS


def test_hashes_do_not_depend_on_slices(monkeypatch):
    rng = random.Random(9)
    text = "".join(rng.choice("abcé \n") for _ in range(400)) + "x" * 150 + " " + "yz" * 90
    data, offsets = w.text_buffer(pa.array([text, None, text[::-1], ""]))
    starts, ends, first = w.find_words(data, offsets, w.NOT_SPACE)
    want = w.mixed(np.array([polynomial(w._BYTE_VALUES[data[a:b]]) for a, b in zip(starts, ends)], np.uint64))
    whole = w.word_hashes(data, starts, ends)
    at = w.window_starts(first, 5)
    windows = w.rolling_hashes(whole, at, at + 5)
    assert (whole == want).all()
    assert (windows == w.mixed(np.array([polynomial(whole[a : a + 5]) for a in at], np.uint64))).all()
    monkeypatch.setattr(w, "SLICE", 16)
    assert (w.word_hashes(data, starts, ends) == want).all() and (w.rolling_hashes(whole, at, at + 5) == windows).all()


def test_memory_is_bounded_for_very_long_texts():
    text = "word " * 2_000_000 + "z" * 20_000_000
    data, offsets = w.text_buffer(pa.array([text]))
    starts, ends, _ = w.find_words(data, offsets, w.NOT_SPACE)
    tracemalloc.start()
    hashes = w.word_hashes(data, starts, ends)
    at = np.arange(len(hashes) - 2)
    w.rolling_hashes(hashes, at, at + 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(np.unique(hashes)) == 2 and peak < 90 << 20
