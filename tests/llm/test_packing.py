import numpy as np
import pytest
from tokenizers import Tokenizer

from nimbus.llm.packing import fill_windows, pack_documents, word_bpe
from tests.llm.samples import documents, texts


def test_pieces_hold_every_token_once(spark):
    content = word_bpe()
    tokenizer = Tokenizer.from_str(content)
    docs = documents(spark, texts())
    pieces = pack_documents(docs, content).collect()
    for r in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert {p.doc_tokens for p in own} == {len(ids)}
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append(p)
    for window in windows.values():
        window.sort(key=lambda p: p.offset)
        total = sum(p.length for p in window)
        assert [p.offset for p in window] == [0, *np.cumsum([p.length for p in window])[:-1]]
        assert total <= 4096 and total & (total - 1) == 0
        assert {p.sequence_length for p in window} == {total}


def test_empty_table(spark):
    assert pack_documents(documents(spark, ["a"]).where("false"), word_bpe()).count() == 0


@pytest.mark.parametrize("last", [True, False])
def test_windows_are_exactly_full(last):
    lengths = [9000, 1, 4096, 3000, 500, 500, 700, 20, 512, 2047, 1100]
    windows, left = fill_windows(lengths, (4096, 2048, 1024, 512), last)
    assert all(sum(p[2] for p in w) in ((4096, 2048, 1024, 512) if not last else [1 << k for k in range(13)]) for w in windows)
    taken = sorted((k, start, n) for w in [*windows, left] for k, start, n in w)
    for k, n in enumerate(lengths):
        own = [(start, m) for j, start, m in taken if j == k]
        assert sum(m for _, m in own) == n and all(a + m == b for (a, m), (b, _) in zip(own, own[1:]))
    assert not (last and left)
