"""Token ids of many texts at once, by a tokenizer that never joins words over white space.

Such a tokenizer gives a text the ids of its words one after the other. Each distinct word is
therefore tokenised once per worker and looked up by its hash afterwards.
"""

from array import array

import numpy as np
import pyarrow as pa
import regex

from nimbus.llm import words as w

#: Words whose parts and case are the same by any Unicode version: printable ASCII and Latin letters.
_PLAIN = regex.compile(r"[!-~¡-ɏ]+")
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordTokenizer:
    """Word-end BPE from a tokenizer file.

    It remembers about ``words`` words, as arrays, and ``parts`` parts of words, which take more
    memory each, and then starts anew. Ids are kept as packed 32-bit numbers.
    """

    def __init__(self, content: str, words: int = 1_000_000, parts: int = 200_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.letters, self.most_words, self.most_parts = Tokenizer.from_str(content), _byte_letters(), words, parts
        self.parts: dict[str, bytes] = {}
        self._forget_words()

    def _forget_words(self) -> None:
        self.hashes, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def _word(self, word: str) -> bytes:
        if not _PLAIN.fullmatch(word) or "<|" in word:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        ids = b""
        for part in _PARTS.findall(word.lower()):
            if part not in self.parts:
                spelt = part if part.isascii() else "".join(self.letters[b] for b in part.encode())
                self.parts[part] = array("I", [t.id for t in self.tokenizer.model.tokenize(spelt)]).tobytes()
            ids += self.parts[part]
        return ids

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Remember words given in the order of their hashes."""
        text = data.tobytes()
        ids = [self._word(text[a:b].decode()) for a, b in zip(starts.tolist(), ends.tolist())]
        count = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begin = np.cumsum(count) - count + len(self.flat)
        self.flat = np.concatenate([self.flat, np.frombuffer(b"".join(ids), np.uint32)])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.begin, self.count = (np.insert(a, at, b) for a, b in ((self.hashes, hashes), (self.begin, begin), (self.count, count)))

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, ``end_id`` after each, and where each text's begin."""
        if len(self.hashes) > self.most_words:
            self._forget_words()
        if len(self.parts) > self.most_parts:
            self.parts.clear()
        data, offsets = w.text_buffer(texts)
        starts, ends, first = w.find_words(data, offsets, w.NOT_SPACE)
        distinct, sample, which = np.unique(w.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        fresh = np.ones(len(distinct), bool)
        inside = place < len(self.hashes)
        fresh[inside] = self.hashes[place[inside]] != distinct[inside]
        if fresh.any():
            self._learn(data, starts[sample[fresh]], ends[sample[fresh]], distinct[fresh])
            place = np.searchsorted(self.hashes, distinct)
        place = place[which]
        count = self.count[place]
        after = np.cumsum(count)
        found = self.flat[np.repeat(self.begin[place] - (after - count), count) + np.arange(after[-1] if len(after) else 0)]
        bounds = np.concatenate([[0], after])[first]
        return np.insert(found, bounds[1:], end_id), bounds + np.arange(len(bounds))
