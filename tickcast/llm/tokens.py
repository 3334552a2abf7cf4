"""Token ids of whole texts, with each distinct word tokenized once."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from tickcast.llm import words as W

#: Distinct words whose ids a task remembers; beyond it, the memory starts anew.
REMEMBERED = 1_000_000
_EVERYTHING = np.ones(256, bool)
_LETTERS = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_SIGNS = np.array([33 <= b < 127 and not chr(b).isalnum() and b != ord("'") for b in range(256)])


class TextTokenizer:
    """Ids of many texts at a time from a ``tokenizers`` file.

    A tokenizer that drops white space gives a text the ids of its words, one
    after another, so words are looked up and only new ones are tokenized.
    Where it also parts ASCII letters from punctuation, words are cut there, and
    where it ignores case, words that differ only in it are the same.  Each of
    these is tried out first; a tokenizer without them gets whole texts.
    Special tokens written in a text have their own ids, so texts near them are tokenized as a whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        one = lambda *texts: [i for t in texts for i in self._encode([t])[0]]
        self.by_word = one("ab  cd,\n\t12 ef") == one("ab", "cd,", "12", "ef")
        self.fold = one("THE Quick aBc") == one("the quick abc")
        self.cut = self.by_word and one("ab,cd.12-(ef)") == one("ab", ",", "cd", ".", "12", "-(", "ef", ")")
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.starts, self.ids, self.used = np.zeros(1, np.int64), np.zeros(1 << 16, np.uint32), 0

    def _learn(self, missing: list[int], texts: list[str]) -> None:
        ids = self._encode(texts)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.slots.update(zip(missing, range(len(self.slots), len(self.slots) + len(missing))))
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths)])
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(flat), np.uint32)])
        self.ids[self.used : self.used + len(flat)] = flat
        self.used += len(flat)

    def __call__(self, texts: W.Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, ``end_id`` after each text, and the offsets of the texts in them."""
        data = texts.data.tobytes()
        if any(token in data for token in self.special):
            found = [[*ids, end_id] for ids in self._encode([texts.text(i).decode("utf-8", "replace") for i in range(texts.rows)])]
            return np.array([i for ids in found for i in ids], np.uint32), np.cumsum([0, *map(len, found)])
        breaks = None
        if self.cut:
            breaks = np.zeros(len(texts.data), bool)
            letter, sign = _LETTERS[texts.data], _SIGNS[texts.data]
            breaks[1:] = (letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])
        found = W.split(texts, W.NOT_SPACE if self.by_word else _EVERYTHING, self.fold, breaks)
        distinct, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.slots) + len(keys) > REMEMBERED:
            self._forget()
        new = [i for i, k in enumerate(keys) if k not in self.slots]
        if new:
            at = first[new]
            spans = zip(found.starts[at].tolist(), found.ends[at].tolist())
            self._learn([keys[i] for i in new], [data[a:b].decode("utf-8", "replace") for a, b in spans])
        slots = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))[which.ravel()]
        starts, lengths = self.starts[slots], self.starts[slots + 1] - self.starts[slots]
        ends = np.concatenate([[0], np.cumsum(lengths)])[found.offsets]
        ids = np.insert(self.ids[W.ranges(starts, lengths)], ends[1:], end_id)
        return ids, ends + np.arange(len(ends))


@functools.cache
def text_tokenizer(path: str) -> TextTokenizer:
    """One tokenizer for all tasks of a worker, so that words are learned once."""
    return TextTokenizer(path)


def token_arrays(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
