"""A bounded memo for values that repeat through a corpus, such as the tokens of its words."""

from __future__ import annotations

from collections.abc import Callable
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Memory for keys and values, in two halves; a longer key is rare and not kept.
ROOM_BYTES = 32 << 20
LONGEST_KEY = 64

# A dictionary's own share of an entry, with the spare room it keeps.
ENTRY_BYTES = 100


class Memo(dict):
    """memo[word] is compute(word), kept while the word stays in use.

    When half of the room is used up, that half becomes the older one and the
    former older half goes; a word found there moves back.
    """

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self.compute, self.older, self.used = compute, {}, 0

    def __missing__(self, word: str) -> object:
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= LONGEST_KEY:
            if self.used >= ROOM_BYTES // 2:
                self.older, self.used = dict(self), 0
                self.clear()
            self[word] = value
            self.used += getsizeof(word) + getsizeof(value) + ENTRY_BYTES
        return value


class WordMemo:
    """Joins the values of texts' words; new words of many texts are computed together.

    Values are kept in two halves as in Memo, within about `room` bytes.
    """

    def __init__(self, compute: Callable[[list[str]], list[bytes]], room: int = ROOM_BYTES):
        self.compute, self.room, self.recent, self.older, self.used = compute, room, {}, {}, 0

    def joined(self, texts: pa.ListArray) -> pa.BinaryArray:
        """For each text's list of words, their values one after another."""
        coded = texts.values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self.recent.get, words))
        again = {word: self.older.get(word) for word, value in zip(words, values) if value is None}
        new = [word for word, value in again.items() if value is None]
        again.update(zip(new, self.compute(new)))
        self._keep(again)
        filled = [again[word] if value is None else value for word, value in zip(words, values)]
        of_words = pa.array(filled, pa.binary()).take(coded.indices)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(of_words).to_numpy())])[texts.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), of_words.buffers()[2]])

    def _keep(self, values: dict[str, bytes]) -> None:
        for word, value in values.items():
            if len(word) <= LONGEST_KEY:
                if self.used >= self.room // 2:
                    self.older, self.recent, self.used = self.recent, {}, 0
                self.recent[word] = value
                self.used += getsizeof(word) + getsizeof(value) + ENTRY_BYTES
