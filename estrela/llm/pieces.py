"""SentencePiece encoding and decoding by a streaming Viterbi search.

For every prefix of a text there is exactly one last piece that the model's
merges can leave at its end: the piece whose neighbour before it is the last
piece of the shorter prefix, if the two, merged on their own, stay apart. The
search therefore keeps one backpointer per character. It needs a window of
the longest piece only: where the backpointers of all positions in the window
meet in one boundary, the pieces before it are final and are given out.

Words that are new to a worker are searched together, all of them one
character further at a time. The pieces that may end at a character follow
from the longest end of the word that some piece starts with.

Merges follow the model's own scores: of all neighbours that make up a piece,
those of the best piece merge first, the leftmost of equals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.memo import LONGEST_KEY, WordMemo
from estrela.llm.tables import small
from estrela.llm.token_counts import model, pre_tokens

SPACE = "▁"
NEVER = float("inf")

# Pairs of pieces that are known to merge or not, before they are found out anew.
MOST_PAIRS = 100_000

# Words that are searched together.
TOGETHER = 20_000


class KnownNumbers:
    """Small numbers by key in a table of fixed size, where a later key may take an earlier one's place."""

    VALUE_BITS = 20
    SLOT_BITS = 19

    def __init__(self, compute: Callable[[int], int]):
        self.compute, self.table = compute, np.full(1 << self.SLOT_BITS, -1, dtype=np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.SLOT_BITS)).view(np.int64)
        found = self.table[slots]
        missing = np.flatnonzero(found >> self.VALUE_BITS != keys)
        if len(missing):
            new, place = np.unique(keys[missing], return_inverse=True)
            values = np.array([self.compute(key) for key in new.tolist()]) | new << self.VALUE_BITS
            found[missing] = self.table[slots[missing]] = values[place]
        return found & (1 << self.VALUE_BITS) - 1


class PieceCoder:
    """Encodes and decodes with the pieces and merge order of a SentencePiece BPE model."""

    def __init__(self, loaded: sentencepiece.SentencePieceProcessor):
        names = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())]
        special = [loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i) for i in range(len(names))]
        self.ids = {p: i for i, p in enumerate(names) if not special[i]}
        self.turn = {p: -loaded.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.bytes = [loaded.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelled = [bytes([self.bytes.index(i)]) if loaded.is_byte(i) else b"" if special[i] else
                        p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        self.built: dict[str, tuple[list[float], list[str], list[str]] | None] = {}
        self.names, self.lengths = names, [1 if s else len(p) for p, s in zip(names, special)]
        self.apart: dict[int, bool] = {}
        self.words = WordMemo(self._search)

        # The starts of all pieces, the longest piece that ends each of them, and the next shorter piece at the end of a piece.
        self.starts = sorted({p[:n] for p in self.ids for n in range(len(p) + 1)})
        self.start_ids = {start: i for i, start in enumerate(self.starts)}
        self.ending = np.array([self._last_piece(start) for start in self.starts])
        self.shorter = np.array([self._last_piece(p[1:]) if p in self.ids else 0 for p in names])
        self.size = np.array(self.lengths)
        self.further = KnownNumbers(lambda key: self._further(key >> 21, chr(key & (1 << 21) - 1)))
        self.staying = KnownNumbers(lambda pair: int(self._stay_apart(*divmod(pair, len(names)))))

    def _merges(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How merging builds a piece from its characters; None if that ends in other pieces.

        Gives the turn of each merge, closed by one that never comes, and the
        first and the last part before each.
        """
        parts, turns, first, last = list(piece), [], [piece[0]], [piece[-1]]
        while len(parts) > 1:
            turn, at = min((self.turn.get(a + b, NEVER), at) for at, (a, b) in enumerate(zip(parts, parts[1:])))
            if turn == NEVER:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            turns.append(turn)
            first.append(parts[0])
            last.append(parts[-1])
        return [*turns, NEVER], first, last

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces gives just these two; left is 0 if it doesn't matter.

        Both are built merge by merge, whichever comes first, until a merge
        across their border would come before the next one inside them.
        """
        for piece in (self.names[left], self.names[right]):
            if piece not in self.built:
                self.built[piece] = self._merges(piece)
        second = self.built[self.names[right]]
        if second is None or not left:
            return second is not None
        turns, _, ends = self.built[self.names[left]]
        others, starts, _ = second
        i = j = 0
        while True:
            across = self.turn.get(ends[i] + starts[j], NEVER)
            if across < turns[i] and across <= others[j]:
                return False
            if turns[i] == others[j] == NEVER:
                return True
            if turns[i] <= others[j]:
                i += 1
            else:
                j += 1

    def _last_piece(self, text: str) -> int:
        """The longest piece at the end of a text, 0 for none."""
        return next((self.ids[text[at:]] for at in range(len(text)) if text[at:] in self.ids), 0)

    def _further(self, start: int, character: str) -> int:
        """The longest end of a start and the character behind it that is a start as well."""
        text = self.starts[start] + character
        return next(self.start_ids[text[at:]] for at in range(len(text) + 1) if text[at:] in self.start_ids)

    def _search(self, words: list[str]) -> list[bytes]:
        """The ids of each word; those longer than LONGEST_KEY are streamed."""
        found = {}
        short = sorted((w for w in words if len(w) <= LONGEST_KEY), key=len, reverse=True)
        for at in range(0, len(short), TOGETHER):
            found.update(self._search_together(short[at:at + TOGETHER]))
        return [found[w] if w in found else self._alone(w) for w in words]

    def _alone(self, word: str) -> bytes:
        return np.array([i for settled in self.stream([word.replace(" ", SPACE)]) for i in settled], dtype="<i4").tobytes()

    def _search_together(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The words, which get shorter, with their ids."""
        size = np.array([len(w) for w in words])
        first = np.cumsum(size) - size
        text = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        # last[i]: the last piece of the encoding of each word's first i characters, 0 for a character of none.
        last = np.zeros((size[0] + 1, len(words)), dtype=np.int64)
        start = np.full(len(words), self.start_ids[""])
        for end in range(1, size[0] + 1):
            left = np.arange(np.searchsorted(-size, -end, side="right"))
            start = self.further.of(start[left] << 21 | text[first[left] + end - 1])
            piece = self.ending[start]
            while True:
                some = piece > 0
                left, piece = left[some], piece[some]
                if not len(left):
                    break
                stay = self.staying.of(last[end - self.size[piece], left] * len(self.names) + piece) > 0
                last[end, left[stay]] = piece[stay]
                left, piece = left[~stay], self.shorter[piece[~stay]]

        # Ids are found from the last to the first; `column` is filled from its end.
        ids, column = np.zeros((len(words), size[0]), dtype="<i4"), size[0]
        left, end, count, spelled = np.arange(len(words)), size.copy(), np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=bool)
        while len(left):
            column -= 1
            piece = last[end[left], left]
            ids[left, column] = piece
            spelled[left[piece == 0]] = True
            count[left] += 1
            end[left] -= self.size[piece]
            left = left[end[left] > 0]
        data, width = ids.tobytes(), 4 * size[0]
        for i, (word, n, in_bytes) in enumerate(zip(words, count.tolist(), spelled.tolist())):
            # Characters without a piece are spelled in bytes.
            yield word, self._alone(word) if in_bytes else data[(i + 1) * width - 4 * n:(i + 1) * width]

    def stream(self, parts: Iterable[str]) -> Iterator[list[int]]:
        """Ids of a text that arrives in parts, each list as soon as it is final; a space is U+2581.

        Holds the characters since the last certain boundary, as a rule two or
        three times the longest piece.
        """
        window, last = "", [0]  # last[i]: the last piece of the encoding of window[:i], 0 for a character of none
        for part in parts:
            for at in range(0, len(part), self.longest):
                if len(window) >= 2 * self.longest:
                    meet = self._meeting(last)
                    yield self._path(window, last, meet)
                    window, last = window[meet:], last[meet:]
                window += part[at:at + self.longest]
                self._advance(window, last)
        yield self._path(window, last, len(window))

    def _advance(self, window: str, last: list[int]) -> None:
        ids, apart, longest, pieces = self.ids, self.apart, self.longest, len(self.names)
        for end in range(len(last), len(window) + 1):
            for start in range(end - 1, max(end - longest, 0) - 1, -1):
                piece = ids.get(window[start:end])
                if piece is None:
                    continue
                pair = last[start] * pieces + piece
                stay = apart.get(pair)
                if stay is None:
                    if len(apart) >= MOST_PAIRS:
                        apart.clear()
                    stay = apart[pair] = self._stay_apart(last[start], piece)
                if stay:
                    last.append(piece)
                    break
            else:
                last.append(0)

    def _meeting(self, last: list[int]) -> int:
        """The boundary that all paths from the last positions share; 0 if only the start."""
        ends = set(range(len(last) - self.longest, len(last)))
        while len(ends) > 1:
            furthest = max(ends)
            ends.remove(furthest)
            ends.add(furthest - self.lengths[last[furthest]])
        return ends.pop()

    def _path(self, window: str, last: list[int], end: int) -> list[int]:
        found: list[int] = []
        while end > 0:
            piece = last[end]
            found += (piece,) if piece else [self.bytes[b] for b in reversed(window[end - 1].encode())]
            end -= self.lengths[piece]
        return found[::-1]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts, word by word: no piece reaches across the start of a word."""
        found = self.words.joined(pa.array([pre_tokens(text) for text in texts], pa.list_(pa.string())))
        return [np.frombuffer(ids, dtype="<i4") for ids in found.to_pylist()]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts first."""
        data = b"".join(map(self.spelled.__getitem__, ids.tolist()))
        return data.decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def coder(data: bytes) -> PieceCoder:
    return PieceCoder(model(data))


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_tokens, ids and round_trip of every whole text.

    ids are the library's own for the text; a null text has none. round_trip
    tells whether decoding them gives the text again, which fails only for
    texts that hold the model's own space sign. The model file is read once on
    the driver and travels with the job. Other columns are ignored.
    """
    with open(model_file, "rb") as f:
        data = f.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = coder(data)
        for part in small(batches):
            texts = [text or "" for text in part["text"].to_pylist()]
            found = pieces.encode_all(texts)
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found), pa.int32()))
            same = [pieces.decode(f) == text for f, text in zip(found, texts)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(ends), pa.int64()), ids, pa.array(same)],
                                             ["doc_id", "n_tokens", "ids", "round_trip"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encoded, "doc_id bigint, n_tokens bigint, ids array<int>, round_trip boolean")
