"""Token-id files with constant-time access to each document.

A corpus is written as numbered files in ascending doc_id order. All numbers
are little-endian:

    8 bytes   b"TOKFILE1"
    4 x u32   documents, keys, buckets, bytes per id (2 or 4)
    i32 x buckets     displacement of each bucket
    u32 x keys        fingerprint of the key in each slot
    u32 x keys        number of the document in each slot
    u64 x documents+1 first id of each document, and the end
    i64 x documents   doc_id
    ids               all documents' ids, one after another

The keys form a minimal perfect hash: a key's bucket names the displacement
under which its hash gives a slot of its own, and every slot is in use. The
fingerprint rejects nearly all unknown keys without reading further.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estrela.llm.memo import WordMemo
from estrela.llm.shingles import scrambled
from estrela.llm.tables import in_order, small
from estrela.session import job_dir
from estrela.sources.tables import saved

MAGIC = b"TOKFILE1"
END_ID = 2

# A character that is a token of its own and may stand between words.
MARK = "\x01"
# Words that are encoded together, and the memory for those that a worker remembers.
TOGETHER = 1000
WORD_BYTES = 128 << 20
KEYS_PER_BUCKET = 4

# A file ends after the document with which it reaches this many ids.
FILE_IDS = 4_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _hashes(keys: np.ndarray) -> np.ndarray:
    return scrambled(keys.astype(np.int64).view(np.uint64) + _STEP)


def _slots(hashes: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
    return (scrambled(hashes + displacement.astype(np.uint64) * _STEP) % np.uint64(n)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements by bucket and the slot of each of the distinct keys; n keys fill n slots.

    Large buckets are placed first, by trying displacements until all keys
    fall into free slots. A bucket of one key takes any free slot, written as
    a negative displacement.
    """
    n = len(keys)
    buckets = max(1, -(-n // KEYS_PER_BUCKET))
    hashes = _hashes(keys)
    bucket = (hashes >> np.uint64(32)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    starts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    displacement, slot, free = np.zeros(buckets, dtype=np.int32), np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
    sizes = np.diff(starts)
    for b in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
        members = order[starts[b]:starts[b + 1]]
        tries = np.arange(32)
        while True:
            places = _slots(hashes[members][None, :], tries[:, None], n)
            fits = free[places].all(axis=1) & (np.diff(np.sort(places, axis=1), axis=1) > 0).all(axis=1)
            if fits.any():
                break
            tries += 32
        chosen = int(fits.argmax())
        displacement[b], slot[members] = tries[chosen], places[chosen]
        free[places[chosen]] = False
    single = np.flatnonzero(sizes == 1)
    displacement[single] = -1 - np.flatnonzero(free)
    slot[order[starts[single]]] = np.flatnonzero(free)
    return displacement, slot


def file_bytes(doc_ids: list[int], ids: list[bytes], width: int) -> bytes:
    """A whole file; of documents with one doc_id, keyed access finds the first."""
    every = np.array(doc_ids, dtype="<i8")
    keys, first = np.unique(every, return_index=True)
    displacement, slot = perfect_hash(keys)
    fingerprints, numbers = np.zeros(len(keys), dtype="<u4"), np.zeros(len(keys), dtype="<u4")
    fingerprints[slot] = _hashes(keys) & np.uint64(0xFFFFFFFF)
    numbers[slot] = first
    starts = np.cumsum([0, *(len(i) // width for i in ids)]).astype("<u8")
    head = struct.pack("<8s4I", MAGIC, len(every), len(keys), len(displacement), width)
    return b"".join([head, displacement.astype("<i4").tobytes(), fingerprints.tobytes(), numbers.tobytes(), starts.tobytes(),
                     every.tobytes(), *ids])


class TokenFile:
    """A written file, open for reading; only the parts asked for are read."""

    def __init__(self, source: BinaryIO):
        self.source = source
        magic, self.documents, self.keys, self.buckets, self.width = struct.unpack("<8s4I", source.read(24))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self._displacements = 24
        self._fingerprints = self._displacements + 4 * self.buckets
        self._numbers = self._fingerprints + 4 * self.keys
        self._starts = self._numbers + 4 * self.keys
        self._doc_ids = self._starts + 8 * (self.documents + 1)
        self._ids = self._doc_ids + 8 * self.documents

    def _read(self, at: int, kind: str, n: int = 1) -> np.ndarray:
        self.source.seek(at)
        return np.frombuffer(self.source.read(n * np.dtype(kind).itemsize), dtype=kind)

    def number(self, doc_id: int) -> int | None:
        """The number of a document in a fixed number of reads; None if the file doesn't hold it."""
        key = _hashes(np.array([doc_id]))
        bucket = int(key[0] >> np.uint64(32)) % self.buckets
        displacement = self._read(self._displacements + 4 * bucket, "<i4")
        slot = -1 - int(displacement[0]) if displacement[0] < 0 else int(_slots(key, displacement, self.keys)[0])
        if self._read(self._fingerprints + 4 * slot, "<u4")[0] != key[0] & np.uint64(0xFFFFFFFF):
            return None
        number = int(self._read(self._numbers + 4 * slot, "<u4")[0])
        return number if self._read(self._doc_ids + 8 * number, "<i8")[0] == doc_id else None

    def document(self, number: int) -> tuple[int, np.ndarray]:
        """The place of a document's first id in the file, and its ids."""
        start, end = self._read(self._starts + 8 * number, "<u8", 2).tolist()
        return start, self._read(self._ids + self.width * start, f"<u{self.width}", end - start)

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of one document; None if the file doesn't hold it."""
        number = self.number(doc_id)
        return None if number is None else self.document(number)[1]

    def doc_ids(self) -> list[int]:
        """The doc_id of every document, ascending."""
        return self._read(self._doc_ids, "<i8", self.documents).tolist()


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors share."""
    if folder.startswith("file:") or ":" not in folder:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", folder)
    return fs.FileSystem.from_uri(folder)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    loaded = Tokenizer.from_str(definition)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


class WordEncoder:
    """Encodes texts word by word and remembers words for as long as its worker lives.

    New words of many texts are encoded together, with a mark between them,
    which costs a third of encoding each on its own.
    """

    def __init__(self, definition: str, width: int):
        self.tokenizer, self.width = _tokenizer(definition), width
        self.words = WordMemo(self._encoded, WORD_BYTES)
        mark = self._ids(MARK)
        self.mark = mark[0] if self._ids(f"a {MARK} b") == [*self._ids("a"), *mark, *self._ids("b")] and len(mark) == 1 else None

    def _ids(self, text: str) -> list[int]:
        # This way the library doesn't trace each token back to its characters.
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encoded(self, words: list[str]) -> list[bytes]:
        found = {}
        plain = [] if self.mark is None else [word for word in words if MARK not in word]
        for at in range(0, len(plain), TOGETHER):
            together = plain[at:at + TOGETHER]
            ids = np.array(self._ids(f" {MARK} ".join(together)), dtype=f"<u{self.width}")
            cuts = (np.flatnonzero(ids == self.mark) * self.width).tolist()
            data = ids.tobytes()
            found.update(zip(together, map(data.__getitem__, map(slice, [0, *(c + self.width for c in cuts)], [*cuts, len(data)]))))
        return [found[word] if word in found else np.array(self._ids(word), dtype=f"<u{self.width}").tobytes() for word in words]

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        return self.words.joined(pc.ascii_split_whitespace(texts.fill_null("")))


@lru_cache(maxsize=1)
def _encoder(definition: str, width: int) -> WordEncoder:
    return WordEncoder(definition, width)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Encodes every whole text and writes the files; one row per file: slice, part, file, n_ids, first_id and last_id.

    The tokenizer must not join characters across white space, so that words
    are encoded one by one and remembered. Each document ends with END_ID. A
    null text is empty; a row without doc_id is written under the smallest
    key. Files appear whole under their final name, so a repeated task
    replaces equal content.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    width = 2 if _tokenizer(definition).get_vocab_size() <= 1 << 16 else 4

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        encoder, end = _encoder(definition, width), np.array([END_ID], dtype=f"<u{width}").tobytes()
        for batch in small(batches, 2000):
            ids = pc.binary_join_element_wise(encoder.encode(batch["text"]), end, b"")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        part, current, doc_ids, ids, size = 0, None, [], [], 0

        def write() -> pa.RecordBatch:
            name = f"{path}/ids-{current:06d}-{part:06d}.bin"
            unfinished = f"{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished) as out:
                out.write(file_bytes(doc_ids, ids, width))
            store.move(unfinished, name)
            return pa.RecordBatch.from_pylist([dict(slice=current, part=part, file=name, n_ids=size, first_id=doc_ids[0], last_id=doc_ids[-1])], pa.schema(
                [("slice", pa.int32()), ("part", pa.int32()), ("file", pa.string()), *((c, pa.int64()) for c in ("n_ids", "first_id", "last_id"))]))

        for batch in batches:
            for slice_, doc_id, data in zip(*(batch[c].to_pylist() for c in ("slice", "doc_id", "ids"))):
                if doc_ids and (slice_ != current or size >= FILE_IDS):
                    yield write()
                    part, doc_ids, ids, size = (part + 1 if slice_ == current else 0), [], [], 0
                current = slice_
                doc_ids.append(-(1 << 63) if doc_id is None else doc_id)
                ids.append(data)
                size += len(data) // width
        if doc_ids:
            yield write()

    tokens = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encoded, "doc_id bigint, ids binary")
    ordered = in_order(tokens, "doc_id", keys=docs.select(F.col("doc_id").cast("long").alias("doc_id")))
    return saved(ordered.select("slice", "doc_id", "ids").mapInArrow(
        written, "slice int, part int, file string, n_ids bigint, first_id bigint, last_id bigint"), "token-files")


def find_document(files: DataFrame, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document out of the files that write_token_files lists; None if there is none.

    Files follow doc_id, so their first and last ones name the file to open.
    """
    store, _ = _store(folder)
    for row in files.where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))).orderBy("slice", "part").select("file").collect():
        with store.open_input_file(row["file"]) as source:
            found = TokenFile(source).find(doc_id)
        if found is not None:
            return found
    return None


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, from the files that write_token_files lists.

    Documents are fetched by their doc_id through each file's index. start
    counts the ids of all documents before. ids_crc32 is the checksum of the
    document's ids as unsigned 32-bit numbers.
    """
    before = Window.orderBy("slice", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("offset", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        for batch in batches:
            for name, offset in zip(batch["file"].to_pylist(), batch["offset"].to_pylist()):
                rows, repeats = [], Counter()
                with store.open_input_file(name) as source:
                    file = TokenFile(source)
                    for doc_id in file.doc_ids():
                        # Documents that share a doc_id follow each other.
                        start, ids = file.document(file.number(doc_id) + repeats[doc_id])
                        repeats[doc_id] += 1
                        rows.append((None if doc_id == -(1 << 63) else doc_id, offset + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # A stated number keeps Spark from merging the small list of files into one task.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.select("file", "offset").repartition(tasks, "file").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Writes the files under the cluster's shared folder and describes each document as read back."""
    folder = job_dir(docs.sparkSession, "token-ids")
    return read_token_files(write_token_files(docs, tokenizer_file, folder), folder)
