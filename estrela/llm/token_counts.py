"""SentencePiece token counts with a whole-token shortcut.

A SentencePiece BPE model whose pieces hold a space only at their start never
merges across the start of a word, so a text's tokens are those of its
pre-tokens: a run of spaces with the word behind it. Which vocabulary pieces
encode alone as one token is settled once, before the corpus is read. Those
pre-tokens count 1 by lookup, and only the rest is merged by the library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.memo import Memo
from estrela.llm.tables import small

TOKEN_LIMIT = 4096
SPACE = "▁"

PRE_TOKEN = re.compile(" +[^ ]*")


def pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens, each with its spaces; the model puts one space before every text."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


@lru_cache(maxsize=2)
def model(data: bytes) -> sentencepiece.SentencePieceProcessor:
    """The loaded model, one per Python worker; fails for one that merges across words."""
    loaded = sentencepiece.SentencePieceProcessor(model_proto=data)
    pieces = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())]
    crossing = [p for p in pieces if re.search(f"[^{SPACE}]{SPACE}", p)]
    if crossing or loaded.encode("a  b", out_type=str)[0] != SPACE + "a" or loaded.decode(loaded.encode(" a  b ")) != " a  b ":
        raise ValueError(f"the model changes spaces or merges across words: {crossing[:3]}")
    return loaded


def whole_tokens(data: bytes) -> frozenset[str]:
    """The pre-tokens that the model encodes as exactly one token."""
    loaded = model(data)
    pieces = [loaded.id_to_piece(i).replace(SPACE, " ") for i in range(loaded.get_piece_size())]
    starts = [p for p in pieces if PRE_TOKEN.fullmatch(p)]
    return frozenset(p for p, ids in zip(starts, loaded.encode([p[1:] for p in starts], num_threads=1))
                     if len(ids) == 1 or p == " " and not ids)


def token_counts(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every whole text; a null text is empty.

    Counts equal the library's own, without begin or end tokens. The model
    file is read once on the driver and travels with the job. Other columns
    are ignored.
    """
    with open(model_file, "rb") as f:
        data = f.read()
    whole = whole_tokens(data)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = model(data).encode
        count = Memo(lambda word: 1 if word in whole else len(encode(word[1:])) or 1)
        for batch in small(batches):
            tokens = [sum(map(count.__getitem__, pre_tokens(text or ""))) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.col("text").cast("string")
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        text.alias("text")).mapInArrow(counted, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
