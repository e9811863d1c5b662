"""Jobs of the corpus operators: each takes a session and the folder of tables and returns a DataFrame.

`documents` needs doc_id, text, lang and source; `embeddings` needs vec_id and
embedding. Tokenizer files are looked for in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from estrela.llm.embedding_links import embedding_links
from estrela.llm.language_id import held_out, identify_languages
from estrela.llm.licenses import scan_licenses
from estrela.llm.mixing import mix_sources, word_count
from estrela.llm.near_duplicates import near_duplicates
from estrela.llm.phrase_fingerprints import phrase_fingerprints
from estrela.llm.pieces import encode_documents
from estrela.llm.sharding import shard_documents
from estrela.llm.token_counts import token_counts
from estrela.llm.token_files import token_file_round_trip
from estrela.llm.whitening import whiten
from estrela.sources.tables import saved


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = _documents(spark, folder)
    return mix_sources(saved(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return near_duplicates(_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and place, equal texts together."""
    return shard_documents(_documents(spark, folder))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each embedding, and how many it links with."""
    return embedding_links(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under a SentencePiece model, and which exceed the context length."""
    return token_counts(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of each document and of an edited copy, and how alike they are."""
    return phrase_fingerprints(_documents(spark, folder))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token-id files and describes each document as read back from them."""
    return token_file_round_trip(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that are not held out."""
    found = identify_languages(_documents(spark, folder).select("doc_id", "text", "lang"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each document, checked by decoding them."""
    return encode_documents(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return scan_licenses(_documents(spark, folder))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings' values in their four widest components, scaled to a variance of one."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
