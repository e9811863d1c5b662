"""Every operator gives one row per document for odd rows, repeated rows and an empty table."""

import os

import pytest

import corpus_pipeline
from estrela.llm.embedding_links import embedding_links
from estrela.llm.language_id import identify_languages
from estrela.llm.licenses import scan_licenses
from estrela.llm.mixing import mix_sources, word_count
from estrela.llm.near_duplicates import near_duplicates
from estrela.llm.phrase_fingerprints import phrase_fingerprints
from estrela.llm.pieces import encode_documents
from estrela.llm.sharding import shard_documents
from estrela.llm.token_counts import token_counts
from estrela.llm.token_files import token_file_round_trip


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


OPERATORS = {
    "mixing": lambda d: mix_sources(d.withColumn("size", word_count("text"))),
    "near duplicates": near_duplicates,
    "sharding": shard_documents,
    "token counts": lambda d: token_counts(d, _file("piece_bpe_32k.model")),
    "fingerprints": phrase_fingerprints,
    "token files": lambda d: token_file_round_trip(d, _file("word_bpe_49k.json")),
    "languages": identify_languages,
    "pieces": lambda d: encode_documents(d, _file("piece_bpe_32k.model")),
    "licenses": scan_licenses,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(name, docs, no_docs, odd_rows):
    found = OPERATORS[name](docs).select("doc_id").collect()
    assert sorted((r[0] is None, r[0]) for r in found if r[0] is not None) == sorted((False, r[0]) for r in odd_rows if r[0] is not None)
    assert len(found) == len(odd_rows)
    assert OPERATORS[name](no_docs).count() == 0


def test_pipeline_stages_take_odd_rows_and_no_rows(spark, docs, no_docs):
    for rows, empty in ((docs, False), (no_docs, True)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, rows, "")
            assert left.columns == rows.columns
            assert (left.count() == 0) == empty
        assert (corpus_pipeline.STAGES[-1][1](spark, rows, "").count() == 0) == empty


def test_vectors_without_direction_link_with_nothing(spark):
    rows = [(0, None), (1, []), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
            (6, [1.0, 0.0]), (7, [2.0, 0.1]), (8, [-1.0, 0.0]), (9, [1.0, 0.0, 0.0])]
    schema = "vec_id bigint, embedding array<float>, label int"
    found = {r[0]: tuple(r)[1:] for r in embedding_links(spark.createDataFrame([(i, v, None) for i, v in rows], schema)).collect()}
    assert found == {i: (int(i in (6, 7)), 6 if i == 7 else i, i != 7) for i, _ in rows}
    assert embedding_links(spark.createDataFrame([], schema)).count() == 0
