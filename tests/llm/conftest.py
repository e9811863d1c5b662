import os

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, target string, slice string, score string"


def words(start: int, n: int) -> str:
    """Made-up words, different for different starts."""
    return " ".join(f"w{start + i}" for i in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: nulls, blanks, copies, near copies, a long text, a license line and other scripts."""
    base = words(0, 100)
    texts = [None, "", " \n\t ", base, base, base + " and one more", words(500, 40), words(500, 40).upper(), "one two", "ONE two", "one",
             "Straße, naïve café — 漢字 🙂 the END.", words(0, 20_000), "see: Under the MIT  license, or CC-BY-NC!", "<s> <|endoftext|> </s>", "12 345"]
    rows = [(i, text, "en" if i % 3 else None, [None, "a", "b"][i % 3], None, "x", None, "y", "z") for i, text in enumerate(texts)]
    return rows + [rows[3], (None, base, None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCS)


@pytest.fixture(scope="session")
def keyed_docs(spark, odd_rows):
    """The same without the repeated row and the row without a key."""
    return spark.createDataFrame(odd_rows[:-2], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
