"""Results against plain-Python statements, exact round trips and held-out texts."""

import base64
import hashlib
import io
import random
import re
import time
import zlib
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from estrela.llm.embedding_links import SIMILAR, cover_tree, dual_links
from estrela.llm.language_id import identify_languages, held_out, recognised, sampled
from estrela.llm.licenses import PHRASES, WORD, scan_licenses
from estrela.llm.memo import WordMemo
from estrela.llm.mixing import apportion, mix_sources, targets, word_count
from estrela.llm import embedding_links as embedding_links_module
from estrela.llm import near_duplicates as near_duplicates_module
from estrela.llm.near_duplicates import near_duplicates
from estrela.llm.phrase_fingerprints import fingerprint, likeness, phrase_fingerprints
from estrela.llm.pieces import SPACE, PieceCoder, coder
from estrela.llm.sharding import shard_documents
from estrela.llm.token_counts import token_counts
from estrela.llm.token_files import TokenFile, file_bytes, find_document, token_file_round_trip, write_token_files
from pyspark.sql import functions as F


def _lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    return set(zip(*[words[k:] for k in range(5)])) if len(words) >= 5 else {tuple(words)} - {()}


@pytest.mark.parametrize("crowded, block", [(64, 1000), (3, 4)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, crowded, block):
    monkeypatch.setattr(near_duplicates_module, "CROWDED", crowded)
    monkeypatch.setattr(near_duplicates_module, "BLOCK", block)
    random.seed(3)
    texts = [" ".join(random.choice("abcdefgh") * 3 for _ in range(60)) for _ in range(12)]
    for text in list(texts):
        for changes in (1, 2, 3, 4, 6, 9):
            words = text.split()
            for at in random.sample(range(60), changes):
                words[at] = "new"
            texts.append(" ".join(words))
    # Copies of a passage that isn't there itself, some of them just similar enough.
    passage = [random.choice("abcdefgh") * 4 for _ in range(150)]
    for i in range(80):
        words = list(passage)
        for at in random.sample(range(150), random.randint(1, 5)):
            words[at] = f"own{i}"
        texts.append(" ".join(words))
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert len(set(group)) < len(texts)


def test_near_duplicates_of_a_crowd_leave_only_links_to_confirm(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "CROWDED", 3)
    kept, save = {}, near_duplicates_module.saved
    monkeypatch.setattr(near_duplicates_module, "saved", lambda df, name: kept.setdefault(name, save(df, name)))
    random.seed(5)
    # Copies of a made-up passage with changes of their own: most pairs are just too different to be linked.
    passage = [random.choice("abcdefgh") * 4 + str(i) for i in range(150)]
    texts = []
    for i in range(120):
        words = list(passage)
        for at in random.sample(range(150), 4):
            words[at] = f"own{i}"
        texts.append(" ".join(words))
    near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = [_shingles(t) for t in texts]
    crowd = {r.rep for r in kept["crowd"].collect()}
    within = [r for r in kept["pairs"].collect() if {r.a, r.b} <= crowd and 100 * len(sets[r.a] & sets[r.b]) < 75 * len(sets[r.a] | sets[r.b])]
    assert len(crowd) > 50 and len(within) < len(crowd)


def test_apportionment_gives_the_highest_quotients():
    random.seed(1)
    for _ in range(50):
        votes = [random.randint(1, 10_000) for _ in range(random.randint(1, 9))]
        seats = random.randint(0, 60)
        quotients = sorted(((v / (2 * k + 1), -i) for i, v in enumerate(votes) for k in range(seats)), reverse=True)[:seats]
        assert apportion(votes, seats, [seats] * len(votes)) == [sum(-i == n for _, i in quotients) for n in range(len(votes))]


def test_targets_share_what_full_sources_leave():
    assert targets([100, 100, 100], [5, 2, 1]) == pytest.approx([200, 200 - 100 / 3, 250 / 3])
    assert targets([0, 10], [5, 1]) == [0, 15]


def test_mix_comes_near_its_targets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    found = mix_sources(docs.withColumn("size", word_count("text"))).toPandas()
    assert (found.taken <= 2 * found["size"]).all()
    for _, rows in found.groupby("source", dropna=False):
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= 32
        assert rows["size"].sum() == rows.source_size.iloc[0]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, f"text {i // 3}" if i < 90 else "many" if i < 200 else f"alone {i}") for i in range(403)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=10).toPandas().set_index("doc_id").sort_index()
    sizes = found.groupby("shard").size()
    assert len(sizes) == 10 and sizes.max() - sizes.min() <= 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    assert found.loc[90:199].shard.nunique() <= 5
    assert sum(found.loc[i:i + 2].shard.nunique() == 1 for i in range(0, 90, 3)) >= 27
    assert found.loc[5, "text_crc32"] == zlib.crc32(b"text 1") and found.loc[5, "size"] == 22


def test_groups_that_fit_a_shard_gather_among_many_copies(spark):
    random.seed(7)
    rows = [(i, f"copied {random.randrange(500)}" if i % 10 else f"alone {i}") for i in range(6000)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=10).toPandas().set_index("doc_id")
    found["text"] = found.index.map(dict(rows))
    sizes = found.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1
    assert (found.groupby("text").shard.nunique() > 1).sum() <= 10


def test_dual_traversal_equals_all_pairs():
    random_state = np.random.RandomState(5)
    centres = random_state.normal(size=(40, 8))
    vectors = centres[random_state.randint(0, 40, 900)] + random_state.normal(scale=0.2, size=(900, 8))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    order, top = cover_tree(vectors)
    tree = vectors[order]
    assert sorted(order) == list(range(900))
    expected = tree @ tree.T >= SIMILAR
    np.fill_diagonal(expected, False)
    assert (dual_links(tree, top, tree, top, True)[0] == expected.sum(axis=1)).all()
    half, half_top = cover_tree(vectors[:400])
    rest, rest_top = cover_tree(vectors[400:])
    a, b = vectors[:400][half], vectors[400:][rest]
    assert (dual_links(a, half_top, b, rest_top, False)[0] == (a @ b.T >= SIMILAR).sum(axis=1)).all()


def test_links_of_many_blocks_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_links_module, "BLOCK", 100)
    random_state = np.random.RandomState(6)
    vectors = random_state.normal(size=(60, 8))[random_state.randint(0, 60, 900)] + random_state.normal(scale=0.15, size=(900, 8))
    vectors[800:] = vectors[:100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = embedding_links_module.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id")
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= SIMILAR
    group = np.arange(900)
    while True:
        smallest = np.where(linked, group, 900).min(axis=1)
        if (smallest == group).all():
            break
        group = smallest
    assert (found.sort_index().n_links == linked.sum(axis=1) - 1).all() and linked.sum() > 5000
    assert (found.sort_index().component_id == group).all()


@pytest.fixture(scope="module")
def tricky_texts(odd_rows):
    random.seed(9)
    made = ["".join(random.choice("abthein r\n.=-  éê漢") for _ in range(random.randint(1, 90))) for _ in range(400)]
    return [r[1] or "" for r in odd_rows] + made + [" " * 40 + "x", "=" * 200, "ththereering" * 30, f"{SPACE}a{SPACE}", "a\x00b"]


def test_pieces_equal_the_library_and_decode(tokenizers, tricky_texts):
    library = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    with open(f"{tokenizers}/piece_bpe_32k.model", "rb") as f:
        pieces = coder(f.read())
    for text in tricky_texts:
        assert pieces.encode(text).tolist() == library.encode(text)
        assert SPACE in text or pieces.decode(pieces.encode(text)) == text
        whole = SPACE + text.replace(" ", SPACE) if text else ""
        assert [i for part in pieces.stream(whole) for i in part] == library.encode(text)


def test_token_counts_equal_the_library(spark, tokenizers, tricky_texts):
    library = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate(tricky_texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs, f"{tokenizers}/piece_bpe_32k.model").collect()}
    counts = [len(library.encode(t)) for t in tricky_texts]
    assert found == {i: (len(t.encode()), n, n > 4096) for i, (t, n) in enumerate(zip(tricky_texts, counts))}


def test_token_files_hold_the_library_ids(spark, tokenizers, tricky_texts):
    library = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(tricky_texts)], "doc_id long, text string")
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_file_round_trip(docs, f"{tokenizers}/word_bpe_49k.json").collect()}
    start = 0
    for i, text in enumerate(tricky_texts):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [2], dtype="<u4")
        assert found[3 * i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_a_document_is_found_among_many_files(spark, tokenizers, scratch_dir):
    docs = spark.createDataFrame([(3 * i, f"text {i}") for i in range(500)], "doc_id long, text string")
    files = write_token_files(docs, f"{tokenizers}/word_bpe_49k.json", scratch_dir)
    assert files.count() > 3
    library = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    for i in (0, 77, 499):
        assert find_document(files, scratch_dir, 3 * i).tolist() == library.encode(f"text {i}", add_special_tokens=False).ids + [2]
    assert find_document(files, scratch_dir, 4) is None and find_document(files, scratch_dir, -1) is None


@pytest.mark.parametrize("n", [1, 2, 7, 3000])
def test_keyed_access_finds_every_document_and_no_other(n):
    keys = random.Random(n).sample(range(-10**12, 10**12), n)
    ids = [np.arange(k % 7, dtype="<u2").tobytes() for k in keys]
    file = TokenFile(io.BytesIO(file_bytes(keys, ids, 2)))
    assert all(file.find(k).tobytes() == data for k, data in zip(keys, ids))
    assert all(file.find(k + 1) is None for k in keys if k + 1 not in set(keys))
    assert file.doc_ids() == keys


def test_fingerprints_of_edited_and_next_texts(spark, keyed_docs, odd_rows):
    texts = [r[1] or "" for r in odd_rows[:-2]]
    found = {r.doc_id: r for r in phrase_fingerprints(keyed_docs).collect()}
    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = found[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == fingerprint(text).tobytes().hex() and row.edited_fingerprint == fingerprint(edited).tobytes().hex()
        assert row.near_next == pytest.approx(likeness(fingerprint(text), fingerprint(following)))
    assert likeness(fingerprint(texts[3]), fingerprint(texts[5])) > 0.8 > 0.3 > likeness(fingerprint(texts[3]), fingerprint(texts[11]))


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    found = identify_languages(docs).where(held_out() & F.col("lang").isNotNull()).toPandas()
    assert len(found) > 100 and (found.lang == found.lang_pred).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_every_language_is_sampled_however_large(spark):
    docs = spark.range(5_000_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 500, "small").otherwise("large").alias("lang"))
    found = {r.lang: r["count"] for r in docs.where(sampled({"small": 500, "large": 10**9})).groupBy("lang").count().collect()}
    assert found["small"] == 500 and 1 <= found["large"] <= 12


def test_texts_with_letters_stay_without_labels(spark, keyed_docs, odd_rows):
    unlabelled = keyed_docs.withColumn("lang", F.lit(None).cast("string"))
    lettered = {r[0] for r in odd_rows[:-2] if re.search(r"[^\W\d_]", r[1] or "")}
    assert {r.doc_id for r in recognised(unlabelled).collect()} == lettered
    assert {r.doc_id: r.lang_pred for r in identify_languages(unlabelled).collect()} == {
        r[0]: None if r[0] in lettered else "und" for r in odd_rows[:-2]}


def test_long_texts_in_no_language_go_and_clean_ones_stay(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    clean = {r.doc_id: r.text for r in docs.collect()}
    some = [t for t in clean.values() if len(t) > 2000][:40]
    random.seed(4)
    # Made up for the test: encoded bytes, short clean texts and texts of many languages by turns.
    encoded = [base64.b64encode(random.randbytes(3000)).decode() for _ in range(40)]
    short = [t[:30] for t in some]
    mixed = ["\n".join(t[:400] for t in random.sample(some, 12)) for _ in range(20)]
    made = [(-1 - i, t, None) for i, t in enumerate(encoded + short + mixed)]
    left = {r.doc_id for r in recognised(docs.union(spark.createDataFrame(made, docs.schema))).collect()}
    assert left >= {i for i, t in clean.items() if re.search(r"[^\W\d_]", t)} | {-1 - i for i in range(40, 100)}
    assert len(left & {-1 - i for i in range(40)}) <= 20


def test_license_phrases_equal_a_word_search(spark, keyed_docs, odd_rows):
    found = {r.doc_id: r for r in scan_licenses(keyed_docs).collect()}
    for i, text, *_ in odd_rows[:-2]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        row = found[i]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted({x for _, x in places})))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))


def test_reworded_license_passage_is_found(spark):
    text = ("Some words first. Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software "
            "and associated documentation files, to deal in the software without any restriction.")
    row = scan_licenses(spark.createDataFrame([(1, text), (2, "free of charge to any reader")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].labels, row[0].base_labels, row[1].labels) == ("mit", "", "") and row[0].score >= 0.6


def test_license_variants_and_bodies_are_told_apart(spark):
    cases = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "cc-by-nd",
        "Text is available under the Creative Commons Attribution-ShareAlike License.": "cc-by-sa",
        "licensed under the Creative Commons Attribution-NonCommercial-NoDerivs 3.0 license": "cc-by-nc-nd",
        "Under a Creative Commons Attribution license; pictures: Creative Commons Attribution-Share Alike.": "cc-by,cc-by-sa",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation.": "lgpl",
        'The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of '
        "merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright holders be liable "
        "for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection "
        "with the software or the use or other dealings in the software.": "mit",
    }
    for file in resources.files("estrela.llm").joinpath("license_texts").iterdir():
        cases[file.read_text(encoding="utf-8")] = file.name.removesuffix(".txt")
    found = scan_licenses(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == list(cases.values())


def test_license_words_are_found_about_as_fast_as_texts_are_split(spark):
    # Made-up words; the regular expression of the words must not slow the scan down.
    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.concat(F.lit("some words, of text "), "id"), 5000).alias("text")).cache()
    texts.count()

    def seconds(column):
        times = []
        for _ in range(3):
            start = time.perf_counter()
            texts.agg(F.sum(column)).collect()
            times.append(time.perf_counter() - start)
        return min(times)

    assert seconds(F.regexp_count("text", F.lit(WORD))) < 8 * seconds(F.size(F.split("text", "[ ,]+"))) + 0.2


def test_new_words_of_many_texts_are_encoded_together_and_once():
    asked = []

    def compute(words):
        asked.append(sorted(words))
        return [word.upper().encode() for word in words]

    memo = WordMemo(compute)
    assert memo.joined(pa.array([["a", "b", "a"], [], ["é"]], pa.list_(pa.string()))).to_pylist() == [b"ABA", b"", "É".encode()]
    assert memo.joined(pa.array([["c", "b"]], pa.list_(pa.string()))).to_pylist() == [b"CB"]
    assert asked == [["a", "b", "é"], ["c"]]


def test_a_full_word_memo_forgets_and_stays_right():
    memo = WordMemo(lambda words: [word.encode() for word in words], room=2000)
    for start in range(0, 300, 7):
        words = [f"w{start + i}" for i in range(20)]
        assert memo.joined(pa.array([words])).to_pylist() == ["".join(words).encode()]
        assert len(memo.recent) + len(memo.older) < 20


def test_pieces_of_many_texts_equal_the_library(tokenizers, tricky_texts):
    library = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    found = PieceCoder(library).encode_all(tricky_texts)
    assert [ids.tolist() for ids in found] == library.encode(tricky_texts)
