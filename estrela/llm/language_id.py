"""Language identification by sparse logistic regression on character n-grams.

Runs of one to three characters are hashed to features, weighted by TF-IDF. A
multinomial logistic regression is trained by follow-the-regularised-leader
with elastic-net penalties, which leaves most weights at zero. Its scores are
calibrated with a temperature fitted on labelled texts kept out of training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrela.llm.shingles import scrambled
from estrela.llm.tables import small

FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS

# Labelled texts per language that the weights are fitted on, at most.
SAMPLE_PER_LANGUAGE = 800

# Texts of this many characters are long enough to judge; their score is near chance up to this part of the way from chance to 1.
LONG_ENOUGH = 200
NEAR_CHANCE = 0.25

UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed run of one to three characters stands in a text, case ignored."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    counts = np.zeros(FEATURES, dtype=np.int64)
    run = np.zeros(len(codes), dtype=np.uint64)
    for size, factor in enumerate(_MIX):
        if len(codes) <= size:
            break
        run = run[:len(codes) - size] * _MIX[0] + (codes[size:] + np.uint64(size + 1)) * factor
        counts += np.bincount((run * _MIX[1] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), minlength=FEATURES)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The features present and their TF-IDF values, scaled to unit length."""
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.idf[at]
        return at, values / (np.sqrt(values @ values) or 1.0)

    def probabilities(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        scores = (values @ self.weights[at]) / self.temperature
        odds = np.exp(scores - scores.max())
        return odds / odds.sum()

    def predict(self, text: str | None) -> tuple[str | None, float]:
        """The likeliest language and its calibrated probability; undetermined without a letter, None if no language was learned."""
        if not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        if not self.languages:
            return None, 0.0
        chances = self.probabilities(*self.vector(ngram_counts(text)))
        return self.languages[int(chances.argmax())], float(chances.max())

    def recognises(self, text: str | None) -> bool:
        """Whether a text has letters and, if it is long enough to judge, reads like a learned language.

        A text that mixes languages can score near chance as a whole, so half
        of its passages must do so as well before it is turned down. Fewer
        than two languages leave nothing to compare.
        """
        if not text or not _LETTER.search(text):
            return False
        if len(text) < LONG_ENOUGH or len(self.languages) < 2:
            return True
        chance = 1 / len(self.languages)
        least = chance + NEAR_CHANCE * (1 - chance)
        return self.predict(text)[1] >= least or float(np.median(
            [self.predict(text[at:at + LONG_ENOUGH])[1] for at in range(0, len(text), LONG_ENOUGH)])) >= least


def fit(samples: list[tuple[np.ndarray, np.ndarray, int]], model: LanguageModel, rounds: int = 4, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 0.02, l2: float = 0.02, seed: int = 8) -> LanguageModel:
    """Trains the weights on four fifths of the samples and the temperature on the rest."""
    order = np.random.RandomState(seed).permutation(len(samples))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    z, n = np.zeros((FEATURES, len(model.languages))), np.zeros((FEATURES, len(model.languages)))

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0.0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(rounds):
        for i in used:
            at, values, label = samples[i]
            w = weights(at)
            scores = values @ w
            gradient = np.exp(scores - scores.max())
            gradient /= gradient.sum()
            gradient[label] -= 1.0
            g = values[:, None] * gradient
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    model.weights = weights(np.arange(FEATURES))

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -sum(np.log(max(model.probabilities(at, values)[label], 1e-12)) for at, values, label in (samples[i] for i in held))

    model.temperature = min(np.geomspace(0.1, 10.0, 41), key=loss) if len(held) else 1.0
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a quarter of all, by the checksum of its id; so are rows without one."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(True))


def sampled(sizes: dict[str, int]) -> Column:
    """Whether a document is one of about SAMPLE_PER_LANGUAGE of its language, by its id's hash; sizes counts each language's documents."""
    share = F.lit(0.0)
    for language, n in sizes.items():
        share = F.when(F.col("lang") == language, SAMPLE_PER_LANGUAGE / n).otherwise(share)
    return F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 <= share


def train_language_model(docs: DataFrame) -> LanguageModel:
    """A model of the labelled documents that are not held out.

    Document frequencies cover all of them; the weights are fitted on at most
    SAMPLE_PER_LANGUAGE documents of each language, chosen by their id's hash.
    """
    labelled = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, texts = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in small(batches):
            for text in batch["text"].to_pylist():
                present += ngram_counts(text) > 0
                texts += 1
        at = np.flatnonzero(present)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1), pa.int32()), pa.array(np.append(present[at], texts), pa.int64())], ["feature", "n"])

    counted = labelled.select("text").mapInArrow(frequencies, "feature int, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    found = {r["feature"]: r["n"] for r in counted}
    present = np.array([found.get(i, 0) for i in range(FEATURES)])
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    model = LanguageModel(languages, np.log((1 + found.get(-1, 0)) / (1 + present)) + 0.01, np.zeros((FEATURES, len(languages))))
    if not languages:
        return model

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            vectors = [model.vector(ngram_counts(text)) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], pa.array([at.astype("<u2").tobytes() for at, _ in vectors], pa.binary()),
                 pa.array([values.astype("<f4").tobytes() for _, values in vectors], pa.binary())], ["doc_id", "lang", "at", "vals"])

    drawn = labelled.where(sampled(sizes)).select("doc_id", "lang", "text")
    rows = drawn.mapInArrow(features, "doc_id bigint, lang string, at binary, vals binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["lang"]))
    samples = [(np.frombuffer(r["at"], "<u2").astype(np.int64), np.frombuffer(r["vals"], "<f4").astype(np.float64), languages.index(r["lang"]))
               for r in rows]
    return fit(samples, model)


def identify_languages(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """The rows of docs (doc_id, text and any more) with lang_pred and score of every whole text.

    lang_pred is a language of the training labels, or `und` with score 0 if
    the text is null or has no letters. Without any label to learn from, it is
    null with score 0 for texts with letters. A model is trained on docs if none is
    given; predictions see nothing but the text. Columns already named
    lang_pred or score are replaced.
    """
    model = model or train_language_model(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text"))
    plain = docs.drop("lang_pred", "score")

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = [model.predict(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([p for p, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    schema = plain.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(0.0)}).schema
    return plain.mapInArrow(predicted, schema)


def recognised(docs: DataFrame) -> DataFrame:
    """The documents in a recognisable language, columns unchanged.

    Texts that are null or have no letters go, and so do long ones that score
    near chance, such as encoded data. Short texts score low without being
    wrong and stay. Without labels to learn from, all texts with letters stay.
    """
    model = train_language_model(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            yield batch.filter(pa.array([model.recognises(text) for text in batch["text"].to_pylist()], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
