"""Language identification in two steps: the family first, then the language within it.

A linear model over letter n-grams tells language families apart.  Within a
family, one linear support vector machine per pair of languages votes, so each
learns only what separates two close relatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.working import boxed, unboxed
from streamland.sources.tables import read_table

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 300  # labelled texts that training looks at, on average
FEATURES = 1 << 13
ORDERS = (1, 2, 3)
BLOCK_BYTES = 1 << 20

# ISO 639-1 codes by language family; a language of none of them is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
}


def family_of(language: str) -> str:
    return next((family for family, codes in FAMILIES.items() if language in codes.split()), language)


def ngram_features(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of all byte n-grams of the letters of a whole text, block by block.

    Text is lower-cased; digits, marks and white space all count as one blank.
    """
    data = text.lower().encode("utf-8", "replace")
    for start in range(0, len(data), BLOCK_BYTES):
        block = BYTE_CLASSES[np.frombuffer(data[start:start + BLOCK_BYTES + max(ORDERS) - 1], np.uint8)]
        # Runs of blanks become one.
        block = block[np.r_[True, (block[1:] != 0) | (block[:-1] != 0)]]
        code = np.zeros(len(block), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            code = code[:len(block) - order + 1] * np.uint32(257) + block[order - 1:]
            if order in ORDERS and len(code):
                yield (code * np.uint32(2654435761) >> np.uint32(32 - 13)).astype(np.int32)


def _byte_classes() -> np.ndarray:
    classes = np.arange(256, dtype=np.uint32)
    classes[[byte for byte in range(128) if not chr(byte).isalpha()]] = 0
    return classes


BYTE_CLASSES = _byte_classes()


@dataclass
class LanguageModel:
    """Weights of all linear models side by side: first the families', then each pair's."""

    languages: list[str]
    families: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray  # features x models
    biases: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        total, seen = np.zeros(len(self.biases)), 0
        for features in ngram_features(text):
            total += self.weights.take(features, axis=0).sum(axis=0, dtype=np.float64)
            seen += len(features)
        return total / max(seen, 1) + self.biases

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and how sure the closest decision was, 0.5 to 1."""
        if text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        if not self.languages:
            return UNDETERMINED, 0.0
        margins = self.margins(text)
        family = int(np.argmax(margins[:len(self.families)]))
        rivals = np.delete(margins[:len(self.families)], family)
        closest = [margins[family] - rivals.max()] if len(rivals) else []
        members = [i for i, x in enumerate(self.languages) if family_of(x) == self.families[family]]
        votes = dict.fromkeys(members, 0.0)
        for (a, b), margin in zip(self.pairs, margins[len(self.families):]):
            if a in votes:
                votes[a] += np.tanh(margin)
                votes[b] -= np.tanh(margin)
        best = max(members, key=lambda x: votes[x])
        closest += [abs(margin) for pair, margin in zip(self.pairs, margins[len(self.families):]) if best in pair]
        return self.languages[best], float(1 / (1 + np.exp(-2 * min(closest, default=20.0))))


def fit_separator(rows: np.ndarray, positive: np.ndarray, steps: int = 100) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by accelerated gradient steps."""
    side = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = v = np.zeros(rows.shape[1], np.float32)
    rate = np.float32(0.5 / max((rows * rows).sum(axis=1).max(), 1e-9))
    for step in range(steps):
        lack = np.maximum(0, 1 - side * (rows @ v))
        new = v + rate * (2 * rows.T @ (weight * side * lack) - 1e-4 * v)
        v, w = new + np.float32(step / (step + 3)) * (new - w), new
    return w[:-1], float(w[-1])


def training_samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The feature counts of labelled texts; each also serves as a short one, cut to a few words."""
    for rows in batches:
        samples = []
        for label, number, text in zip(rows["lang"], rows["number"], rows["text"]):
            words = text.split()
            middle = len(words) // 2
            for short, part in enumerate((text, " ".join(words[middle:middle + 8]))):
                counts = np.zeros(FEATURES, np.int64)
                for features in ngram_features(part):
                    counts += np.bincount(features, minlength=FEATURES)
                used = np.flatnonzero(counts)
                if len(used):
                    samples.append((label, number, short, used, counts[used]))
        yield pd.DataFrame(samples, columns=["lang", "number", "short", "features", "counts"])


def fit_language_model(samples: pd.DataFrame) -> LanguageModel:
    """Fit on what ``training_samples`` made of labelled texts."""
    labels = samples["lang"].tolist()
    languages = sorted(set(labels))
    families = sorted({family_of(language) for language in languages})
    rows = np.zeros((len(samples), FEATURES), np.float32)
    for row, features, counts in zip(rows, samples["features"], samples["counts"]):
        row[features] = np.asarray(counts) / np.sum(counts)
    truth = np.array([languages.index(label) for label in labels], np.int64)
    scale = 1 / (np.sqrt(rows.var(axis=0)) + 1e-4) if len(rows) else np.ones(FEATURES)
    rows = np.hstack([rows * scale.astype(np.float32) / 30, np.ones((len(rows), 1), np.float32)])
    kin = np.array([families.index(family_of(language)) for language in languages])
    tasks = [(np.ones(len(truth), bool), kin[truth] == family) for family in range(len(families))] if len(rows) else []
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if kin[a] == kin[b]]
    tasks += [(np.isin(truth, pair), truth == pair[0]) for pair in pairs]
    fitted = [fit_separator(rows[used], positive[used]) for used, positive in tasks]
    weights = np.array([w for w, _ in fitted]).reshape(-1, FEATURES).T * scale[:, None] / 30
    return LanguageModel(languages, families, pairs, np.ascontiguousarray(weights, np.float32),
                         np.array([bias for _, bias in fitted]))


def train_language_model(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``documents(text, lang)``; rows with a null in either are passed over.

    Training reads ``per_language`` different texts of each language on
    average, chosen by a hash of the text, so neither copies nor the layout of
    the table change the model.  Their features are counted in tasks; no text
    reaches Spark's driver.  Without any labelled text every prediction is ``und``.
    """
    labelled = (documents.where("text IS NOT NULL AND lang IS NOT NULL")
                .select("lang", F.xxhash64("text").alias("number"), "text"))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("number")).collect()  # a row a language
    if not sizes:
        return LanguageModel([], [], [], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    shares = F.create_map(*[F.lit(x) for lang, texts in sizes for x in (lang, per_language / max(texts, 1))])
    drawn = labelled.where(F.col("number") / 2.0**64 + 0.5 < shares[F.col("lang")]).distinct()
    samples = drawn.mapInPandas(
        training_samples, "lang string, number long, short int, features array<int>, counts array<int>").toPandas()
    return fit_language_model(samples.sort_values(["lang", "number", "short"]))


def language_columns(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text.

    ``lang_pred`` is a learned language, or ``und`` with score 0 where the text
    is null or has no letter.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict.asNondeterministic()(text)  # so that a later filter on it doesn't compute it twice


def keep_identified(documents: DataFrame) -> DataFrame:
    """The ``documents`` whose text has a language, with ``lang`` set to it; learned from those with a ``lang``."""
    found = language_columns(F.col("text"), train_language_model(documents)).alias("found")
    rows = boxed(documents, found=found).where(F.col("found.lang_pred") != UNDETERMINED)
    return unboxed(rows.withColumn("lang", F.col("found.lang_pred")), "lang").select(
        *[f"`{name}`" for name in documents.columns])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, decided by its id alone: a third of all."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = train_language_model(documents.where("NOT held_out"))
    return documents.select("doc_id", "held_out", language_columns(F.col("text"), model).alias("found")) \
                    .select("doc_id", "held_out", "found.*")
