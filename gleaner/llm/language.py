"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, a binary classifier over byte trigrams tells the languages
with a 1 from those with a 0. Decoding picks the codeword with the least loss over all bits, each weighted by
how well its classifier separates the two sides, so that single wrong bits are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

GRAMS = 1 << 13  # hashed trigrams told apart
BITS = 63  # at most; fewer languages have fewer different bits
AMBIGUOUS_BELOW = 0.6
UNDETERMINED = "und"


def hashed_trigrams(text: str) -> np.ndarray:
    """Hashes of all byte trigrams of the lower-cased text between two blanks."""
    data = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
    joined = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - GRAMS.bit_length() + 1)


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """One row of +1 and -1 per language: all different ways to split few languages, a random choice for many."""
    if languages <= BITS.bit_length():
        splits = np.arange(1, 1 << (languages - 1))
        bits = (splits[None, :] >> np.arange(languages)[:, None]) & 1
    else:
        bits = np.random.default_rng(seed).integers(0, 2, (languages, BITS))
        bits[0], bits[1] = 0, 1  # no bit has all languages on one side
    return np.where(bits == 1, 1.0, -1.0)


@dataclass
class LanguageModel:
    """What a task needs for predictions; its size depends on the number of languages alone."""

    languages: list[str]
    codes: np.ndarray
    gram_weights: np.ndarray
    middles: np.ndarray
    reaches: np.ndarray
    bit_weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        margins = (self.gram_weights[hashed_trigrams(text)].mean(axis=0) - self.middles) / self.reaches
        losses = np.logaddexp(0, -2 * self.codes * margins) @ self.bit_weights
        chances = np.exp(losses.min() - losses)
        best = int(np.argmin(losses))
        score = float(chances[best] / chances.sum())
        return self.languages[best], score, score < AMBIGUOUS_BELOW


def count_trigrams(documents: DataFrame) -> DataFrame:
    """Number of each hashed trigram in the texts of each language: ``lang``, ``gram``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                found = np.bincount(hashed_trigrams(text.as_py()), minlength=GRAMS)
                counts[lang.as_py()] = counts.get(lang.as_py(), 0) + found
        for lang, found in counts.items():
            grams = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(found[grams])], ["lang", "gram", "n"])

    texts = documents.filter("lang is not null and text is not null").select("lang", "text")
    return texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of all rows; rows without either are skipped.

    The trigrams are counted by Spark; the driver gets one count per language and hashed trigram.
    """
    counted = count_trigrams(documents).toPandas()
    languages = sorted(counted["lang"].unique())
    counts = np.full((len(languages), GRAMS), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    counts[counted["lang"].map(place).to_numpy(dtype=int), counted["gram"].to_numpy(dtype=int)] += counted["n"].to_numpy(dtype=float)
    profiles = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages)) if languages else np.ones((0, 0))
    ones = codes > 0
    weights = np.stack(
        [np.log(profiles[ones[:, b]].mean(axis=0) / profiles[~ones[:, b]].mean(axis=0)) for b in range(codes.shape[1])] or [np.zeros(GRAMS)], axis=1
    )[:, : codes.shape[1]]
    expected = profiles @ weights
    lowest = np.where(ones, expected, np.inf).min(axis=0, initial=np.inf)
    highest = np.where(ones, -np.inf, expected).max(axis=0, initial=-np.inf)
    reaches = np.maximum((lowest - highest) / 2, 1e-3)
    return LanguageModel(languages, codes, weights.astype(np.float32), (lowest + highest) / 2, reaches, reaches / max(reaches.mean(), 1e-9) if len(reaches) else reaches)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` from the whole text; all rows are kept.

    Null texts and texts without letters are ``und`` with score 0, and so is every text if nothing was learned.
    """

    @arrow_udf("struct<lang_pred: string, score: double, ambiguous: boolean>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.predict(text.as_py()) for text in texts]
            columns = zip(*found, strict=True) if found else ([], [], [])
            arrays = [pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.float64(), pa.bool_()), strict=True)]
            yield pa.StructArray.from_arrays(arrays, ["lang_pred", "score", "ambiguous"])

    found = documents.withColumn("_found", identify("text"))
    return found.select(*documents.columns, "_found.lang_pred", "_found.score", "_found.ambiguous")


def predict_held_out(documents: DataFrame) -> DataFrame:
    """Learns from two thirds of the documents, by id, and predicts the language of all of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    marked = documents.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_language_model(marked.filter("not held_out"))
    return identify_languages(marked.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
