"""Toxicity scores from gradient-boosted trees over a few dense features of the whole text.

The features are the density of a learned lexicon of toxic word stems, hits close to a second-person pronoun,
hits spelt with look-alike signs, capitals, exclamation and other punctuation. Isotonic regression on rows that
the trees didn't see turns their output into calibrated scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p

import numpy as np
import pyarrow as pa
import re
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gleaner.llm.shingles import shingle_sets
from gleaner.session import cut_lineage

SAMPLE_PER_LABEL = 8_000  # labelled documents that the model learns from, at most, of either label
STEM_LENGTHS = (9, 8, 7, 6, 5, 4, 3)
STRONG_ODDS, WEAK_ODDS = 60, 6  # of a stem being in a toxic document rather than in another one
LEAST_EVIDENCE = 10  # log-likelihood ratio; below it, rare stems get in by chance
LEXICON_SIZE = 3_000
CACHED_WORDS = 500_000

# "You" and "your" in the languages of the corpus.
SECOND_PERSON = set("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split())
LOOKALIKES = str.maketrans("013457@$!|", "oieastasil", "*._-")
STRONG, WEAK, DISGUISED, ADDRESS = 1, 2, 3, 4
NEAR_ADDRESS = re.compile(b"[\x01\x03](?=.{0,3}\x04)|(?<=\x04)[\x01\x03]|(?<=\x04.)[\x01\x03]|(?<=\x04..)[\x01\x03]", re.DOTALL)
CAPITALS, EXCLAMATIONS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?"
OTHER_SIGNS = b"\"#$%&'()*+-/:;<=>@[\\]^_`{|}~0123456789"


class WordKinds(dict):
    """What each word says to the scorer: nothing, a hit of the lexicon, a disguised hit, or an address."""

    def __init__(self, lexicon: dict[str, int]) -> None:
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        plain = word.strip("\"'.,;:!?()[]{}<>«»¡¿…-*_")
        kind = ADDRESS if plain in SECOND_PERSON else self.grade(plain)
        if not kind and not plain.isalpha():
            kind = DISGUISED if self.grade(plain.translate(LOOKALIKES)) == STRONG else 0
        self[word] = kind
        return kind

    def grade(self, word: str) -> int:
        """What the longest known stem of a word says."""
        return next((self.lexicon[word[:n]] for n in STEM_LENGTHS if len(word) >= n and word[:n] in self.lexicon), 0)


def text_features(text: str, kinds: WordKinds) -> list[float]:
    words = bytes(map(kinds.__getitem__, text.lower().split()))
    strong, weak, disguised = words.count(STRONG), words.count(WEAK), words.count(DISGUISED)
    near = len(NEAR_ADDRESS.findall(words)) if strong or disguised else 0
    data = text.encode()
    n_words, n_bytes = max(1, len(words)), max(1, len(data))

    def rate(signs: bytes) -> float:
        return (len(data) - len(data.translate(None, signs))) / n_bytes

    return [
        log1p(strong + disguised), (strong + disguised) / n_words, log1p(weak), weak / n_words, disguised / n_words, near / n_words,
        rate(CAPITALS), rate(EXCLAMATIONS), rate(OTHER_SIGNS), log1p(n_words),
    ]


def feature_column(text: str, lexicon: dict[str, int]) -> Column:
    @arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = WordKinds(lexicon)
        for texts in batches:
            yield pa.array([text_features(text.as_py() or "", kinds) for text in texts], pa.list_(pa.float64()))

    return features(text)


def labelled_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of at most ``SAMPLE_PER_LABEL`` documents of either label, one for each group of near copies.

    The sample is drawn from all labels by a hash of the id. Its ids are few enough to broadcast.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_LABEL) for label in (0, 1)]
    texts = documents.filter("text is not null").select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")

    @arrow_udf("long")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([int(s[0].view(np.int64)) if len(s) else 0 for s in shingle_sets(batch, 5)], pa.int64())

    return texts.select("text", "toxic", sketch("text").alias("sketch")).dropDuplicates(["sketch", "toxic"])


def learn_lexicon(sample: DataFrame) -> dict[str, int]:
    """Word stems that occur in toxic documents more often than in others, each graded as strong or weak."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = {word.strip("\"'.,;:!?()[]{}<>«»¡¿…-*_") for word in text.as_py().lower().split()}
                found[toxic.as_py() > 0].update({word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n})
        for toxic, stems in enumerate(found):
            yield pa.RecordBatch.from_pydict(
                {"stem": pa.array(list(stems), pa.string()), "toxic": pa.array([toxic] * len(stems), pa.int32()), "n": pa.array(list(stems.values()), pa.int64())}
            )

    sizes = {row["toxic"]: row["n"] for row in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    stems = sample.select("text", "toxic").mapInArrow(count, "stem string, toxic int, n long").groupBy("stem")
    stems = stems.agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("c"))
    odds = (F.col("t") + 0.5) / (toxic + 1) / ((F.col("c") + 0.5) / (clean + 1))
    share, both = toxic / max(1, toxic + clean), F.col("t") + F.col("c")
    evidence = F.col("t") * F.log(F.col("t") / (both * share)) + F.col("c") * F.log(F.greatest("c", F.lit(1)) / (both * (1 - share)))
    telling = stems.filter((F.col("t") > 0) & (odds >= WEAK_ODDS)).filter(evidence >= LEAST_EVIDENCE).orderBy(F.desc("t"), "stem").limit(LEXICON_SIZE)
    return {row["stem"]: STRONG if row["odds"] >= STRONG_ODDS else WEAK for row in telling.select("stem", odds.alias("odds")).collect()}


@dataclass
class ToxicityModel:
    lexicon: dict[str, int]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float  # the score of every text if the labels held one class only


def raw_scores(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    """Replaces ``features`` by ``raw``, the trees' own estimate."""
    scored = trees.transform(rows.withColumn("features", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1]).select(*[c for c in rows.columns if c != "features"], "raw")


def fit_toxicity(documents: DataFrame, labels: DataFrame, seed: int = 7) -> ToxicityModel:
    """Learns from the labelled documents; see ``labelled_sample`` for how many. Null labels are ignored."""
    sample = cut_lineage(labelled_sample(documents, labels), "toxicity-sample")
    lexicon = learn_lexicon(sample)
    calibrates = F.pmod("sketch", F.lit(4)) == 0
    # Of either label, one text surely calibrates and another one surely doesn't, however few there are.
    for ends in sample.groupBy("toxic").agg(F.min("sketch").alias("low"), F.max("sketch").alias("high")).collect():
        own = F.col("toxic") == ends["toxic"]
        calibrates = F.when(own & (F.col("sketch") == ends["low"]), True).when(own & (F.col("sketch") == ends["high"]), False).otherwise(calibrates)
    rows = sample.select(feature_column("text", lexicon).alias("features"), F.col("toxic").cast("double").alias("label"), calibrates.alias("calibrates"))
    rows = cut_lineage(rows.coalesce(4), "toxicity-features")
    seen = {(r["calibrates"], r["label"]): r["n"] for r in rows.groupBy("calibrates", "label").agg(F.count("*").alias("n")).collect()}
    if len(seen) < 4:
        total = sum(seen.values())
        return ToxicityModel(lexicon, None, None, sum(n for (_, label), n in seen.items() if label) / total if total else 0.0)
    learning = rows.filter("not calibrates").withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=seed).fit(learning)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raw_scores(rows.filter("calibrates"), trees))
    return ToxicityModel(lexicon, trees, calibration, 0.0)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every whole text; all rows are kept.

    Null and empty texts are scored like texts without any hit.
    """
    if model.trees is None:
        scored = documents.withColumn("score", F.lit(model.share))
    else:
        featured = documents.withColumn("features", feature_column("text", model.lexicon))
        scored = model.calibration.transform(raw_scores(featured, model.trees)).drop("raw")
    return scored.withColumn("score", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_held_out(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learns from four fifths of the labels, by id, and scores all documents."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = fit_toxicity(documents, labels.filter(~held_out))
    return score_toxicity(documents.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "score", "predicted")
