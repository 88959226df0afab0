"""A learned recognizer of people's names, so that "Dean Smith" is a person although "dean" is a job.

A text is described by its words, by runs of three characters, and by its shape (capitals, small letters, digits)
as a whole and in runs. A logistic regression over hashed counts of these tells texts with a person's name from others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 15
LONGEST = 120  # characters; longer texts are prose, not names


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _runs(text: Column, kind: str) -> Column:
    """All three characters in a row."""

    def cut(whole: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(whole) - 2, F.lit(1))), lambda i: F.concat(F.lit(kind), F.substr(whole, i, F.lit(3))))

    return _bind(text, cut)


def name_features(text: Column) -> Column:
    """Words, runs of characters and runs of shapes; line breaks count as a mark, other white space as one blank."""

    def describe(tidy: Column) -> Column:
        shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(tidy, r"\p{Lu}", "A"), r"\p{Ll}", "a"), r"\p{N}", "9")
        # Long words have the shape of shorter ones.
        shape = F.concat(F.lit("^"), F.regexp_replace(F.regexp_replace(shape, "a{3,}", "aa"), "9{3,}", "99"), F.lit("$"))
        words = F.transform(F.split(F.lower(tidy), r"[^\p{L}\p{N}']+"), lambda w: F.concat(F.lit("w:"), w))
        shapes = _bind(shape, lambda s: F.concat(F.array(F.concat(F.lit("whole:"), s)), _runs(s, "s:")))
        return F.concat(words, _runs(F.concat(F.lit("^"), F.lower(tidy), F.lit("$")), "c:"), shapes)

    return _bind(F.regexp_replace(F.regexp_replace(F.trim(F.coalesce(text, F.lit(""))), r"(?U)[^\S\n]+", " "), r"(?U)\s*\n\s*", " | "), describe)


def fit_name_recognizer(examples: DataFrame) -> PipelineModel:
    """Learns from labelled texts: ``text``, ``is_person``. Both kinds of text must be there."""
    counts = HashingTF(inputCol="features", outputCol="counts", numFeatures=FEATURES, binary=True)
    learner = LogisticRegression(featuresCol="counts", labelCol="label", regParam=0.001, maxIter=40)
    rows = examples.select(name_features(F.col("text")).alias("features"), F.col("is_person").cast("double").alias("label"))
    rows = counts.transform(rows).cache()
    try:
        return PipelineModel([counts, learner.fit(rows)])
    finally:
        rows.unpersist()


def recognize_names(rows: DataFrame, model: PipelineModel, text: str = "text") -> DataFrame:
    """Adds ``is_person`` and ``probability``: whether ``text`` holds a person's name, alone or with a title.

    Blank texts and texts that are too long for a name are none. All rows and their other columns are kept.
    """
    whole = rows.select(F.struct("*").alias("row"), name_features(F.left(F.col(text), F.lit(LONGEST + 1))).alias("features"))
    scored = model.transform(whole).select("row.*", vector_to_array("probability")[1].alias("probability"))
    possible = F.coalesce((F.trim(text) != "") & (F.length(text) <= LONGEST), F.lit(False))
    return scored.select(*rows.columns, (possible & (F.col("probability") >= 0.5)).alias("is_person"), F.when(possible, F.col("probability")).otherwise(0.0).alias("probability"))
