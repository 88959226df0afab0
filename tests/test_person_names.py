"""The learned recognizer of names on examples that it has not seen, and on made-up cells."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gleaner.operators.person_names import fit_name_recognizer, name_features, recognize_names
from gleaner.plans import cells


@pytest.fixture(scope="module")
def examples(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.1", "name_examples.parquet"))
    return rows.withColumn("held_out", F.crc32(F.lower(F.trim("text"))) % 4 == 0)


@pytest.fixture(scope="module")
def recognizer(examples):
    return fit_name_recognizer(examples.where("not held_out"))


def test_held_out_examples(examples, recognizer):
    held_out = examples.where("held_out").select("text", F.col("is_person").alias("truth"))
    found = recognize_names(held_out, recognizer).groupBy().agg(F.count("*").alias("n"), F.avg((F.col("truth") == F.col("is_person")).cast("int")).alias("right")).first()
    assert found.n > 1000
    assert found.right > 0.97


def test_cells(spark, recognizer):
    people = ["Dean Smith", "Smith, Anna", "Anna Smith - Head Coach", "ANNA SMITH", "Anna Smith\nGolf Coach", "Dr. Peter O'Neil"]
    others = ["Head Golf Coach", "Women's Soccer", "anna@x.example.edu", "(555) 555-0101", "", " ", None, "Smith Arena", "Anna Smith " * 30]
    rows = spark.createDataFrame([(text, "kept") for text in people + others], "text string, probability string").drop("probability")
    found = {r.text: r.is_person for r in recognize_names(rows, recognizer).collect()}
    assert found == dict.fromkeys(people, True) | dict.fromkeys(others, False)


def test_cells_of_stored_pages(spark, data_root):
    found = cells.person_name_recognition_job(spark, os.path.join(data_root, "sf0.001"))
    counts = found.agg(F.count_if("is_person").alias("people"), F.count_if(F.expr("is_person and by_rule")).alias("both"), F.count("*").alias("n")).first()
    assert 0 < counts.both <= counts.people < counts.n


def test_a_text_is_tidied_once(spark):
    """Every character run reads the tidied text; tidying it anew for each of them takes most of the time."""
    assert str(name_features(F.col("text"))).count("trim(") == 1
    row = spark.createDataFrame([(" Al  Day\n7 ",)], "text string").select(name_features(F.col("text"))).first()[0]
    shape = "^Aa Aaa | 9$"
    runs = [f"c:{'^al day | 7$'[i:i + 3]}" for i in range(10)]
    assert row == ["w:al", "w:day", "w:7", *runs, f"whole:{shape}", *[f"s:{shape[i:i + 3]}" for i in range(10)]]
