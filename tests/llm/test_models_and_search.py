"""Token ids against the reference encoder, classifiers on held-out texts, searches against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gleaner.llm import bpe, jobs, language, neighbours, topk, toxicity

VECTORS = "vec_id long, embedding array<float>, label int"


def test_token_ids_equal_the_reference_encoder(documents):
    draw = random.Random(5)
    letters = "ab  \n\t'sé漢\x1c\x85 12.,!😀 the ing"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(80))) for _ in range(300)]
    texts += ["", " ", "a<|endoftext|> b<|endoftext|>", "I'll we've it's", "a" * 3000, "word " * 20_000]
    reference = Tokenizer.from_file(jobs.vocabulary_path())
    pairs = bpe.encode_documents(documents([*enumerate(texts), (-1, None)]), jobs.vocabulary_path()).select("doc_id", "ids")
    found = {r.doc_id: r.ids for r in pairs.collect()}
    assert found.pop(-1) == []
    assert [found[i] for i in range(len(texts))] == [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)]
    coder = bpe.BytePairs(pairs.sparkSession, jobs.vocabulary_path())
    back = {r.doc_id: r.text for r in pairs.select("doc_id", coder.decode("ids").alias("text")).collect()}
    assert [back[i] for i in range(len(texts))] == texts


def test_pairs_of_tokens_are_compared_once(monkeypatch):
    with open(jobs.vocabulary_path(), encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    asked = []
    monkeypatch.setattr(vocabulary, "stay_apart", lambda *pair: not asked.append(pair))
    # As many different pairs as a few thousand texts of rare words hold, in turn.
    for _ in range(2):
        assert all(vocabulary.apart[left << 32 | right] for left in range(300) for right in range(300))
    assert len(asked) == 300 * 300


def made_up_words(seed: int, syllables: str, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randrange(1, 4))) for _ in range(words))


LANGUAGES = {"xa": "the ing and er tion", "xb": "der ung ein sch keit", "xc": "que ción ado la es", "xd": "eau ment oi les tre"}


def test_languages_of_held_out_texts(documents):
    rows = [(i, made_up_words(i, LANGUAGES[lang], 30), lang, None) for i, lang in enumerate(list(LANGUAGES) * 40)]
    rows += [(900, None, "xa", None), (901, "12 !?", "xb", None), (902, made_up_words(1, LANGUAGES["xc"], 9), None, None)]
    found = {r.doc_id: r for r in language.predict_held_out(documents(rows)).collect()}
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "xc"]
    held_out = [found[i].lang_pred == lang for i, _, lang, _ in rows[:160] if found[i].held_out]
    assert len(held_out) > 30 and np.mean(held_out) > 0.95
    unlabelled = language.predict_held_out(documents([(1, "some text")])).first()
    assert (unlabelled.lang_pred, unlabelled.score) == ("und", 0.0)
    alone = language.predict_held_out(documents([(i, "some text", "xa", None) for i in range(6)])).first()
    assert alone.lang_pred == "xa"


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 6, 40):
        codes = language.codewords(n)
        distances = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
        assert min(distances) >= codes.shape[1] / 4
        assert all(len(set(column)) == 2 for column in codes.T)


def test_toxicity_of_held_out_texts(spark, documents):
    # Invented insults in invented prose.
    rows = [(i, made_up_words(i, LANGUAGES["xa"], 40) + (f" you {('grobnik', 'flurzel')[i % 2]}ish" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)] + [(5, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = toxicity.score_held_out(documents([*rows, (1000, None), (1001, "")]), labels).collect()
    assert len(found) == 402 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    right = [r.predicted == (r.doc_id % 4 == 0) for r in found if r.held_out and r.doc_id < 400]
    assert np.mean(right) > 0.95
    assert {r.predicted for r in found if r.doc_id >= 1000} == {0}
    nothing = toxicity.score_held_out(documents(rows[:3]), labels.limit(0)).collect()
    assert {r.score for r in nothing} == {0.0}


def test_two_labelled_texts_of_each_kind_make_a_model(spark, documents):
    # Invented insults in invented prose.
    rows = [(i, made_up_words(i, LANGUAGES["xa"], 20) + (" YOU GROBNIK!!!" if i % 2 else "")) for i in range(4)]
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(4)], "doc_id long, quality int, toxic int")
    model = toxicity.fit_toxicity(documents(rows), labels)
    assert model.trees is not None
    assert len({r.score for r in toxicity.score_toxicity(documents(rows), model).collect()}) == 2


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.standard_normal(8).astype(np.float32)], 0) for i in range(600)]
    rows += [(600 + i, rows[20][1], 1) for i in range(40)]  # many copies of one vector
    odd = [(700, None, 0), (710, [0.0] * 8, 0), (720, [float("nan")] * 8, 0), (730, [None] + [1.0] * 7, 0), (740, [float("inf")] * 8, 0)]
    return rows, odd


def test_exact_top_k_equals_brute_force(spark, vectors):
    rows, odd = vectors
    usable = [*rows, odd[1]]
    ids, scaled = np.array([r[0] for r in usable]), np.floor(64 * np.array([r[1] for r in usable]))
    expected = []
    for i in np.flatnonzero(ids % 20 == 0):
        scores = scaled @ scaled[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:20]
        expected += [(ids[i], rank + 1, ids[j], scores[j]) for rank, j in enumerate(best)]
    found = topk.search_every_twentieth(spark.createDataFrame([*rows, *odd], VECTORS))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    few = topk.search_every_twentieth(spark.createDataFrame(rows[:3], VECTORS)).collect()
    assert [r.rank for r in few] == [1, 2]
    assert topk.search_every_twentieth(spark.createDataFrame([], VECTORS)).count() == 0


def test_nearest_neighbours_reach_brute_force(spark, vectors):
    rows, odd = vectors
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    found = neighbours.search_every_fiftieth(spark.createDataFrame([*rows, *odd], VECTORS)).collect()
    expected, queries = set(), np.flatnonzero(ids % 50 == 0)
    for i in queries:
        cosines = (unit @ unit[i]).round(12)
        expected |= {(ids[i], ids[j]) for j in [j for j in np.lexsort((ids, -cosines)) if j != i][:5]}
    assert len(found) == 5 * len(queries)
    assert len(expected & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(expected)
    place = {v: i for i, v in enumerate(ids)}
    assert all(r.score == pytest.approx(unit[place[r.query_id]] @ unit[place[r.vec_id]], abs=1e-12) for r in found)
    assert neighbours.search_every_fiftieth(spark.createDataFrame([], VECTORS)).count() == 0


def test_visits_report_only_vectors_within_reach():
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((500, 8))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit[1:] @ unit[0]
    bound = np.sort(cosines)[-3]
    # Every vector stands at three places, and the query visits all of them.
    held = pa.table({"vec_id": np.tile(np.arange(500), 3), "embedding": [list(v) for v in vectors] * 3, "place": np.arange(1500) % 7})
    for least, reported in ((-2.0, 5), (bound, 3)):
        asking = pa.table({"query_id": [0], "embedding": [list(vectors[0])], "least": [least], "places": [list(range(9))]})
        found = neighbours.score_visits(asking, held, 5)
        assert found["vec_id"].to_pylist() == list(1 + np.argsort(-cosines)[:reported])
