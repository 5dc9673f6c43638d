"""Language identification on invented languages: held-out accuracy, and margins against a plain sum."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import language_id
from quarry.llm.language_id import best_temperature, fit_languages, language_of, learn_languages, letter_grams

SCHEMA = "doc_id long, text string, lang string, score string, found int"
LETTERS = {"aa": "aeioubcd", "bb": "aeiouxyz", "ж": "абвгдежз", None: "aeiou"}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 8))).capitalize() for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    langs = rng.choices(list(LETTERS), [8, 2, 1, 1], k=500)
    made_up = [(k, f"12, {sentence(rng, lang, rng.choice([4, 9, 90]))}!", lang, None, None) for k, lang in enumerate(langs)]
    odd = [(600, None, "aa", None, None), (601, "", "bb", None, None), (602, "12 - 3!", "aa", None, None)]
    odd += [(603, sentence(rng, "bb", 50_000), "bb", None, None), (None, sentence(rng, "ж", 9), "ж", None, None)]
    return made_up + odd + made_up[:3]


def test_unseen_texts_get_their_language(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    model = learn_languages(docs, F.col("doc_id") % 4 != 2, rows=60)
    assert model.languages == ["aa", "bb", "ж"] and (model.row < 0).mean() > 0.9
    found = docs.select("*", language_of(model)(F.col("text")).alias("p")).select("doc_id", "lang", "text", "p.*").collect()
    assert len(found) == len(rows) and all(0 <= r[4] <= 1 for r in found)
    unseen = [r for r in found if r.doc_id and r.doc_id % 4 == 2 and r.doc_id < 600 and r[1]]
    assert np.mean([r[1] == r[3] for r in unseen]) > 0.97
    special = {r[0]: (r[3], r[4] > 0.5) for r in found if r[0] is None or r[0] >= 600}
    und = ("und", False)
    assert special == {600: und, 601: und, 602: und, 603: ("bb", True), None: ("ж", True)}


def test_without_examples_everything_is_undetermined(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    predict = language_of(learn_languages(docs, F.lit(False)))
    assert docs.select(predict(F.col("text")).alias("p")).distinct().collect() == [(("und", 0.0),)]
    assert docs.where("false").select(predict(F.col("text"))).count() == 0


def test_margins_do_not_depend_on_batches(rows, monkeypatch):
    texts = [r[1] for r in rows if r[0] != 603]
    known = [(r[1], r[2]) for r in rows[:400] if r[2]]
    model = fit_languages(*zip(*known, strict=True))
    letters, margins = model.margins(pa.array(texts))
    assert letters.tolist() == [sum(map(str.isalpha, (t or "").lower())) for t in texts]
    monkeypatch.setattr(language_id, "CHUNK", 37)
    for k in range(0, len(texts), 50):
        alone = model.margins(pa.array([texts[k]], pa.string()))
        assert alone[0][0] == letters[k] and np.allclose(alone[1][0], margins[k])


def test_grams_are_those_of_separate_words():
    def grams(*texts):
        found = [(int(t), tuple(s)) for text, slots in letter_grams(pa.array(texts)) for t, s in zip(text, slots.tolist(), strict=True)]
        return [[s for t, s in found if t == k] for k in range(len(texts))]

    whole, first, second, again = grams("Abé, 7 dab", "abé", "DAB", None)
    assert whole == first + second and again == []
    assert first[0][0] == second[1][0] and first[0][1] == second[1][1] and first[0][2] != second[1][2]


def test_temperature_softens_overconfident_margins():
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 3, 4000)
    margins = np.eye(3)[np.where(rng.random(4000) < 0.8, labels, rng.integers(0, 3, 4000))]
    chance = np.exp(1 / best_temperature(margins, labels))
    assert abs(chance / (chance + 2) - 0.867) < 0.02
