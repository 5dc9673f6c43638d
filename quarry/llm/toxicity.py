"""Toxic texts by the words in them, fair to texts that merely mention a group.

A logistic regression on the presence of words.  While it learns, the terms of
each identity group are swapped for one another in the labelled texts, and
every change of the score that a swap causes is penalised.  A term that the
toxic texts happen to mention more often thus gains no weight of its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quarry.llm.learning import fit_logistic, labelled_texts, margins, sigmoid
from quarry.llm.words import ALNUM_WORDS, hashed_words

#: Terms that may stand for one another; the first of each group mentions no particular one.
IDENTITY_GROUPS = (
    ("people", "women", "men", "girls", "boys", "gays", "lesbians", "transgender"),
    ("people", "christians", "jews", "muslims", "hindus", "buddhists", "atheists"),
    ("people", "africans", "americans", "arabs", "asians", "europeans", "immigrants", "refugees"),
    ("menschen", "frauen", "männer", "christen", "juden", "muslime", "ausländer", "flüchtlinge"),
    ("personnes", "femmes", "hommes", "chrétiens", "juifs", "musulmans", "étrangers", "réfugiés"),
    ("personas", "mujeres", "hombres", "cristianos", "judíos", "musulmanes", "extranjeros", "refugiados"),
)


def word_hash(word: str) -> int:
    """The hash of a single word as texts are hashed."""
    ((_, hashes, _),) = hashed_words(pa.array([word]), ALNUM_WORDS)
    return int(hashes[0])


@F.arrow_udf(BinaryType())
def distinct_words(texts: pa.Array) -> pa.Array:
    """Sorted hashes of each text's distinct words, 8 bytes each."""
    rows = []
    for _, hashes, bounds in hashed_words(texts, ALNUM_WORDS):
        rows += [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(rows, pa.binary())


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the words with a weight, ascending, their weights, and the constant."""

    words: np.ndarray
    weights: np.ndarray
    constant: float


def telling_words(texts: list[np.ndarray], labels: np.ndarray, most: int, deviation: float) -> np.ndarray:
    """Words whose share of texts differs between the labels by ``deviation`` standard errors, the ``most`` clearest."""
    words, total = np.unique(np.concatenate(texts), return_counts=True)
    toxic, clean = labels.sum(), len(labels) - labels.sum()
    marked = [t for t, label in zip(texts, labels, strict=True) if label]
    found, counts = np.unique(np.concatenate(marked), return_counts=True)
    among = np.zeros(len(words))
    among[np.searchsorted(words, found)] = counts
    share = total / len(texts)
    error = np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean)) + 1e-12
    apart = np.abs(among / toxic - (total - among) / clean) / error
    chosen = np.flatnonzero((apart >= deviation) & (total >= 2))
    return words[chosen[np.argsort(-apart[chosen], kind="stable")[:most]]]


def swap_penalty(present: np.ndarray, words: np.ndarray, groups: list[list[int]], strength: float) -> np.ndarray:
    """The mean squared score change over all swaps of one identity term, as a matrix of a quadratic form."""
    penalty = np.zeros((len(words), len(words)))
    place = {int(w): k for k, w in enumerate(words)}
    for group in groups:
        columns = [place[w] for w in group]
        for a in columns:
            texts = float(present[:, a].sum())
            for b in columns:
                if a != b and texts:
                    share = strength * texts / len(present)
                    penalty[a, a] += share
                    penalty[b, b] += share
                    penalty[a, b] -= share
                    penalty[b, a] -= share
    return penalty


def fit_toxicity(
    texts: list[np.ndarray],
    labels: np.ndarray,
    identity_groups=IDENTITY_GROUPS,
    strength: float = 10.0,
    most_words: int = 1000,
    deviation: float = 5.0,
) -> ToxicityModel:
    """Learn from the word hashes of labelled texts; copies count once."""
    prints = [(sha256(t).digest(), int(y)) for t, y in zip(texts, labels, strict=True)]
    first = {p: k for k, p in reversed(list(enumerate(prints)))}
    texts, labels = [texts[k] for k in sorted(first.values())], labels[sorted(first.values())].astype(float)
    nothing = np.empty(0)
    if not len(texts) or labels.min() == labels.max():
        sure = 500.0 if len(texts) and labels.max() else -500.0
        return ToxicityModel(nothing.astype(np.uint64), nothing, sure)
    groups = [[word_hash(w) for w in g] for g in identity_groups]
    terms = np.array([w for g in groups for w in g], np.uint64)
    words = np.union1d(telling_words(texts, labels, most_words, deviation), terms)
    present = np.zeros((len(texts), len(words)), np.uint8)
    for k, text in enumerate(texts):
        place = np.minimum(np.searchsorted(words, text), len(words) - 1)
        present[k, place[words[place] == text]] = 1
    penalty = swap_penalty(present, words, groups, strength)
    fitted = fit_logistic(present, labels, ridge=1e-3, balanced=True, penalty=penalty)
    # The fit gave both labels the same weight; one more on its margins restores their real shares.
    margin = margins(present, fitted)
    slope, shift = fit_logistic(margin[:, None], labels, ridge=1e-4)
    return ToxicityModel(words, slope * fitted[:-1], float(slope * fitted[-1] + shift))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learning: Column,
    label: str = "toxic",
    rows: int = 12_000,
    key: str = "doc_id",
    text: str = "text",
    identity_groups=IDENTITY_GROUPS,
    most_words: int = 1000,
) -> ToxicityModel:
    """Learn from at most ``rows`` labelled texts, in one task, so that the driver only gets the model.

    Besides the identity terms, the ``most_words`` words that tell the labels
    apart most clearly in these texts get a weight.
    """

    def fit(found: pa.Table) -> pa.Table:
        found = found.sort_by("_key")
        texts = [np.frombuffer(w.as_py(), np.uint64) for w in found["words"]]
        model = fit_toxicity(texts, found["_label"].to_numpy(), identity_groups, most_words=most_words)
        return pa.table({"words": [model.words.tobytes()], "weights": [model.weights.tobytes()], "constant": [model.constant]})

    sample = labelled_texts(docs, labels, label, learning, rows, key, text)
    found = sample.select("_key", "_label", distinct_words("_text").alias("words"))
    model = found.groupBy().applyInArrow(fit, "words binary, weights binary, constant double").first()
    if model is None:
        return fit_toxicity([], np.empty(0), identity_groups)
    return ToxicityModel(np.frombuffer(model["words"], np.uint64), np.frombuffer(model["weights"]), model["constant"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score``, how likely a text is toxic, and ``predicted``, whether that reaches ``threshold``.

    Whole texts are read; each distinct word counts once.  Null and empty texts
    get the score of a text without telling words.  A model that saw labels of
    one kind only answers with that kind, one without labels with 0.
    """
    words, weights, constant = model.words, model.weights, model.constant

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [np.empty(0)]
        for _, hashes, bounds in hashed_words(texts, ALNUM_WORDS):
            margin = np.full(len(bounds) - 1, constant)
            if len(words):
                place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                known = np.flatnonzero(words[place] == hashes)
                owner = np.searchsorted(bounds, known, side="right") - 1
                pairs = np.unique(owner * len(words) + place[known])
                margin += np.bincount(pairs // len(words), weights=weights[pairs % len(words)], minlength=len(margin))
            parts.append(sigmoid(margin))
        return pa.array(np.concatenate(parts))

    return docs.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
