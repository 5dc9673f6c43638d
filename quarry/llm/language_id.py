"""Language of a text from its character n-grams.

A multinomial logistic regression over hashed n-grams of up to three
characters, weighted by TF-IDF.  It learns one example at a time by following
the regularised leader, whose elastic-net penalty leaves most weights at zero,
and a temperature fitted on examples kept aside makes its scores probabilities.
Words are lower-cased runs of letters; all other characters only separate them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import mix

#: N-grams are hashed into this many slots.
SLOTS = 1 << 18
#: Characters looked at in one go; the working arrays take about 150 bytes for each.
CHUNK = 200_000
#: Brings TF-IDF values to about one, the scale on which learning rate and penalties are set.
_SCALE = 20.0

UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _text_runs(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Lower-cased texts in runs of about ``CHUNK`` characters, or of one longer text, and the number before them."""
    first, run, size = 0, [], 0
    for k, text in enumerate(texts):
        run.append((text.as_py() or "").lower())
        size += len(run[-1])
        if size >= CHUNK:
            yield first, run
            first, run, size = k + 1, [], 0
    yield first, run


def letter_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of letters of all texts: each letter's text, and the slots of the three n-grams around it."""
    for first, run in _text_runs(texts):
        points = np.frombuffer(("\0" + "\0".join(run) + "\0").encode("utf-32-le"), np.uint32)
        letter = _letters()[points]
        # Of neighbouring separators one is enough.
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        kept[0] = True
        symbols = np.where(letter, points, 0)[kept]
        ends = np.cumsum([len(t) + 1 for t in run])
        places, at = np.flatnonzero(letter), np.flatnonzero(symbols)
        for start in range(0, len(at), CHUNK):
            here = at[start : start + CHUNK]
            before, own, after = (symbols[here + k].astype(np.uint64) for k in (-1, 0, 1))
            pair = own << np.uint64(21) | after
            grams = np.stack([own, pair | np.uint64(1 << 62), before << np.uint64(42) | pair | np.uint64(1 << 63)], axis=1)
            text = first + np.searchsorted(ends, places[start : start + CHUNK], side="left")
            yield text, (mix(grams) % np.uint64(SLOTS)).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the slots that have any (``row`` is -1 for others), constants and temperature."""

    languages: list[str]
    row: np.ndarray
    weights: np.ndarray
    constants: np.ndarray
    temperature: float

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Letters of each text, and its margin for each language."""
        letters, sums = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(self.languages)))
        for text, slots in letter_grams(texts):
            letters += np.bincount(text, minlength=len(texts))
            rows = self.row[slots.ravel()]
            used = rows >= 0
            text, rows = np.repeat(text, slots.shape[1])[used], rows[used]
            for k in range(sums.shape[1]):
                sums[:, k] += np.bincount(text, self.weights[rows, k], len(texts))
        return letters, sums / np.maximum(3 * letters, 1)[:, None] + self.constants


def _softmax(margins: np.ndarray) -> np.ndarray:
    e = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    features: int,
    rate: float = 0.5,
    l1: float = 0.1,
    l2: float = 0.1,
    passes: int = 3,
    seed: int = 7,
) -> np.ndarray:
    """Sparse weights (features x classes) of a softmax regression on (indices, values) examples.

    Each feature keeps the sum of its gradients, corrected for steps taken, and
    the sum of their squares; its weight is the minimiser of the linearised
    loss so far plus ``l1`` and ``l2`` penalties, which is zero until the
    gradients outweigh ``l1``.
    """
    pull, squares = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for k in rng.permutation(len(examples)):
            index, value = examples[k]
            z, n = pull[index], squares[index]
            w = weights(z, n)
            error = _softmax(value @ w)
            error[labels[k]] -= 1
            slope = value[:, None] * error
            grown = n + slope**2
            pull[index] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[index] = grown
    return weights(pull, squares)


def best_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the margins under which the true labels are most likely.

    One label in n + 2 is taken to be wrong, so that n examples without an
    error don't make the scores certain.
    """
    target = np.full(margins.shape, 1 / (len(labels) + 2) / max(margins.shape[1] - 1, 1))
    target[np.arange(len(labels)), labels] = 1 - 1 / (len(labels) + 2)
    tries = np.exp(np.linspace(np.log(0.02), np.log(20), 200))
    losses = [-(target * np.log(_softmax(margins / t) + 1e-300)).sum() for t in tries]
    return float(tries[int(np.argmin(losses))])


def fit_languages(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit a model on labelled texts, four fifths for the weights and one for the temperature."""
    names, labels = np.unique(languages, return_inverse=True)
    examples: list[tuple[np.ndarray, np.ndarray]] = []
    slots, counts = [], []
    for text in texts:
        found = [s.ravel() for _, s in letter_grams(pa.array([text]))]
        own, n = np.unique(np.concatenate(found) if found else np.empty(0, np.int32), return_counts=True)
        slots.append(own)
        counts.append(n / max(n.sum(), 1))
    aside = np.arange(len(texts)) % 5 == 4
    learned = np.flatnonzero(~aside)
    seen = np.bincount(np.concatenate([slots[k] for k in learned] or [np.empty(0, np.int32)]), minlength=SLOTS)
    rarity = (np.log((1 + len(learned)) / (1 + seen)) + 1) * _SCALE
    for k in learned:
        # The last feature is the constant.
        examples.append((np.r_[slots[k], SLOTS], np.r_[counts[k] * rarity[slots[k]], 1.0]))
    weights = follow_the_leader(examples, labels[learned], len(names), SLOTS + 1)
    used = np.flatnonzero(weights[:SLOTS].any(axis=1))
    row = np.full(SLOTS, -1, np.int32)
    row[used] = np.arange(len(used))
    model = LanguageModel(names.tolist(), row, weights[used] * rarity[used, None], weights[SLOTS], 1.0)
    if not aside.any():
        return model
    _, margins = model.margins(pa.array([t for t, a in zip(texts, aside, strict=True) if a]))
    return LanguageModel(model.languages, row, model.weights, model.constants, best_temperature(margins, labels[aside]))


def learn_languages(
    docs: DataFrame,
    learning: Column,
    rows: int = 1000,
    characters: int = 1000,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Learn the languages of the rows that meet ``learning``, a condition on the key and language.

    Of each language at most ``rows`` texts are used, chosen by a hash of their
    key, and of each text ``characters`` characters from a place that the key
    decides, so the model also knows short texts.  Rows without a language or a
    letter are left out.
    """
    order = Window.partitionBy("_lang").orderBy("_hash", "_key")
    known = docs.where(learning & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    chosen = (
        known.select(F.col(lang).alias("_lang"), F.col(key).alias("_key"), F.xxhash64(key).alias("_hash"))
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= rows)
        .select("_lang", "_key")
        .distinct()
    )
    room = F.greatest(F.length(text) - characters + 1, F.lit(1))
    part = F.substring(F.col(text), (F.pmod(F.xxhash64(key, F.lit("place")), room) + 1).cast("int"), F.lit(characters))
    found = (
        known.select(F.col(lang).alias("_lang"), F.col(key).alias("_key"), part.alias("_part"))
        # ``rows`` keys for each language, whatever the table's size.
        .join(F.broadcast(chosen), ["_lang", "_key"])
        .groupBy("_lang", "_key")
        .agg(F.min("_part").alias("_part"))
    )
    sample = sorted((r["_key"], r["_lang"], r["_part"]) for r in found.collect())
    return fit_languages([r[2] for r in sample], [r[1] for r in sample])


def language_of(model: LanguageModel) -> Callable[[Column], Column]:
    """A function from whole texts to ``lang`` and ``score``, the probability of that language.

    Null texts and those without a letter have the language ``und`` and a
    score of 0, as have all texts under a model that learned no language.
    """

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for texts in batches:
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if model.languages:
                letters, margins = model.margins(texts)
                chance = _softmax(margins / model.temperature)
                best = np.where(letters > 0, chance.argmax(axis=1), best)
                score = np.where(letters > 0, chance.max(axis=1), 0.0)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    return predict
