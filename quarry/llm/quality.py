"""Text quality by compression with dictionaries of good and of bad text.

A text compresses better with a dictionary of its own kind.  Every text is
compressed block by block with both dictionaries; the normalised difference of
the two sizes, next to how far the text compresses at all, becomes a calibrated
score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.learning import fit_logistic, labelled_texts

#: Bytes compressed at a time, short enough for the dictionary to matter throughout a long text.
BLOCK_BYTES = 1000
DICTIONARY_BYTES = 112_640


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the calibration; without labels of both kinds only a constant score."""

    bad: bytes
    good: bytes
    weights: np.ndarray
    constant: float | None = None


def _dictionary(fragments: list[str]) -> bytes:
    samples = [f.encode() for f in fragments if f]
    size = min(DICTIONARY_BYTES, max(1000, sum(map(len, samples)) // 3))
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they are the dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _compressed_sizes(bad: bytes, good: bytes):
    """A function from a text's bytes to its compressed sizes under both dictionaries."""
    tools = [
        zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_checksum=False
        )
        for d in (bad, good)
    ]

    def sizes(data: bytes) -> tuple[int, int]:
        blocks = [data[k : k + BLOCK_BYTES] for k in range(0, len(data), BLOCK_BYTES)]
        return tuple(sum(len(tool.compress(b)) for b in blocks) for tool in tools)

    return sizes


def compression_features(bad: bytes, good: bytes) -> Column:
    """A function from texts to the normalised size difference and the compressed share; null if empty."""

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes = _compressed_sizes(bad, good)
        for texts in batches:
            rows = []
            for text in texts:
                data = (text.as_py() or "").encode()
                if data:
                    with_bad, with_good = sizes(data)
                    difference = (with_bad - with_good) / max(with_bad, with_good)
                    rows.append([difference, min(with_bad, with_good) / len(data)])
                else:
                    rows.append(None)
            yield pa.array(rows, pa.list_(pa.float64()))

    return features


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    learning: Column,
    label: str = "quality",
    rows: int = 10_000,
    key: str = "doc_id",
    text: str = "text",
    characters: int = 2000,
) -> QualityModel:
    """Learn from at most ``rows`` labelled texts: one half fills the dictionaries, the other calibrates.

    A dictionary is small, so each text of the first half gives it
    ``characters`` characters in a row, from a place that its key decides.  Texts
    of the other half are measured as a whole.
    """
    sample = labelled_texts(docs, labels, label, learning, rows, key, text)
    sample = sample.withColumn("_half", F.pmod(F.xxhash64("_key", F.lit("half")), F.lit(2)))
    room = F.greatest(F.length("_text") - characters + 1, F.lit(1))
    start = (F.pmod(F.xxhash64("_key"), room) + 1).cast("int")
    fragment = F.substring("_text", start, F.lit(characters))
    parts = sample.where("_half = 0").select("_key", "_label", fragment.alias("f")).collect()
    parts.sort(key=lambda r: r["_key"])
    kinds = [[r["f"] for r in parts if r["_label"] == k] for k in (0, 1)]
    nothing = np.zeros(3)
    if not all(any(k) for k in kinds):
        share = len(kinds[1]) / len(parts) if parts else 0.5
        return QualityModel(b"", b"", nothing, share)
    bad, good = map(_dictionary, kinds)
    measured = sample.where("_half = 1").select("_label", compression_features(bad, good)("_text").alias("f"))
    rows_ = [(r["_label"], *r["f"]) for r in measured.collect() if r["f"]]
    table = np.array(sorted(rows_), float).reshape(-1, 3)
    if len(set(table[:, 0])) < 2:
        return QualityModel(b"", b"", nothing, len(kinds[1]) / len(parts))
    return QualityModel(bad, good, fit_logistic(table[:, 1:], table[:, 0], ridge=1e-4))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score``, how likely a text is a good one, and ``predicted``, whether that reaches ``threshold``.

    Whole texts are read.  Null and empty texts have nothing to keep and score
    0.  A model without labels of both kinds gives all others the share of
    good ones among its labels, or 0.5.
    """
    if model.constant is None:
        first, second, constant = map(float, model.weights)
        found = docs.withColumn("_f", compression_features(model.bad, model.good)(F.col(text)))
        margin = F.col("_f")[0] * first + F.col("_f")[1] * second + constant
        score = F.coalesce(1 / (1 + F.exp(-margin)), F.lit(0.0))
    else:
        found = docs.withColumn("_f", F.lit(None))
        score = F.when(F.length(text) > 0, F.lit(float(model.constant))).otherwise(0.0)
    return found.withColumn("score", score).withColumn("predicted", (F.col("score") >= threshold).cast("int")).drop("_f")
