"""Log-probabilities of texts under an interpolated bigram model of the corpus.

P(w | u) = a(u) c(u w) / c(u)  +  b(u) c(w) / N  +  (1 - a(u) - b(u)) / (V + 1)

The weights depend on how often the context u was seen.  They are learned by
expectation-maximisation on a part of the learning texts that is deleted from
the counts meanwhile.

The counts of all words and word pairs are as large as the corpus, so they are
never gathered anywhere.  Texts form blocks of bounded size.  Each block asks
for the counts of its distinct words and pairs, in slices by hash range; each
range adds up what all blocks hold of it and answers them in the same order.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import hashed_words, mix
from quarry.session import ensure_checkpoint_dir

#: Bytes of text in a block, and of the words whose counts one range answers.
BLOCK_BYTES = 12_000_000
#: One learning text in so many serves to learn the weights.
FOLDS = 8
#: Context-frequency buckets: bucket k holds contexts seen 2**(k-1) to 2**k - 1 times, 0 unseen ones.
BUCKETS = 24
#: Steps in which probability ratios are counted for the weights, in powers of two.
STEP = 0.25
_STEPS = 256

_END = np.uint64(0x51ED270B9F2A6C35)
_ASIDE, _COUNTED, _DELETED = 0, 1, 2


def to_planes(values: np.ndarray) -> bytes:
    """Integers byte by byte, all lowest bytes first, so that equal high bytes compress away."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).reshape(-1)


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by an end, and the texts' bounds."""
    parts, bounds, total = [], [np.zeros(1, np.int64)], 0
    for _, hashes, at in hashed_words(texts):
        parts.append(np.insert(hashes, at[1:], _END))
        bounds.append(total + at[1:] + np.arange(1, len(at)))
        total += len(parts[-1])
    return np.concatenate([np.empty(0, np.uint64), *parts]), np.concatenate(bounds)


def _pairs(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text starts after an end."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = _END
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _range_bounds(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Bounds of the sorted keys' slices in ``ranges`` equal hash ranges."""
    tops = [(k << 64) // ranges for k in range(1, ranges)]
    return np.r_[0, np.searchsorted(keys, np.array(tops, np.uint64)), len(keys)]


def _ask(ranges: int, block: pa.Table) -> pa.Table:
    tokens, bounds = _tokens(block["_text"])
    number, role = block["_block"][0].as_py(), block["_role"][0].as_py()
    rows = []
    for order, keys in ((1, tokens), (2, _pairs(tokens, bounds))):
        keys, counts = np.unique(keys, return_counts=True)
        at = _range_bounds(keys, ranges)
        for k in np.flatnonzero(np.diff(at)):
            part = slice(at[k], at[k + 1])
            gaps = np.diff(keys[part], prepend=np.uint64(0))
            rows.append((order, int(k), number, role, to_planes(gaps), to_planes(counts[part].astype(np.uint32))))
    return pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _ASKED, strict=True)], schema=_ASKED)


_ASKED = pa.schema(
    [
        ("order", pa.int32()),
        ("slice", pa.int32()),
        ("_block", pa.int64()),
        ("_role", pa.int32()),
        ("keys", pa.binary()),
        ("counts", pa.binary()),
    ]
)
_ASKED_DDL = "order int, slice int, _block long, _role int, keys binary, counts binary"
_ANSWERED = pa.schema(
    [
        ("order", pa.int32()),
        ("slice", pa.int32()),
        ("_block", pa.int64()),
        ("_role", pa.int32()),
        ("counts", pa.binary()),
        ("deleted", pa.binary()),
        ("tokens", pa.int64()),
        ("types", pa.int64()),
        ("deleted_tokens", pa.int64()),
        ("kept_types", pa.int64()),
    ]
)
_ANSWERED_DDL = (
    "order int, slice int, _block long, _role int, counts binary, deleted binary, "
    "tokens long, types long, deleted_tokens long, kept_types long"
)


def _answer(asked: pa.Table) -> pa.Table:
    """Corpus counts of one hash range, in the order in which each block asked."""
    roles = asked["_role"].to_pylist()
    keys = [np.cumsum(from_planes(k.as_py(), "<u8")) for k in asked["keys"]]
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts, deleted = np.zeros(len(known)), np.zeros(len(known))
    ends = np.cumsum([len(k) for k in keys])
    places = np.split(place, ends[:-1])
    for role, at, own in zip(roles, places, asked["counts"], strict=True):
        if role != _ASIDE:
            own = from_planes(own.as_py(), "<u4")
            counts[at] += own
            if role == _DELETED:
                deleted[at] += own
    totals = [int(counts.sum()), int((counts > 0).sum()), int(deleted.sum()), int((counts > deleted).sum())]
    counts, deleted = counts.astype(np.uint64), deleted.astype(np.uint64)
    columns = [asked[c] for c in ("order", "slice", "_block", "_role")]
    columns.append(pa.array([to_planes(counts[at]) for at in places], pa.binary()))
    columns.append(pa.array([to_planes(deleted[at]) if r == _DELETED else b"" for r, at in zip(roles, places, strict=True)], pa.binary()))
    rest = [0] * (len(roles) - 1)
    columns += [pa.array([total, *rest], pa.int64()) for total in totals]
    return pa.Table.from_arrays(columns, schema=_ANSWERED)


@dataclass(frozen=True)
class Interpolation:
    """What scoring needs besides the counts: totals and a row of three weights for each bucket."""

    tokens: int
    types: int
    weights: np.ndarray


def _estimates(tokens: int, types: int, word, pair, context) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each token's context, and the pair's and the word's relative frequencies."""
    bucket = np.minimum(np.frexp(context)[1], BUCKETS - 1)
    return bucket, pair / np.maximum(context, 1), word / max(tokens, 1)


def _answered_counts(block: pa.Table, answers: pa.Table, column: str):
    """Counts of each token's word, pair and context."""
    tokens, bounds = _tokens(block["_text"])
    answers = answers.sort_by([("order", "ascending"), ("slice", "ascending")])
    orders, found = answers["order"].to_numpy(), answers[column]
    values = []
    for order, keys in ((1, tokens), (2, _pairs(tokens, bounds))):
        parts = [from_planes(found[int(k)].as_py(), "<u8") for k in np.flatnonzero(orders == order)]
        _, place = np.unique(keys, return_inverse=True)
        values.append(np.concatenate(parts)[place].astype(float))
    word, pair = values
    context = np.empty_like(word)
    context[1:] = word[:-1]
    context[bounds[:-1]] = word[bounds[1] - 1]
    return bounds, word, pair, context


def _ratio_steps(ratio: np.ndarray) -> np.ndarray:
    """Ratios to the even probability in steps of a power of two; 0 stands for none."""
    with np.errstate(divide="ignore"):
        steps = np.round(np.log2(ratio) / STEP)
    return np.where(ratio > 0, np.clip(steps + _STEPS // 4, 1, _STEPS - 1), 0).astype(np.int64)


def _deleted_evidence(tokens: int, types: int, block: pa.Table, answers: pa.Table) -> pa.Table:
    """How often the deleted texts show each context bucket with each pair of probability ratios."""
    _, word, pair, context = _answered_counts(block, answers, "counts")
    _, *own = _answered_counts(block, answers, "deleted")
    bucket, of_pair, of_word = _estimates(tokens, types, word - own[0], pair - own[1], context - own[2])
    cell = (bucket * _STEPS + _ratio_steps(of_pair * (types + 1))) * _STEPS + _ratio_steps(of_word * (types + 1))
    cell, n = np.unique(cell, return_counts=True)
    return pa.table({"cell": cell.astype(np.int64), "n": n.astype(np.int64)})


def learn_weights(cells: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Mixture weights (pair, word, even) of every bucket by expectation-maximisation."""
    bucket, steps = cells // _STEPS**2, np.stack([cells // _STEPS % _STEPS, cells % _STEPS], 1)
    ratios = np.where(steps > 0, 2.0 ** ((steps - _STEPS // 4) * STEP), 0)
    ratios = np.concatenate([ratios, np.ones((len(cells), 1))], axis=1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        shares = weights[bucket] * ratios
        shares *= (counts / shares.sum(axis=1))[:, None]
        # One observation of each kind beforehand keeps every weight above zero.
        expected = np.ones((BUCKETS, 3))
        np.add.at(expected, bucket, shares)
        weights = expected / expected.sum(axis=1, keepdims=True)
    return weights


def _score(model: Interpolation, key: str, block: pa.Table, answers: pa.Table) -> pa.Table:
    bounds, word, pair, context = _answered_counts(block, answers, "counts")
    bucket, of_pair, of_word = _estimates(model.tokens, model.types, word, pair, context)
    mixed = model.weights[bucket]
    mixed = mixed[:, 0] * of_pair + mixed[:, 1] * of_word + mixed[:, 2] / (model.types + 1)
    base = np.log10((word + 1) / (model.tokens + model.types + 1))
    starts = bounds[:-1]
    return pa.table(
        {
            key: block["_key"],
            "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(np.log10(mixed), starts),
        }
    )


def score_texts(
    docs: DataFrame, learning: Column, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score every text by a model of the rows where ``learning`` holds.

    Words are separated by ASCII white space and compare without ASCII case;
    every text ends with an end token, so null and empty texts have one token.
    Returns the key, ``n_tokens``, ``n_known`` (tokens seen in learning),
    ``train_tokens``, ``base_score`` (add-one unigram) and ``score``, both
    log10 probabilities of the whole text.  Each row is scored, repeated ones
    and those with null keys too; a null in ``learning`` counts as false.
    Without learning rows all words are equally likely.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    learning = F.coalesce(learning, F.lit(False))
    place = F.xxhash64(F.col(key), F.col(text))
    role = F.when(~learning, _ASIDE).when(F.pmod(place, F.lit(FOLDS)) == 0, _DELETED).otherwise(_COUNTED)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), role.alias("_role"), place.alias("_place"))
    sizes = rows.groupBy("_role").agg(F.sum(F.octet_length("_text") + 1).alias("n")).collect()
    blocks = {r["_role"]: -(-(r["n"] or 1) // block_bytes) for r in sizes}
    spread = functools.reduce(lambda c, r: c.when(F.col("_role") == r, blocks[r]), blocks, F.when(F.lit(False), 1))
    number = F.pmod(F.shiftright("_place", 8), F.coalesce(spread, F.lit(1))) * 3 + F.col("_role")
    rows = rows.withColumn("_block", number.cast("long")).drop("_place")

    ranges = max(1, sum(blocks.values()))
    asked = rows.groupBy("_block").applyInArrow(lambda block: _ask(ranges, block), _ASKED_DDL)
    answers = asked.groupBy("order", "slice").applyInArrow(_answer, _ANSWERED_DDL).checkpoint()
    names = ("tokens", "types", "deleted_tokens", "kept_types")
    total = answers.where("order = 1").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).first()

    kept_tokens, kept_types = total["tokens"] - total["deleted_tokens"], total["kept_types"]

    def answered(part: DataFrame, replies: DataFrame, function, ddl: str) -> DataFrame:
        return part.groupBy("_block").cogroup(replies.groupBy("_block")).applyInArrow(function, ddl)

    evidence = answered(
        rows.where(F.col("_role") == _DELETED),
        answers.where(F.col("_role") == _DELETED),
        lambda block, replies: _deleted_evidence(kept_tokens, kept_types, block, replies),
        "cell long, n long",
    )
    seen = evidence.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    weights = learn_weights(seen["cell"].to_numpy(np.int64), seen["n"].to_numpy(float))
    model = Interpolation(total["tokens"], total["types"], weights)
    kind = docs.schema[key].dataType.simpleString()
    scored = answered(
        rows,
        answers.select("order", "slice", "_block", "counts"),
        lambda block, replies: _score(model, key, block, replies),
        f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.withColumn("train_tokens", F.lit(total["tokens"]).cast("long"))
