"""Packing documents into training sequences by fitted length patterns.

The packing is decided on the histogram of lengths, which has at most as many
rows as a sequence has tokens, however many documents there are:

1. enumerate the patterns of up to three length classes that fill a sequence;
2. fit their repeat counts to the histogram by non-negative least squares;
3. round down and fill each repeated pattern with real lengths, its last
   document being the longest one that still fits;
4. put what is left into the tightest gaps, longest first.

Documents then find their places by their rank in the order of lengths.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import TokenIds, vocabulary_path
from quarry.operators.ordering import with_global_position
from quarry.session import ensure_checkpoint_dir

#: Length classes in which patterns are enumerated and fitted.
CLASSES = 256

_PIECES = pa.list_(
    pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
)


def token_pieces(text: Column, capacity: int, end_id: int = 1, tokenizer_path: str | None = None) -> Column:
    """Token ids of a text and an end token, cut after every ``capacity`` ids.

    An array with each piece's number, start, length and the CRC-32 of its
    little-endian unsigned 32-bit ids.  Null and empty texts are one end token.
    """
    path, end = vocabulary_path(tokenizer_path), int(end_id).to_bytes(4, "little")

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TokenIds(path)
        for texts in batches:
            rows = []
            for ids in encoder.encode(texts):
                ids += end
                rows.append(
                    [
                        {"piece": k, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                        for k, at in enumerate(range(0, len(ids), 4 * capacity))
                        for part in [ids[at : at + 4 * capacity]]
                    ]
                )
            yield pa.array(rows, _PIECES)

    return cut(text)


def least_squares_counts(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Non-negative x with the least ``|patterns @ x - wanted|``, by an active set.

    At most as many patterns as there are classes get a count above zero.
    """
    n = patterns.shape[1]
    x, active = np.zeros(n), np.zeros(n, bool)
    tolerance = 1e-9 * max(1.0, np.abs(wanted).max(initial=0)) * patterns.shape[0]
    for _ in range(3 * patterns.shape[0]):
        gain = patterns.T @ (wanted - patterns @ x)
        gain[active] = 0
        if n == 0 or gain.max() <= tolerance:
            break
        active[int(gain.argmax())] = True
        while active.any():
            chosen = np.flatnonzero(active)
            used = patterns[:, chosen]
            gram = used.T @ used
            gram[np.diag_indices_from(gram)] += 1e-9
            fit = np.linalg.solve(gram, used.T @ wanted)
            if fit.min() > 0:
                x[:] = 0
                x[chosen] = fit
                break
            low = fit <= 0
            step = (x[chosen][low] / np.maximum(x[chosen][low] - fit[low], 1e-300)).min()
            x[chosen] += step * (fit - x[chosen])
            active[chosen[low & (x[chosen] <= 1e-12 * max(1.0, x.max()))]] = False
            active[chosen[x[chosen] <= 0]] = False
            x[~active] = 0
    return x


def full_patterns(classes: int, present: np.ndarray) -> np.ndarray:
    """All sets of one to three present classes that add up to ``classes``, as rows (a >= b >= c)."""
    a, b = np.meshgrid(np.arange(classes + 1), np.arange(classes + 1), indexing="ij")
    c = classes - a - b
    rows = np.stack([a, b, c], -1)[(a >= b) & (b >= c) & (c >= 0) & (a > 0)]
    known = np.r_[True, present[1:]]
    return rows[known[rows].all(axis=1)]


@dataclass
class PackingPlan:
    """Places for all documents of a histogram of lengths.

    A run gives ``count`` documents of one length the same offset in
    neighbouring sequences.
    """

    capacity: int
    left: np.ndarray
    sequences: int = 0
    runs: list[tuple[int, int, int, int]] = field(default_factory=list)
    gaps: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def open(self, count: int) -> int:
        first, self.sequences = self.sequences, self.sequences + count
        return first

    def put(self, length: int, first: int, count: int, offset: int) -> None:
        self.runs.append((length, first, count, offset))
        self.left[length] -= count

    def keep_gap(self, first: int, count: int, gap: int) -> None:
        if gap and count:
            self.gaps.setdefault(gap, []).append((first, count))

    def longest(self, most: int, least: int = 1) -> int:
        """The longest length left from ``least`` to ``most``, or 0."""
        found = np.flatnonzero(self.left[least : most + 1]) if most >= least else []
        return least + int(found[-1]) if len(found) else 0

    def fill_pattern(self, parts: list[int], width: int, count: int) -> None:
        """Repeat a pattern of classes with the real lengths that are left."""
        while count > 0:
            lengths: list[int] = []
            for k, part in enumerate(parts):
                room = self.capacity - sum(lengths)
                last = k == len(parts) - 1 and k > 0
                chosen = self.longest(room if last else min(room, part * width), 1 if last else (part - 1) * width + 1)
                if not chosen:
                    return
                lengths.append(chosen)
            need = Counter(lengths)
            times = min(count, *(int(self.left[n]) // k for n, k in need.items()))
            if not times:
                lengths = lengths[:1]
                times = 1
            first, offset = self.open(times), 0
            for length in lengths:
                self.put(length, first, times, offset)
                offset += length
            self.keep_gap(first, times, self.capacity - offset)
            count -= times

    def fill_gaps(self) -> None:
        """Put all lengths left into the tightest gaps, longest first, opening sequences where none fits."""
        open_gaps = np.zeros(self.capacity + 1, np.int64)
        for gap, groups in self.gaps.items():
            open_gaps[gap] = len(groups)
        while length := self.longest(self.capacity):
            fitting = np.flatnonzero(open_gaps[length:])
            if len(fitting):
                gap = length + int(fitting[0])
                first, count = self.gaps[gap].pop()
                open_gaps[gap] -= 1
            else:
                gap = self.capacity
                count = -(-int(self.left[length]) // (gap // length))
                first = self.open(count)
            left = int(self.left[length])
            each = min(gap // length, left)
            used = min(count, left // each)
            for k in range(each):
                self.put(length, first, used, self.capacity - gap + k * length)
            for start, n, rest in ((first, used, gap - each * length), (first + used, count - used, gap)):
                if n and rest:
                    self.keep_gap(start, n, rest)
                    open_gaps[rest] += 1


def plan_packing(histogram: dict[int, int], capacity: int, classes: int = CLASSES) -> PackingPlan:
    """Decide on places for ``histogram[length]`` documents of every length up to ``capacity``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = PackingPlan(capacity, left)
    width = -(-capacity // classes)
    classes = capacity // width
    of_class = np.minimum(-(-np.arange(capacity + 1) // width), classes)
    wanted = np.bincount(of_class, weights=left, minlength=classes + 1)
    rows = full_patterns(classes, wanted > 0)
    patterns = np.zeros((classes + 1, len(rows)))
    for column in range(rows.shape[1]):
        np.add.at(patterns, (rows[:, column], np.arange(len(rows))), 1)
    counts = np.floor(least_squares_counts(patterns[1:], wanted[1:]) + 1e-6).astype(np.int64)
    for k in np.flatnonzero(counts):
        plan.fill_pattern([int(c) for c in rows[k] if c], width, int(counts[k]))
    plan.fill_gaps()
    return plan


def _places(plan: PackingPlan):
    """A function from ranks in the order of lengths (from 1) to sequences and offsets."""
    runs = np.array(plan.runs or [(0, 0, 0, 0)], np.int64)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    ends = np.cumsum(runs[:, 2])
    starts, firsts, offsets = ends - runs[:, 2], runs[:, 1], runs[:, 3]

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(positions: pa.Array) -> pa.Array:
        rank = positions.to_numpy(zero_copy_only=False).astype(np.int64) - 1
        run = np.searchsorted(ends, rank, side="right")
        return pa.StructArray.from_arrays(
            [pa.array(firsts[run] + rank - starts[run]), pa.array(offsets[run])], ["sequence_id", "offset"]
        )

    return place


def pack_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = 4096,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    One row per piece of a document: the key, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  Only documents
    longer than a sequence are cut.  The pieces of a sequence lie there
    without gaps from offset 0.  Null and empty texts are one end token; null
    or repeated keys and repeated rows are packed like any others; an empty
    table gives an empty result.  Only the histogram of lengths, ``capacity``
    rows at most, reaches the driver.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    cut = token_pieces(F.col(text), capacity, end_id, tokenizer_path)
    # The sort below reads its input twice; the texts are cut into tokens only once.
    pieces = docs.select(F.col(key), F.explode(cut).alias("p")).select(key, "p.*").checkpoint()
    ordered = with_global_position(pieces, [F.col(c) for c in ("length", "ids_crc32", key, "piece")], "_rank")
    histogram = {r["length"]: r["count"] for r in ordered.groupBy("length").count().collect()}
    place = _places(plan_packing(histogram, capacity))
    placed = ordered.withColumn("_place", place("_rank"))
    return placed.select(key, "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset")


def packing_share(packed: DataFrame, capacity: int) -> DataFrame:
    """One row: sequences used, tokens packed, and the share of the sequences' room that they fill."""
    return packed.agg(
        F.count_distinct("sequence_id").alias("sequences"), F.coalesce(F.sum("length"), F.lit(0)).alias("tokens")
    ).withColumn("filled", F.try_divide(F.col("tokens"), F.col("sequences") * capacity))


__all__ = ["pack_documents", "packing_share", "plan_packing", "token_pieces"]
