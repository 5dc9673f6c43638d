"""Groups of texts whose word shingles overlap, by a size-aware join.

Two sets that reach the similarity share one of their first shingles in any
common order, and two of them if each takes one shingle more.  Small sets
enumerate their pairs of first shingles, which hardly ever meet by chance;
large sets, which have too many pairs, enter inverted lists of single
shingles.  A cost estimate from the corpus sets the boundary; sets just below
it do both, so a pair across the boundary meets too.

The common order puts shingles last that many texts share.  It rests on a
table of counters of fixed size, which makes lists shorter but never decides
what is found.

Only the groups matter here, so not all pairs of a group are compared: first
every set with the best connected one of each list, then only sets that are still
in different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from quarry.llm.components import connected_components
from quarry.llm.words import SPACED_WORDS, hashed_words, mix, shingle_hashes
from quarry.session import ensure_checkpoint_dir

#: Counters of shingles, whatever the corpus; a power of two.
COUNTERS = 1 << 21
#: Pieces in which tasks hand over their counters.
SEGMENTS = 32
#: Classes of shingles in which the sizes of two sets are compared before the sets themselves, at least.
PROFILE_BITS = 7
#: Bytes of text hashed at a time.
CHUNK_BYTES = 250_000
#: Entries of inverted lists that a task packs at a time.
ENTRIES = 300_000
#: Shingles of the corpus for each hash range of the inverted lists.
SLICE_SHINGLES = 500_000
#: Pairs of entries that a task holds at a time.
PAIRS = 1_000_000
#: Copies of a group's row for its members to meet.
SPREAD = 16
#: Bits of the table that keeps texts without a candidate from being read again.
FILTER_BITS = 1 << 22
#: Texts whose sets a task holds at a time when it reads them again.
TEXTS_AT_A_TIME = 500


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text; a shorter text is one shingle, one without words has none."""
    for _, hashes, bounds in hashed_words(texts, SPACED_WORDS, CHUNK_BYTES):
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield np.unique(shingle_hashes(hashes[a:b], min(width, b - a))) if b > a else hashes[:0]


def fingerprint(shingles: np.ndarray) -> int:
    """A signed 64-bit number of a whole set."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def profile(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each class, at most 255; large sets have a class for every few shingles."""
    bits = max(PROFILE_BITS, (len(shingles) // 8).bit_length())
    classes = (shingles >> np.uint64(64 - bits)).astype(np.int64)
    return np.bincount(classes, minlength=1 << bits).clip(0, 255).astype(np.uint8)


def profiles_allow(first: np.ndarray, second: np.ndarray, percent: int) -> bool:
    """False if the class sizes alone prove two sets too different."""
    if max(first.max(), second.max()) == 255:
        return True
    size = min(len(first), len(second))
    first, second = (p.reshape(size, -1).sum(axis=1, dtype=np.int64) for p in (first, second))
    common = int(np.minimum(first, second).sum())
    return 100 * common >= percent * (int(first.sum() + second.sum()) - common)


def needed_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of this size shares at least with any similar set."""
    return -(-sizes * percent // 100)


@dataclass(frozen=True)
class ShingleOrder:
    """Rank classes of shingles by their counters, and the size up to which sets enumerate pairs."""

    classes: np.ndarray
    boundary: int

    def sort(self, shingles: np.ndarray) -> np.ndarray:
        order = self.classes[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
        return shingles[np.lexsort((shingles, order))] if order.any() else shingles

    def keys(self, shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys under which a set meets all similar ones, and the place of each key's first shingle."""
        ordered, size = self.sort(shingles), len(shingles)
        spare = size - int(needed_overlap(size, percent))
        keys, places = [], []
        if size <= self.boundary and size - spare >= 2:
            a, b = np.triu_indices(spare + 2, 1)
            keys.append(mix(ordered[a] * np.uint64(3) + ordered[b]))
            places.append(a)
        # A similar set may be above the boundary, or too small to have pairs.
        if size * 100 >= self.boundary * percent or needed_overlap(needed_overlap(size, percent), percent) < 2:
            keys.append(ordered[: spare + 1])
            places.append(np.arange(spare + 1))
        return np.concatenate(keys), np.concatenate(places)


def choose_boundary(sizes: dict[int, int], list_length: float, percent: int) -> int:
    """The set size up to which pairs cost less than lists in which ``list_length`` sets meet."""
    best, cost, saved = 0, 0.0, 0.0
    for size in sorted(sizes):
        spare = size - int(needed_overlap(size, percent))
        pairs, lists = (spare + 2) * (spare + 1) / 2, (spare + 1) * max(1.0, list_length)
        cost += sizes[size] * (pairs - lists)
        if cost < saved:
            best, saved = size, cost
    return best


def _describe(width: int):
    """Sizes, fingerprints and profiles of all sets, and each task's counters."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column("_text"), width):
                n = len(shingles)
                rows.append((n, fingerprint(shingles) if n else None, profile(shingles).tobytes()))
                np.add.at(counters, (shingles % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
            if rows:
                sizes, prints, profiles = zip(*rows, strict=True)
                yield _rows(batch.column("_id"), sizes, prints, profiles, [None] * len(rows))
        parts = [p.tobytes() for p in np.split(counters, SEGMENTS)]
        nothing = [None] * SEGMENTS
        yield _rows(pa.array(nothing, pa.int64()), nothing, nothing, parts, list(range(SEGMENTS)))

    return describe


def _rows(ids, sizes, prints, data, segments) -> pa.RecordBatch:
    columns = [ids, pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(data, pa.binary()), pa.array(segments, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, ["_id", "size", "print", "data", "segment"])


def _add_counters(parts: pa.Table) -> pa.Table:
    total = np.zeros(COUNTERS // SEGMENTS, np.uint64)
    for part in parts["data"]:
        total += np.frombuffer(part.as_py(), np.uint32)
    return pa.table({"segment": parts["segment"][:1], "data": pa.array([total.tobytes()], pa.binary())})


def rank_classes(counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Classes of counters by how far they exceed the usual, and how many sets share a list of the others.

    Only the few large counters are computed with, so that the table isn't copied many times.
    """
    mean = float(np.median(counts))
    usual = mean + 6 * mean**0.5 + 8
    classes = np.zeros(len(counts), np.uint8)
    large = np.flatnonzero(counts > usual)
    classes[large] = (1 + 4 * np.log2(np.maximum(counts[large] - usual, 1))).clip(0, 255)
    n = len(counts) - len(large)
    if not n:
        return classes, 1.0
    # Counters of shingles that occur once vary as much as their mean; more says how many share a list.
    mean = (counts.sum() - counts[large].sum()) / n
    variance = (np.dot(counts, counts) - np.dot(counts[large], counts[large])) / n - mean**2
    return classes, float(max(variance, 0) / max(mean, 1e-9))


def _rank_counters(parts: pa.Table) -> pa.Table:
    """Rank classes of all counters, and how many sets share a list."""
    counts, size = np.zeros(COUNTERS), COUNTERS // SEGMENTS
    for segment, data in zip(parts["segment"].to_pylist(), parts["data"], strict=True):
        counts[segment * size : (segment + 1) * size] = np.frombuffer(data.as_py(), np.uint64)
    classes, length = rank_classes(counts)
    return pa.table({"classes": pa.array([classes.tobytes()], pa.binary()), "length": [length]})


def shingle_order(described: DataFrame, percent: int) -> ShingleOrder:
    """Learn the common order and the boundary; both come from tables of fixed size.

    A task ranks the counters, so that the driver gets a byte for each and not the counters.
    """
    parts = described.where("segment is not null").select("segment", "data")
    parts = parts.groupBy("segment").applyInArrow(_add_counters, "segment int, data binary")
    ranked = parts.groupBy().applyInArrow(_rank_counters, "classes binary, length double").first()
    if ranked:
        classes, length = np.frombuffer(ranked["classes"], np.uint8), ranked["length"]
    else:
        classes, length = np.zeros(COUNTERS, np.uint8), 0.0
    small = described.where("size > 0").groupBy("size").count().collect()
    return ShingleOrder(classes, choose_boundary({r["size"]: r["count"] for r in small}, length, percent))


_ENTRIES = "slice int, keys binary, prints binary, sizes binary, places binary"


def _enter(order: ShingleOrder, width: int, percent: int, slices: int):
    """All sets' keys, packed by hash range."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, count = [], 0
            seen: set[int] = set()
            for number, shingles in enumerate(shingle_sets(batch.column("_text"), width)):
                if len(shingles) and (own := fingerprint(shingles)) not in seen:
                    seen.add(own)
                    keys, places = order.keys(shingles, percent)
                    entries.append((keys, own, len(shingles), places))
                    count += len(keys)
                if entries and (count > ENTRIES or number == batch.num_rows - 1):
                    yield _packed(entries, slices)
                    entries, count = [], 0
            if entries:
                yield _packed(entries, slices)

    return enter


def _packed(entries: list, slices: int) -> pa.RecordBatch:
    lengths = [len(e[0]) for e in entries]
    keys = np.concatenate([e[0] for e in entries])
    prints = np.repeat(np.array([e[1] for e in entries], np.int64), lengths)
    sizes = np.repeat(np.array([e[2] for e in entries], np.uint32), lengths)
    places = np.concatenate([e[3] for e in entries]).astype(np.uint32)
    order = np.argsort(keys)
    bounds = np.searchsorted(keys[order], np.array([(k << 64) // slices for k in range(1, slices)], np.uint64))
    parts = np.split(order, bounds)
    chosen = [k for k, p in enumerate(parts) if len(p)]
    columns = [[c[parts[k]].tobytes() for k in chosen] for c in (keys, prints, sizes, places)]
    return pa.RecordBatch.from_arrays(
        [pa.array(chosen, pa.int32()), *[pa.array(c, pa.binary()) for c in columns]],
        ["slice", "keys", "prints", "sizes", "places"],
    )


def _shared_lists(entries: pa.Table) -> pa.Table:
    """Entries of those keys in one hash range that at least two different sets have."""
    kinds = {"keys": np.uint64, "prints": np.int64, "sizes": np.uint32, "places": np.uint32}
    keys, prints, sizes, places = (
        np.concatenate([np.frombuffer(v.as_py(), kind) for v in entries[name]]) for name, kind in kinds.items()
    )
    order = np.lexsort((prints, keys))
    keys, prints, sizes, places = (c[order] for c in (keys, prints, sizes, places))
    new_key = np.r_[True, keys[1:] != keys[:-1]]
    keep = new_key | np.r_[True, prints[1:] != prints[:-1]]
    keys, prints, sizes, places, new_key = (c[keep] for c in (keys, prints, sizes, places, new_key))
    run = np.cumsum(new_key) - 1
    shared = np.bincount(run)[run] > 1
    return pa.table(
        {
            "key": keys.view(np.int64)[shared],
            "print": prints[shared],
            "size": sizes[shared].astype(np.int64),
            "place": places[shared].astype(np.int64),
            "others": (np.bincount(run)[run] - 1)[shared],
        }
    )


def _first_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Each set with the best connected set of its size band in every list.

    Near copies of a text have shingles of their own, which no list holds; the
    text itself meets the others everywhere and links them all.
    """
    band = F.floor(F.log(F.col("size")) / F.log(F.lit(100 / percent)))
    met = lists.groupBy("print").agg(F.sum("others").alias("met"))
    banded = lists.select("key", "print", band.alias("band")).join(met, "print")
    best = banded.groupBy("key", "band").agg(F.max(F.struct("met", "print")).alias("m"))
    pairs = banded.join(best, ["key", "band"]).where(F.col("m.print") != F.col("print"))
    return pairs.select(F.least("print", "m.print").alias("a"), F.greatest("print", "m.print").alias("b")).distinct()


def _cross_pairs(percent: int):
    """Pairs of a list whose sets are in different groups, if sizes, places and profiles allow a link."""

    def cross(lists: pa.Table, profiles: pa.Table) -> pa.Table:
        if not len(lists):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        key, group, own, size, place = (lists[c].to_numpy() for c in ("key", "root", "print", "size", "place"))
        order = np.lexsort((own, group, key))
        key, group, own, size, place = (c[order] for c in (key, group, own, size, place))
        new = np.r_[True, key[1:] != key[:-1]]
        ends = np.r_[np.flatnonzero(new)[1:], len(key)][np.cumsum(new) - 1]
        new |= np.r_[True, group[1:] != group[:-1]]
        group_ends = np.r_[np.flatnonzero(new)[1:], len(key)][np.cumsum(new) - 1]
        counts, found = ends - group_ends, [np.empty((0, 2), np.int64)]
        part = np.cumsum(counts) // PAIRS
        for k in np.unique(part[counts > 0]):
            left = np.flatnonzero((part == k) & (counts > 0))
            n = counts[left]
            right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - group_ends[left], n)
            left = np.repeat(left, n)
            small, large = np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
            rest = np.minimum(size[left] - place[left], size[right] - place[right])
            fits = (small * 100 >= large * percent) & (rest * (100 + percent) >= (small + large) * percent)
            pairs = np.stack([own[left[fits]], own[right[fits]]], 1)
            pairs.sort(axis=1)
            found = [np.unique(np.concatenate([*found, pairs]), axis=0)]
        known = {p: np.frombuffer(d.as_py(), np.uint8) for p, d in zip(profiles["own"].to_pylist(), profiles["data"], strict=True)}
        kept = [(a, b) for a, b in found[0].tolist() if profiles_allow(known[a], known[b], percent)]
        return pa.table({"a": pa.array([a for a, _ in kept], pa.int64()), "b": pa.array([b for _, b in kept], pa.int64())})

    return cross


@F.arrow_udf(BooleanType())
def _profiles_allow(a: pa.Array, b: pa.Array, percent: pa.Array) -> pa.Array:
    first, second = ([np.frombuffer(p.as_py(), np.uint8) for p in c] for c in (a, b))
    return pa.array(list(map(profiles_allow, first, second, percent.to_pylist())), pa.bool_())


@F.arrow_udf(BooleanType())
def _similar(a: pa.Array, b: pa.Array, percent: pa.Array) -> pa.Array:
    out = []
    for first, second, least in zip(a, b, percent.to_pylist(), strict=True):
        first, second = (np.frombuffer(s.as_py(), np.uint64) for s in (first, second))
        common = len(np.intersect1d(first, second, assume_unique=True))
        out.append(100 * common >= least * (len(first) + len(second) - common))
    return pa.array(out, pa.bool_())


def _filter_place():
    return F.pmod(F.xxhash64("_id"), F.lit(FILTER_BITS)).cast("int")


def _sets_of_wanted(wanted: DataFrame, width: int):
    """Sets and fingerprints of all wanted rows and few others, told apart by a bit table of fixed size."""
    bits = np.zeros(FILTER_BITS, bool)
    bits[wanted.select(_filter_place().alias("p")).distinct().toArrow()["p"].to_numpy()] = True
    packed = np.packbits(bits)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy()
            chosen = np.flatnonzero(packed[at >> 3] >> (7 - (at & 7)) & 1)
            for start in range(0, len(chosen), TEXTS_AT_A_TIME):
                part = batch.take(pa.array(chosen[start : start + TEXTS_AT_A_TIME]))
                found = [(fingerprint(s), s.tobytes()) for s in shingle_sets(part.column("_text"), width)]
                prints, data = ([f[k] for f in found] for k in (0, 1))
                columns = [part.column("_id"), pa.array(prints, pa.int64()), pa.array(data, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["_id", "print", "set"])

    return sets


@dataclass(frozen=True)
class _Comparison:
    """Compares candidate pairs of fingerprints shingle by shingle."""

    rows: DataFrame
    sets: DataFrame
    width: int
    percent: int

    def links(self, pairs: DataFrame) -> DataFrame:
        least = F.lit(self.percent)
        a, b = (self.sets.select(F.col("print").alias(c), F.col("data").alias(f"data_{c}")) for c in "ab")
        pairs = pairs.join(a, "a").join(b, "b").where(_profiles_allow("data_a", "data_b", least)).select("a", "b")
        pairs = pairs.checkpoint()
        ends = pairs.select(F.explode(F.array("a", "b")).alias("print")).distinct()
        wanted = ends.join(self.sets.select("print", "_id"), "print").checkpoint()
        texts = self.rows.withColumn("place", _filter_place())
        found = texts.mapInArrow(_sets_of_wanted(wanted, self.width), "_id long, print long, set binary")
        # A text whose copies all have a null key still links others.
        same = (F.col("found.print") == F.col("wanted.print")) & F.col("found._id").eqNullSafe(F.col("wanted._id"))
        found = found.alias("found").join(wanted.alias("wanted"), same, "left_semi").dropDuplicates(["print"]).checkpoint()
        a, b = (found.select(F.col("print").alias(c), F.col("set").alias(f"set_{c}")) for c in "ab")
        return pairs.join(a, "a").join(b, "b").where(_similar("set_a", "set_b", least)).select("a", "b").checkpoint()


def _groups(links: DataFrame) -> DataFrame:
    return connected_components(links).select(F.col("node").alias("print"), "root")


def similar_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of texts joined by links of at least ``percent`` per cent Jaccard similarity.

    One row per document: the key, ``n_shingles`` (distinct runs of ``width``
    words) and ``component_id``, the smallest key that links reach from it.  The
    key must be an integer.  Words are separated by ASCII white space and
    compare without ASCII case; a text of fewer words is one shingle.  Null and
    empty texts link with nothing and are their own groups, as are rows with a
    null key and no partner.  Repeated rows come back as often as they are
    there.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    described = rows.mapInArrow(_describe(width), "_id long, size long, print long, data binary, segment int").checkpoint()
    order = shingle_order(described, percent)
    all_sets = described.where("segment is null")
    sets = all_sets.where("size > 0").groupBy("print").agg(F.min("_id").alias("_id"), F.any_value("data").alias("data")).checkpoint()
    slices = 1 + (all_sets.agg(F.sum("size")).first()[0] or 0) // SLICE_SHINGLES

    entries = rows.mapInArrow(_enter(order, width, percent, slices), _ENTRIES)
    lists = entries.groupBy("slice").applyInArrow(_shared_lists, "key long, print long, size long, place long, others long").checkpoint()
    comparison = _Comparison(rows, sets, width, percent)
    first = _first_pairs(lists, percent).checkpoint()
    links = comparison.links(first)

    grouped = lists.join(_groups(links), "print", "left").withColumn("root", F.coalesce("root", "print"))
    open_keys = grouped.groupBy("key").agg(F.min("root").alias("m"), F.max("root").alias("n")).where("m <> n").select("key")
    across = grouped.join(open_keys, "key").withColumn("slice", F.pmod("key", F.lit(slices))).checkpoint()
    ends = across.select(F.col("slice").alias("range"), F.col("print").alias("own")).distinct()
    profiles = ends.join(sets.select(F.col("print").alias("own"), "data"), "own")
    across = across.groupBy("slice").cogroup(profiles.groupBy("range")).applyInArrow(_cross_pairs(percent), "a long, b long").distinct()
    links = links.unionByName(comparison.links(across.join(first, ["a", "b"], "left_anti")))

    # A text or group may hold most rows, so they look it up in copies over which they spread.
    copies = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    member = all_sets.select("_id", "size", "print", F.pmod(F.xxhash64("_id"), F.lit(SPREAD)).cast("int").alias("copy"))
    member = member.join(_groups(links).withColumn("copy", copies), ["print", "copy"], "left").withColumn("root", F.coalesce("root", "print"))
    smallest = member.where("root is not null").groupBy("root").agg(F.min("_id").alias("least"), F.count(F.lit(1)).alias("n"))
    smallest = smallest.where("n > 1").drop("n").withColumn("copy", copies)
    # Texts without words have no fingerprint; they and single texts stand for themselves.
    return member.join(smallest, ["root", "copy"], "left").select(
        F.col("_id").cast(docs.schema[key].dataType).alias(key),
        F.col("size").alias("n_shingles"),
        F.coalesce("least", "_id").alias("component_id"),
    )
