"""How far the word use of a language's sources lies apart, in exact arithmetic.

A term's share in a source is smoothed, so a term that a source lacks has a
share that depends on the source alone.  The divergence of two sources is then
what it would be if neither held a term, corrected for the terms that one of
them holds and again for those that both hold.  For the last part, each term is
a path of its sources and shares, in order of source.  Equal paths count once,
with a multiplicity, and paths that begin alike share the nodes of a prefix
tree: each node is compared once with each of its ancestors, however many terms
run through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import byte_class, mix, word_runs
from quarry.session import fresh_folder

#: Words are runs of ASCII letters and non-ASCII characters.
LETTER_WORDS = byte_class((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Shares are whole numbers of this part of one.
UNIT = 1_000_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences (``n``) and documents (``docs``) of each term per language and source, for runs of whole texts."""
    for batch in batches:
        lang, source = batch.column("lang"), batch.column("source")
        codes = [c.dictionary_encode().indices.to_numpy().astype(np.int64) for c in (lang, source)]
        _, first, group = np.unique(codes[0] * (batch.num_rows + 1) + codes[1], return_index=True, return_inverse=True)
        # Rows of a group are known by the first of them.
        group = first[group].astype(np.uint64)
        for run in word_runs(batch.column("text"), LETTER_WORDS):
            text = np.repeat(np.arange(len(run.bounds) - 1, dtype=np.uint64), np.diff(run.bounds))
            _, word, count = np.unique(mix(run.hashes + mix(text)), return_index=True, return_counts=True)
            owner = group[run.first + text[word].astype(np.int64)]
            _, first, entry = np.unique(mix(run.hashes[word] + mix(owner)), return_index=True, return_inverse=True)
            n = np.zeros(len(first), np.int64)
            np.add.at(n, entry, count)
            data = _LOWER[run.data].tobytes()
            spans = zip(run.starts[word[first]].tolist(), run.ends[word[first]].tolist(), strict=True)
            rows = pa.array(owner[first].astype(np.int64))
            columns = {
                "lang": lang.take(rows),
                "source": source.take(rows),
                "term": pa.array([data[a:b].decode() for a, b in spans], pa.string()),
                "n": pa.array(n),
                "docs": pa.array(np.bincount(entry, minlength=len(first)).astype(np.int64)),
            }
            yield pa.RecordBatch.from_pydict(columns)


def prefix_tree(bounds: np.ndarray, items: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of the tree of sorted paths: their parent (-1 for none), item and multiplicity.

    Path ``i`` is ``items[bounds[i]:bounds[i + 1]]``, each item a row of
    numbers, and occurs ``times[i]`` times.  All nodes of a depth are made at
    once: a path begins a new one where it departs from the path before it.
    """
    length = np.diff(bounds)
    node = np.full(len(length), -1)
    paths = np.flatnonzero(length)
    parents, places, counts, made = [], [], [], 0
    for depth in range(length.max(initial=0)):
        paths = paths[length[paths] > depth]
        at, above = bounds[paths] + depth, node[paths]
        new = np.ones(len(paths), bool)
        new[1:] = (above[1:] != above[:-1]) | (items[at[1:]] != items[at[:-1]]).any(axis=1)
        node[paths] = made + np.cumsum(new) - 1
        parents.append(above[new])
        places.append(at[new])
        counts.append(np.add.reduceat(times[paths], np.flatnonzero(new)))
        made += int(new.sum())
    if not made:
        return np.empty(0, int), items[:0], times[:0]
    return np.concatenate(parents), items[np.concatenate(places)], np.concatenate(counts)


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def shared_corrections(parent: np.ndarray, items: np.ndarray, times: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Compare each node with its ancestors, nearest first.

    An item is (source, share, share without the term).  Yields arrays of two
    sources and the correction of the divergence of the first from the second.
    """
    node, above = np.arange(len(parent)), parent
    while len(node := node[above >= 0]):
        above = above[above >= 0]
        (a, pa_, za), (b, pb, zb), m = items[above].T, items[node].T, times[node]
        yield a, b, m * (_excess(pa_, pb) - _excess(pa_, zb) - _excess(za, pb) + _excess(za, zb))
        yield b, a, m * (_excess(pb, pa_) - _excess(pb, za) - _excess(zb, pa_) + _excess(zb, za))
        above = parent[above]


def _added(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of the values of each."""
    keys, back = np.unique(keys, return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, back, values)
    return keys, total


def _compare_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for terms that two sources share, added up per pair; each batch of sorted paths is a tree per language."""
    for batch in batches:
        lang, path = batch.column("lang"), batch.column("path")
        times = batch.column("times").to_numpy()
        bounds = path.offsets.to_numpy().astype(np.int64)
        items = np.stack([path.values.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)], axis=1)
        codes = lang.dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]]) if len(codes) else []
        for start, end in zip(starts, [*starts[1:], len(codes)], strict=True):
            tree = prefix_tree(bounds[start : end + 1], items, times[start:end])
            # Added up as they come: together, the corrections take many times the memory of the tree.
            pairs, total = np.empty(0, np.int64), np.empty(0, np.int64)
            for a, b, value in shared_corrections(*tree):
                pairs, total = _added(np.r_[pairs, a << 32 | b], np.r_[total, value])
            if not len(pairs):
                continue
            columns = [lang.take(pa.array(np.full(len(pairs), start))), pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])


def _share(count: str, total: str) -> Column:
    """1 + floor(UNIT * (count + 1) / total), as a decimal so that no count overflows."""
    return F.expr(f"1L + (CAST({UNIT} AS DECIMAL(10, 0)) * ({count} + 1) DIV {total})")


def _apart(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV {q})"


def source_differences(
    docs: DataFrame, least_docs: int = 3, top_terms: int = 200, lang: str = "lang", source: str = "source", text: str = "text"
) -> DataFrame:
    """Divergence of each source from the others of its language, and the terms that stand out in it.

    A language's terms are the words in at least ``least_docs`` of its texts.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: the
    part ``pair`` ranks all other sources of the language, the part ``term`` the
    ``top_terms`` terms that are most over-represented against the whole
    language.  Nulls count as empty text, repeated rows each time.  Sources
    without terms are compared too; a language without any gives values of 0.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "divergence")
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    (
        counts.groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("held"))
        .where(F.col("docs") >= least_docs)
        .drop("docs")
        .write.parquet(f"{folder}/terms")
    )
    terms = spark.read.parquet(f"{folder}/terms")
    held = terms.select("lang", "term", "total", F.inline("held"))

    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("total").alias("lang_n"))
    sizes = held.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    numbered = F.row_number().over(Window.partitionBy("lang").orderBy("source"))
    (
        docs.select("lang", "source")
        .distinct()
        .join(sizes, ["lang", "source"], "left")
        .join(kept, "lang", "left")
        .fillna(0, ["source_n"])
        .withColumn("no", numbered)
        .withColumn("absent", F.when(F.col("v") > 0, _share("0", "(source_n + v)")))
        .write.parquet(f"{folder}/groups")
    )
    groups = spark.read.parquet(f"{folder}/groups")
    shares = held.join(groups, ["lang", "source"]).withColumn("p", _share("n", "(source_n + v)"))

    order = [F.desc("value"), F.asc("item")]
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))
    standing_out = (
        shares.withColumn("q", _share("total", "(lang_n + v)"))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_apart("p", "q")).alias("value"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= top_terms)
    )

    # Neither source holds a term; every pair of sources is a row of the result.
    other = groups.select("lang", F.col("no").alias("b"), F.col("absent").alias("other"))
    pairs = groups.withColumnRenamed("no", "a").join(other, "lang").where("a <> b")
    neither = pairs.select("lang", "a", "b", F.expr(f"coalesce(v * {_apart('absent', 'other')}, 0L)").alias("value"))
    # One of them does: terms with the same share differ in nothing, so they count together.
    single = shares.groupBy("lang", F.col("no").alias("a"), "p", "absent").agg(F.count(F.lit(1)).alias("times")).join(other, "lang").where("a <> b")
    forth = f"times * ({_apart('p', 'other')} - {_apart('absent', 'other')})"
    back = f"times * ({_apart('other', 'p')} - {_apart('other', 'absent')})"
    one = single.groupBy("lang", "a", "b").agg(F.expr(f"sum({forth})").alias("forth"), F.expr(f"sum({back})").alias("back"))
    one = one.select("lang", F.inline(F.expr("array(struct(a, b, forth AS value), struct(b AS a, a AS b, back AS value))")))
    # Both do.
    paths = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("no", "p", "absent"))).alias("path"))
    paths = paths.groupBy("lang", "path").agg(F.count(F.lit(1)).alias("times"))
    both = (
        paths.repartitionByRange("lang", "path")
        .sortWithinPartitions("lang", "path")
        .mapInArrow(_compare_paths, "lang string, a long, b long, value long")
    )
    names = groups.select("lang", "source", "no")
    compared = (
        neither.unionByName(one)
        .unionByName(both)
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"))
        .join(names.withColumnRenamed("no", "a"), ["lang", "a"])
        .join(names.select("lang", F.col("source").alias("item"), F.col("no").alias("b")), ["lang", "b"])
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
        .withColumn("rank", rank)
    )
    return compared.unionByName(standing_out)
