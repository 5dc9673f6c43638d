"""Finding benchmark passages in documents with a stored positional index.

The index is a table of postings: for every run of documents and every term,
the places at which the term stands.  A benchmark window starts from the
postings of its rarest term, keeps those places near which its second rarest
term stands, and then compares the places of all its terms, shifted by their
offsets in the window.  All of this is joins on terms, so neither the corpus nor
the benchmark has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import ALNUM_WORDS, hashed_words
from quarry.session import fresh_folder

#: Bits of the filter of terms worth indexing: 4 MB, whatever the number of terms.
FILTER_BITS = 1 << 25
#: Bits in one row of Spark's bitmap aggregates.
_BITMAP_BITS = 1 << 15
#: A place is the number of a text in its run, and the number of a word in the text.
_WORD_BITS = 32

Batches = Iterator[pa.RecordBatch]


def _cut_windows(width: int) -> Callable[[Batches], Batches]:
    """All runs of ``width`` words of each item; a shorter text is one window, one without words none."""

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            for first, hashes, bounds in hashed_words(batch.column(1), ALNUM_WORDS):
                for k, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    if size := min(width, end - start):
                        found = np.lib.stride_tricks.sliding_window_view(hashes[start:end].view(np.int64), size)
                        ends = pa.array(np.arange(len(found) + 1) * size, pa.int32())
                        names = pa.array([batch.column(0)[first + k].as_py()] * len(found), pa.string())
                        yield pa.RecordBatch.from_arrays([names, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], ["item", "terms"])

    return cut


def _term_filter(terms: DataFrame) -> np.ndarray:
    """Flags of fixed size that are set for all given terms, and for few others."""
    slot = F.col("term").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    rows = terms.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect()
    flags = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for number, bits in rows:
        flags[number - 1] = np.frombuffer(bits, np.uint8)
    return flags.ravel()


def _post(flags: np.ndarray | None) -> Callable[[Batches], Batches]:
    """Postings of runs of texts; the row without a term holds the two fingerprints of each text."""

    def post(batches: Batches) -> Batches:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            prints = np.stack([batch.column(k).to_numpy() for k in (1, 2)], 1)
            for first, hashes, bounds in hashed_words(batch.column(0), ALNUM_WORDS):
                at = np.arange(len(hashes))
                if flags is not None:
                    slot = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    at = np.flatnonzero(flags[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                at = at[np.argsort(hashes[at], kind="stable")]
                terms, starts = np.unique(hashes[at], return_index=True)
                text = np.searchsorted(bounds, at, side="right") - 1
                places = (text << _WORD_BITS) + at - bounds[text]
                own = prints[first : first + len(bounds) - 1].ravel()
                ends = np.r_[starts, len(at), len(at) + len(own)]
                columns = [
                    pa.array(np.full(len(terms) + 1, block)),
                    pa.array(np.r_[terms.view(np.int64), 0], mask=np.arange(len(terms) + 1) == len(terms)),
                    pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.r_[places, own])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["block", "term", "n", "places"])
                block += 1

    return post


def _stored(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """A written copy, whose size the planner knows: small tables are then sent to the postings, not the other way round."""
    folder = fresh_folder(rows.sparkSession, label)
    rows.write.parquet(folder, **options)
    return rows.sparkSession.read.parquet(folder)


def _fingerprints(text: Column) -> list[Column]:
    return [F.xxhash64(text), F.xxhash64(F.lit(1), text)]


def store_postings(docs: DataFrame, text: str = "text", terms: DataFrame | None = None) -> DataFrame:
    """Write the positional index of all texts to the shared work folder and return it.

    With ``terms`` (hashes, in a column ``term``), most other terms are left
    out; without, the index serves any benchmark.
    """
    flags = None if terms is None else _term_filter(terms)
    rows = docs.select(F.col(text).alias("text"), *_fingerprints(F.col(text)))
    postings = rows.mapInArrow(_post(flags), "block long, term long, n long, places array<long>")
    return _stored(postings, "postings", compression="zstd")


def _rarest_first(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """Distinct windows all of whose terms the corpus has, with (frequency, offset, term) in ascending order."""
    terms = windows.dropDuplicates(["window"]).select("window", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    counts = postings.groupBy("term").agg(F.sum("n").alias("n"))
    ordered = terms.join(counts, "term").groupBy("window", "size")
    return ordered.agg(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("order")).where(F.size("order") == F.col("size"))


def _occurrences(windows: DataFrame, postings: DataFrame, reach: int) -> DataFrame:
    """Places of rarest terms around which whole windows lie; ``exact`` if word by word."""
    around = F.sequence(F.col("at") - reach, F.col("at") + reach)
    rarest = F.col("order")[0]
    second = F.coalesce(F.try_element_at("order", F.lit(2)), rarest)
    anchors = windows.select("window", rarest["term"].alias("term"), second["term"].alias("next"))
    found = anchors.join(postings, "term").select("window", "block", F.col("next").alias("term"), F.explode("places").alias("at"))
    # Few terms are the second rarest of a window; only their postings need to move.
    nearby = postings.join(anchors.select(F.col("next").alias("term")).distinct(), "term", "left_semi")
    found = found.join(nearby, ["block", "term"]).where(F.arrays_overlap("places", around)).select("window", "block", "at")
    terms = found.join(windows, "window").select(
        "window", "block", "at", "size", rarest["offset"].alias("first"), F.explode("order").alias("own")
    )
    terms = terms.select("*", F.col("own.term").alias("term")).join(postings, ["block", "term"])
    exact = F.array_contains("places", F.col("at") - F.col("first") + F.col("own.offset"))
    return (
        terms.select("window", "block", "at", "size", "first", exact.alias("exact"), (exact | F.arrays_overlap("places", around)).alias("near"))
        .groupBy("window", "block", "at", "size", "first")
        .agg(F.count_if("near").alias("n_near"), (F.count_if("exact") == F.col("size")).alias("exact"))
        .where("n_near = size")
    )


def _matches(found: DataFrame, windows: DataFrame, prints: DataFrame) -> DataFrame:
    """Merged exact matches and near items of every matching text, by its fingerprints."""
    text = F.shiftright("at", _WORD_BITS).cast("int")
    start = F.col("at").bitwiseAND(F.lit((1 << _WORD_BITS) - 1)) - F.col("first")
    spans = found.join(prints, "block").select(
        F.element_at("places", 2 * text + 1).alias("p"),
        F.element_at("places", 2 * text + 2).alias("q"),
        "window",
        F.when(F.col("exact"), start).alias("start"),
        F.when(F.col("exact"), start + F.col("size")).alias("end"),
    )
    spans = spans.distinct().join(windows.select("window", "item").distinct(), "window").drop("window").distinct()
    earlier = Window.partitionBy("p", "q", "item").orderBy("start", "end")
    before = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    spans = spans.withColumn("run", F.sum("new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy("p", "q", "item", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    match = F.when(F.col("start").isNotNull(), F.struct("item", "start", "end"))
    return merged.groupBy("p", "q").agg(F.array_sort(F.collect_list(match)).alias("matches"), F.array_sort(F.collect_set("item")).alias("near_items"))


def covered_words(matches: Column) -> Column:
    """Number of words inside at least one of the matches."""
    by_start = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], m["end"])))
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reached"))

    def add(state: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"], state["reached"]), F.lit(0).cast("long"))
        return F.struct((state["n"] + fresh).alias("n"), F.greatest(state["reached"], span["end"]).alias("reached"))

    return F.aggregate(by_start, nothing, add, lambda state: state["n"])


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    width: int = 10,
    reach: int = 12,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add to every document where it repeats ``width`` consecutive words of an item.

    New columns, in place of any of the same name: ``n_words``; ``matches``
    (item, first word, word after the last), merged where they touch;
    ``n_hit``, the words inside matches; ``items``, the distinct matching items
    in order; and ``near_items``, those with a window whose words all occur
    within ``reach`` words (at least ``width`` - 1) of its rarest one, in any
    order.  Words are runs of ASCII letters, digits and non-ASCII characters,
    ASCII case aside.  An item of fewer words is one window; null and empty
    texts match nothing.  Items of the same key count as one, a null key as an
    empty one.  Without items nothing matches.  ``postings`` is an index of the
    same documents from ``store_postings``, if there is one.
    """
    keyed = items.select(F.coalesce(F.col(item_key).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text"))
    windows = keyed.mapInArrow(_cut_windows(width), "item string, terms array<long>")
    windows = _stored(windows.withColumn("window", F.xxhash64("terms")), "windows")
    if postings is None:
        postings = store_postings(docs, text, windows.select(F.explode("terms").alias("term")))
    terms, prints = postings.where("term is not null"), postings.where("term is null").select("block", "places")
    ordered = _stored(_rarest_first(windows, terms), "rarest-first")
    matched = _matches(_occurrences(ordered, terms, max(reach, width - 1)), windows, prints)

    # Plain numbers as names, so that no column of the documents can clash with one made here.
    rows = docs.toDF(*[str(k) for k in range(len(docs.columns))])
    content = F.col(str(docs.columns.index(text)))
    n_words = F.coalesce(F.regexp_count(content, F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")), F.lit(0)).cast("long")
    p, q = _fingerprints(content)
    found = rows.withColumns({"p": p, "q": q, "n_words": n_words}).join(matched, ["p", "q"], "left")
    matches = F.coalesce("matches", F.array().cast(matched.schema["matches"].dataType))
    added = {
        "n_words": F.col("n_words"),
        "matches": matches,
        "n_hit": covered_words(matches),
        "items": F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item"]))),
        "near_items": F.coalesce("near_items", F.array().cast("array<string>")),
    }
    own = [F.col(str(k)).alias(c) for k, c in enumerate(docs.columns) if c.lower() not in added]
    return found.select(*own, *[column.alias(name) for name, column in added.items()])
