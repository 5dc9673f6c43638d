"""Corpus operators on small made-up texts, against plain Python or the tokenizer library."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.decontamination import find_items
from quarry.llm.jaccard_join import similar_groups
from quarry.llm.lm_scoring import score_texts
from quarry.llm.packing import pack_documents, plan_packing
from quarry.llm.token_counts import count_tokens
from quarry.llm.tokens import vocabulary_path
from quarry.llm.training_order import permuted, read_slots, write_training_order

SCHEMA = "doc_id long, text string, score string, n_words string"


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def made_up_texts(seed=5, count=120):
    """Invented texts: near copies, shared passages, nulls, blanks, repeated rows and one very long text."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("aeélmnrst") for _ in range(rng.randint(1, 7))) for _ in range(150)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.4:
            base = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
            texts.append(" ".join(base))
        else:
            own = " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 6, 12, 40, 150])))
            texts.append(f"{own} {passage} {own}" if rng.random() < 0.3 else own.capitalize())
    texts += [None, "", "  \t\n", "One", "<|endoftext|> it's 12", "中文 ẞ İx", " ".join(rng.choices(vocabulary, k=20_000))]
    rows = [(k, t, "kept", None) for k, t in enumerate(texts)]
    return rows + [rows[0], rows[1]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs, no_docs, tokenizer):
    found = count_tokens(docs, limit=50).collect()
    assert len(found) == docs.count()
    for row in found:
        n = len(ids_of(tokenizer, row.text))
        assert (row.n_tokens, row.over_limit, row.n_bytes) == (n, n > 50, len((row.text or "").encode()))
        assert row.score == "kept"
    assert count_tokens(no_docs).count() == 0


def test_packing_places_every_token_once(docs, no_docs, tokenizer):
    capacity = 128
    found = pack_documents(docs, capacity=capacity).collect()
    sequences, pieces = defaultdict(list), defaultdict(Counter)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in found:
        ids = (ids_of(tokenizer, texts[row.doc_id]) + [1])[row.start : row.start + row.length]
        assert len(ids) == row.length and row.start == row.piece * capacity
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id][row.piece] += 1
    assert set(pieces) == set(texts)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= math.ceil(sum(r.length for r in found) / capacity) * 1.05 + 1
    assert pack_documents(no_docs).count() == 0


@pytest.mark.parametrize("lengths", [[], [1] * 1000, [8] * 3, [5, 4, 3, 3, 1] * 50, [7, 2] * 9])
def test_packing_plan_uses_each_length_as_often_as_given(lengths):
    plan = plan_packing(Counter(lengths), 8)
    used = Counter()
    for length, _, count, _ in plan.runs:
        used[length] += count
    assert used == Counter(lengths)
    assert plan.sequences >= math.ceil(sum(lengths) / 8)


def test_language_model_scores(docs, no_docs):
    learning = F.col("doc_id") % 5 != 0
    found = score_texts(docs, learning, block_bytes=20_000).collect()
    rows = docs.collect()
    counts = Counter(w for r in rows if r.doc_id % 5 for w in [*words(r.text), None])
    total = sum(counts.values())
    texts = {r.doc_id: [*words(r.text), None] for r in rows}
    assert len(found) == len(rows)
    for row in found:
        own = texts[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    held_out = [r for r in found if r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert score_texts(no_docs, learning).count() == 0


def test_similar_groups_equal_all_pairs(docs, no_docs):
    rows = {r.doc_id: words(r.text) for r in docs.collect()}
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in rows.items()}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = similar_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), find(k)) for k, s in sets.items()}
    assert len({find(k) for k in sets}) < len(sets) - 10
    assert similar_groups(no_docs).count() == 0


def test_texts_with_null_keys_link_their_near_copies(spark):
    """Made-up runs of words: neighbours are similar, the first and the last are not."""
    first, middle, last = (" ".join(f"w{k}" for k in range(start, start + 100)) for start in (0, 8, 16))
    other, near = (" ".join(f"v{k}" for k in range(start, start + 100)) for start in (0, 1))
    rows = [(1, first), (None, middle), (2, last), (None, other), (4, other), (None, other), (3, near), (None, "alone")]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = sorted((r.doc_id or 0, r.component_id or 0) for r in found)
    assert groups == [(0, 0), (0, 1), (0, 3), (0, 3), (1, 1), (2, 1), (3, 3), (4, 3)]


def test_benchmark_passages_equal_a_scan(spark, docs, no_docs):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    texts = {r.doc_id: words(r.text, pattern) for r in docs.collect()}
    long = next(w for w in texts.values() if 100 < len(w) < 1000)
    items = [(1, " ".join(long[5:30])), (10, "-".join(long[50:62])), (2, " ".join(long[:3])), (3, None), (4, ""), (2, "qqq")]
    windows = defaultdict(set)
    for item, text in items:
        own = words(text, pattern)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k : k + 10])].add(str(item))
    found = find_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == docs.count()
    for row in found:
        own, hit, seen = texts[row.doc_id], set(), set()
        for window, names in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    seen |= names
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(seen))
        assert row.score == "kept" and set(row["items"]) <= set(row.near_items)
    assert any(r.n_hit for r in found)
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_items(docs, nothing).where("n_hit > 0").count() == 0
    assert find_items(no_docs, nothing).count() == 0


def test_training_order_reads_back(spark, docs, no_docs, tokenizer, tmp_path):
    folder = str(tmp_path / "order")
    found = sorted(write_training_order(docs, folder, length=64, per_shard=16).collect())
    assert [r.slot for r in found] == list(range(len(found)))
    rows = read_slots(folder, 0, len(found) + 9)
    assert len(rows) == len(found) and (read_slots(folder, 20, 3) == rows[20:23]).all()
    texts = {r.doc_id: ids_of(tokenizer, r.text) + [1] for r in docs.collect()}
    seen = Counter()
    for row in found:
        ids = rows[row.slot][: row.n_tokens]
        assert zlib.crc32(ids.tobytes()) == row.ids_crc32
        ends = [d.start for d in row.documents[1:]] + [row.n_tokens]
        for document, end in zip(row.documents, ends, strict=True):
            part, own = ids[document.start : end].tolist(), texts[document.id]
            seen[document.id] += len(part)
            assert part == own[: len(part)] or part == own[-len(part) :] or len(own) > 64
    assert sum(seen.values()) == sum(len(texts[r.doc_id]) for r in docs.collect())
    assert write_training_order(no_docs, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_hits_every_slot_once(size):
    assert sorted(permuted(np.arange(size), size, 3)) == list(range(size))


def test_word_hashes_ignore_ascii_case_only():
    from quarry.llm.words import hashed_words

    ((_, hashes, bounds),) = hashed_words(pa.array(["Ab aB\tÉ", None, "é", "AB"]))
    assert bounds.tolist() == [0, 3, 3, 4, 5]
    assert hashes[0] == hashes[1] == hashes[4] and hashes[2] != hashes[3]
