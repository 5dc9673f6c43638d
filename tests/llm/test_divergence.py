"""Divergence of sources against a plain loop over all pairs and terms, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm.divergence import prefix_tree, source_differences

SCHEMA = "doc_id long, text string, lang string, source string, term string, value int"
UNIT = 1_000_000_000


def plain_differences(rows, top_terms):
    used, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        used[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)

    for lang in used:
        terms = sorted((t for t, n in used[lang].items() if n >= 3), key=str.encode)
        groups = {s: c for (at, s), c in counts.items() if at == lang}

        def shares(count, terms=terms):
            total = sum(count[t] for t in terms) + len(terms)
            return {t: 1 + UNIT * (count[t] + 1) // total for t in terms}

        whole, each = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for source, p in each.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in terms), s.encode(), s) for s, q in each.items() if s != source]
            out = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in terms if groups[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(out)[:top_terms])):
                yield from ((lang, source, part, item, -value, k) for k, (value, _, item) in enumerate(found, 1))


def made_up_rows():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("aeÉélmT") for _ in range(rng.randint(1, 4))) for _ in range(150)]
    rows = []
    for k in range(300):
        source = None if k % 41 == 0 else f"s{min(int(rng.expovariate(0.4)), 8)}"
        words = rng.choices(vocabulary[: 60 + 10 * (k % 8)], k=rng.choice([0, 2, 9, 70]))
        rows.append((k, rng.choice([" ", "1", "-\n"]).join(words), rng.choice(["x", "x", "y", None]), source, None, None))
    rows += [(400, None, "x", "silent", None, None), (401, "only here", "z", "a", None, None), (402, "", "z", "b", None, None)]
    rows += [(403, " ".join(rng.choices(vocabulary, k=30_000)), "y", "long", None, None)]
    return rows + rows[:3]


@pytest.mark.parametrize("top_terms", [200, 5])
def test_divergence_equals_all_pairs_of_all_terms(spark, top_terms):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = source_differences(table, top_terms=top_terms)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_differences(rows, top_terms))


def test_paths_that_begin_alike_share_nodes():
    paths = [[(1, 5)], [(1, 5), (2, 3)], [(1, 5), (2, 3), (4, 1)], [(1, 5), (3, 3)], [(2, 3)]]
    items = np.array([item for path in paths for item in path])
    parent, item, times = prefix_tree(np.cumsum([0, *map(len, paths)]), items, np.array([1, 2, 3, 4, 5]))
    assert list(zip(parent, map(tuple, item), times, strict=True)) == [
        (-1, (1, 5), 10), (-1, (2, 3), 5), (0, (2, 3), 5), (0, (3, 3), 4), (2, (4, 1), 3)
    ]


def test_no_texts(spark):
    assert source_differences(spark.createDataFrame([], SCHEMA)).count() == 0
