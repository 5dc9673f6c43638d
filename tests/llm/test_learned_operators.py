"""Classifiers, page extraction and embeddings on made-up rows, by held-out accuracy or brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.dom import BLOCK_TAGS, PageTree, blocks_of, kept_text
from quarry.llm.embedding_dedup import near_duplicates
from quarry.llm.html_extraction import extract_pages, learn_layouts
from quarry.llm.page_layouts import KEEP, labelled_pages
from quarry.llm.quality import learn_quality, score_quality
from quarry.llm.toxicity import fit_toxicity, learn_toxicity, score_toxicity, word_hash


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: poor ones shout, hostile ones hold an invented insult."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("aeiklmnrst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    docs, labels = [], []
    for k in range(600):
        text = rng.choices(vocabulary, k=rng.randint(20, 200))
        poor, hostile = rng.random() < 0.3, rng.random() < 0.3
        if hostile:
            text.insert(rng.randrange(len(text)), rng.choice(["zworg", "Xyblat,"]))
        joined = " ".join(text)
        docs.append((k, joined.upper().replace(" ", "!! ") if poor else joined, "mine"))
        labels.append((k, int(not poor), int(hostile)))
    docs += [(900, None, "mine"), (901, "", "mine"), (None, "zworg", "mine")]
    labels += [(None, 1, 1), (5, None, None), (7000, 1, 0)]
    return spark.createDataFrame(docs, "doc_id long, text string, _label string"), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int"
    )


@pytest.mark.parametrize(
    ("learn", "score", "label"), [(learn_quality, score_quality, "quality"), (learn_toxicity, score_toxicity, "toxic")]
)
def test_classifiers_hold_on_unseen_texts(labelled, learn, score, label):
    docs, labels = labelled
    model = learn(docs, labels, F.col("doc_id") % 4 != 2)
    scored = score(docs, model)
    rows = scored.collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r._label == "mine" for r in rows)
    unseen = scored.join(labels.where(F.col(label).isNotNull()), "doc_id").where("doc_id % 4 = 2").collect()
    assert np.mean([r.predicted == r[label] for r in unseen]) > 0.95
    nothing = labels.where("false")
    assert score(docs, learn(docs, nothing, F.lit(True))).count() == docs.count()
    assert score(docs.where("false"), learn(docs.where("false"), labels, F.lit(True))).count() == 0


def test_swapped_terms_take_weight_from_group_mentions():
    """Made-up sentences in which hostile texts mention one group more often than others."""
    rng = np.random.default_rng(2)
    groups = (("people", "greens", "blues"),)
    plain = [word_hash(f"w{k}") for k in range(60)]
    texts, labels = [], []
    for _ in range(800):
        hostile = rng.random() < 0.4
        own = set(rng.choice(plain, 12).tolist())
        own |= {word_hash("greens" if rng.random() < (0.8 if hostile else 0.1) else "people")}
        own |= {word_hash("zworg")} if hostile and rng.random() < 0.8 else set()
        texts.append(np.array(sorted(own), np.uint64))
        labels.append(int(hostile))

    def weight(strength):
        model = fit_toxicity(texts, np.array(labels), groups, strength=strength)
        known = dict(zip(model.words.tolist(), model.weights, strict=True))
        return known[word_hash("greens")] - known[word_hash("people")], known[word_hash("zworg")]

    (free, _), (fair, insult) = weight(0.0), weight(10.0)
    assert abs(fair) < 0.1 * free and insult > 1


def test_embeddings_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16))
    vectors = [(c + rng.normal(0, 0.04, 16)).tolist() for c in centres for _ in range(4)]
    rows = [(k, v, k % 3 if k % 7 else 0) for k, v in enumerate(vectors)]
    rows += [(500, rows[0][1], rows[0][2]), (501, rows[0][1], None), (502, None, 0), (503, [], 0), (504, [0.0] * 16, 0)]
    rows += [(505, [float("nan")] * 16, 0), (506, [None] * 16, 0), (507, [1.0, 2.0], 0), (508, [2.0, 4.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_duplicates(table).collect()}
    assert len(found) == len(rows)
    usable = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]

    def linked(a, b):
        if a[0] == b[0] or a[2] != b[2] or len(a[1]) != len(b[1]):
            return False
        x, y = np.array(a[1]), np.array(b[1])
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98

    links = {a[0]: [b[0] for b in usable if linked(a, b)] for a in usable}
    assert any(links.values())
    for key, row in found.items():
        reached, todo = {key}, [key]
        while todo:
            new = set(links.get(todo.pop(), [])) - reached
            reached |= new
            todo += new
        assert (row.n_links, row.component_id, row.kept) == (len(links.get(key, [])), min(reached), key == min(reached))
    assert near_duplicates(table.where("false")).count() == 0


@pytest.mark.parametrize("tile_bytes", [16_000_000, 2_000_000])
def test_copies_in_a_dense_cluster_all_find_their_original(spark, tile_bytes):
    """Made-up copies at cosine 0.985 to one vector, which are only about 0.97 to each other."""
    rng = np.random.default_rng(8)
    original = np.eye(256)[0]
    noise = rng.standard_normal((3000, 256)) * (1 - original)
    copies = 0.985 * original + np.sqrt(1 - 0.985**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    rows = np.concatenate([[original], copies])
    links = (rows @ rows.T >= 0.98).sum(axis=1) - 1
    table = spark.createDataFrame([(k, v, 1) for k, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(table, tile_bytes=tile_bytes).collect()}
    assert found == {k: (n, 0, k == 0) for k, n in enumerate(links.tolist())}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 150)] + [(7, 7), (None, 3)]
    table = spark.createDataFrame(links, "a long, b long").repartition(6)
    found = {r.node: r.root for r in connected_components(table).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 150)}


def test_pages_keep_the_article_only(spark):
    """Made-up pages with the usual surroundings."""
    filler = "Some words of the story, one after the other, until the paragraph ends. " * 3
    page = (
        "<html><head><title>No</title><style>p{}</style><script>var a='</p>'</script></head><body>"
        "<div class='cookie-banner'><p>We use cookies.</p></div><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        f"<article><h1>Fish &amp; chips</h1><p>{filler}<p>Two\n  lines<br>here &lt;b&gt;</p><p>{filler}</p></article>"
        f"<section id='comments'><div class='comment'><p>{filler}</p></div></section>"
        "<aside class='sidebar'><p>Related things</p></aside><footer>&copy; us</footer></body></html>"
    )
    line = " ".join(filler.split())
    text = "\n".join(["Fish & chips", line, "Two lines here <b>", line])
    rows = [(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<nav><a>Home</a></nav>", "x"), (1, page, "x")]
    # HTML allows leaving out the end of the head, and the start of the body too.
    rows += [(5, page.replace("</head>", ""), "x"), (6, page.replace("</head><body>", ""), "x")]
    table = spark.createDataFrame(rows, "page_id long, html string, n_words string")
    trees = learn_layouts(spark)
    found = sorted((r.page_id, r.text, r.n_chars) for r in extract_pages(table, trees=trees).collect())
    assert found[:4] == [(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0)]
    assert found[5:] == [(5, text, len(text)), (6, text, len(text))]
    assert extract_pages(table.where("false"), trees=trees).count() == 0


def test_pages_with_unknown_and_misleading_names(spark):
    """Made-up pages whose parts are named oddly, in another language or not at all."""
    story = "Some words of the story, one after the other, until the paragraph ends. " * 3
    title, body = "<h1>The title</h1>", f"<p>{story}</p><p>Short one.</p><p>{story}</p>"
    nav = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/x'>More</a></li></ul></nav>"
    foot = "<footer>&copy; us</footer>"
    replies = "".join(f"<div class='c'><p>I disagree with this, {k}.</p></div>" for k in range(4))
    pages = [
        f"{nav}<article class='post has-sidebar social-share-enabled'>{title}{body}</article>{foot}",
        f"{nav}<article>{title}<noscript><img src=x>{body}</article>{foot}",
        f"{nav}<article><header>{title}</header>{body}</article>{foot}",
        f"{nav}<article>{title}{body}</article><div id='disqus_thread'>{replies}</div>{foot}",
        f"<div class='kopfzeile'>Die Zeitung</div>{nav}<div class='werbung'>Kaufen Sie jetzt.</div>"
        f"<article>{title}{body}</article><div class='fusszeile'>Impressum und Kontakt</div>",
        f"{nav}<article>{title}{body}</article><div>Copyright 2020 Example Ltd</div>",
        f"{nav}<article>{title}<svg><svg><text>in</text></svg><text>icon</text></svg>{body}</article>{foot}",
    ]
    line = " ".join(story.split())
    table = spark.createDataFrame([(k, f"<html><body>{p}</body></html>") for k, p in enumerate(pages)], "page_id long, html string")
    found = {r.page_id: r.text for r in extract_pages(table).collect()}
    assert found == dict.fromkeys(range(len(pages)), "\n".join(["The title", line, "Short one.", line]))


def test_extraction_holds_on_unseen_layouts(spark):
    """Layouts of another seed, of which many use names that the model has never met."""
    pages = labelled_pages(150, seed=77)
    table = spark.createDataFrame([(k, p.replace(f" {KEEP}", "")) for k, p in enumerate(pages)], "page_id long, html string")
    found = {r.page_id: r.text.split("\n") for r in extract_pages(table).collect()}
    wanted = right = returned = 0
    for k, page in enumerate(pages):
        blocks = blocks_of(PageTree(page.replace(f" {KEEP}", "")).root)
        marks = [KEEP in a for tag, a in re.findall(r"<(\w+)([^>]*)>", page) if tag in BLOCK_TAGS - {"html"}]
        kept = {id(b) for b, keep in zip(blocks, [True, *marks], strict=True) if keep}
        lines = Counter(kept_text(blocks[0], kept).split("\n"))
        own = Counter(found[k])
        wanted, returned, right = wanted + lines.total(), returned + own.total(), right + (lines & own).total()
    assert right > 0.97 * wanted and right > 0.97 * returned
