"""What each stage of the corpus pipeline drops and keeps, on made-up documents."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("aeiklmnrst") for _ in range(rng.randint(2, 7))) for _ in range(400)]

    def text(words):
        return " ".join(rng.choices(vocabulary, k=words))

    rows, labels = [], []
    for k in range(400):
        # Made-up signs of a hostile and of a poor text.
        kind = ("good", "hostile", "poor")[0 if k % 5 else 1 + k // 5 % 2]
        own = text(80)
        own = own.replace(" ", " zworg ", 3) if kind == "hostile" else own.upper().replace(" ", "!! ") if kind == "poor" else own
        rows.append((k, own))
        labels.append((k, int(kind != "poor"), int(kind == "hostile")))
    original, passage = text(120), text(12)
    near = original.rsplit(" ", 2)[0] + " one two"
    rows += [(1000, original), (1001, near), (1002, original), (1002, original), (None, near), (None, near + " three")]
    lonely = text(90)
    rows += [(None, lonely), (None, lonely + " end"), (1003, f"{text(70)} {passage} {text(5)}"), (1004, None), (1005, "")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, None, "s", 0) for i, t in rows], DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("item", passage), ("none", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, labels, lonely


def test_each_stage_drops_what_it_should(spark, corpus, tmp_path):
    folder, labels, lonely = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        kept[name] = docs.collect()
        assert name == "packing" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    good, clean = ({i for i, *marks in labels if marks[at] == value} for at, value in ((0, 1), (1, 0)))
    assert ids["toxicity"] >= clean | {1000, 1001, 1002, 1003, 1004, 1005} and not ids["toxicity"] & (set(range(400)) - clean)
    assert {i for i in ids["quality"] if i is not None and i < 400} == good & clean and {1000, 1003} <= ids["quality"]
    assert not ids["quality"] & {1004, 1005}
    # Every other document of the group has a near copy with a smaller id, or with one at all.
    assert ids["near copies"] == ids["quality"] - {1001, 1002}
    assert [r.text.startswith(lonely) for r in kept["near copies"] if r.doc_id is None] == [True]
    assert ids["benchmark passages"] == ids["near copies"] - {1003}
    assert ids["packing"] == ids["benchmark passages"] and len(kept["packing"]) == len(kept["benchmark passages"])
