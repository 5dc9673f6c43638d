"""What the report jobs write beside their results, and the spam model against plain Python."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.models.term_bayes import fit_term_model, score_terms
from quarry.plans import  sales


def test_spam_model_agrees_with_plain_python(spark):
    # Messages made up for the test.
    rows = [("win cash cash", True), ("win now", True), ("lunch now", False), ("lunch later pal", False), (None, False)]
    new = ["cash now pal", "lunch", "unknown", "", None]
    df = spark.createDataFrame(rows, "text string, spam boolean")
    model = fit_term_model(df, "text", F.col("spam"))
    got = {r.text: r.p for r in score_terms(spark.createDataFrame([(t,) for t in new], "text string"), "text", model, "p").collect()}

    stop = {"now"}  # a stop word of the standard English list
    docs = [(Counter(w for w in (t or "").split(" ") if w not in stop), len(t or ""), y) for t, y in rows]
    terms = {w for d, _, _ in docs for w in d}
    idf = {w: math.log((len(docs) + 1) / (sum(w in d for d, _, _ in docs) + 1)) for w in terms}
    for text in new:
        score = []
        for label in (False, True):
            own = [(d, n) for d, n, y in docs if y == label]
            sums = {w: idf[w] * sum(d[w] for d, _ in own) for w in terms}
            length = sum(n for _, n in own)
            total = sum(sums.values()) + length + len(terms) + 1
            words = [w for w in (text or "").split(" ") if w in terms]
            score.append(
                math.log((len(own) + 1) / (len(docs) + 2))
                + sum(idf[w] * math.log((sums[w] + 1) / total) for w in words)
                + len(text or "") * math.log((length + 1) / total)
            )
        assert got[text] == pytest.approx(1 / (1 + math.exp(score[0] - score[1])))
