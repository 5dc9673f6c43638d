"""Text jobs checked against SQL and a plain-Python reading of the same rules."""

import math
import re
from collections import Counter

import pytest

from quarry.operators.text import english_stop_words, tokenize
from quarry.plans import messages
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (messages.sms_length_by_class, messages.SMS_LENGTH_BY_CLASS_SQL),
    (messages.conflicting_message_labels, messages.CONFLICTING_MESSAGE_LABELS_SQL),
    (messages.dedupe_sms_corpus, messages.DEDUPE_SMS_CORPUS_SQL),
    (messages.spam_keyword_f1, messages.SPAM_KEYWORD_F1_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sf_mid, sql)


def py_tokens(text):
    """Lower-case, split at each single white-space character, drop trailing empties."""
    parts = re.split(r"[ \t\n\x0b\f\r]", (text or "").lower())
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and (text or "") != "":
        return []
    return parts


@pytest.fixture(scope="module")
def corpus(sf_mid):
    _, rows = duckdb_rows(sf_mid, "SELECT class, text FROM sms_messages")
    return rows


@pytest.fixture(scope="module")
def stop(spark):
    return {w.lower() for w in english_stop_words()}


def test_tokenizer_edge_cases(spark, stop):
    # made-up messages covering empty, blank, leading/double/trailing spaces, tabs and case
    rows = [("a", ""), ("b", "   "), ("c", " Hi  there\tYou "), ("d", None), ("e", "THE end\n")]
    df = spark.createDataFrame(rows, "class string, text string")
    got = {r["class"]: (r.tokens, r.kept) for r in tokenize(df, "text").collect()}
    for cls, text in rows:
        tokens = py_tokens(text)
        assert got[cls][0] == tokens, (cls, got[cls][0], tokens)
        assert got[cls][1] == [t for t in tokens if t not in stop]


def test_sms_tokens_match_python(spark, sf_mid, corpus, stop):
    got = sorted(((r["class"], r.text, tuple(r.tokens), tuple(r.kept)) for r in messages.sms_tokens(spark, sf_mid).collect()), key=repr)
    want = []
    for cls, text in corpus:
        t = py_tokens(text)
        want.append((cls, text, tuple(t), tuple(x for x in t if x not in stop)))
    assert got == sorted(want, key=repr)


def test_term_counts_match_python(spark, sf_mid, corpus, stop):
    occ, docs = Counter(), Counter()
    for cls, text in corpus:
        label = cls.strip().lower()
        kept = [t for t in py_tokens(text) if t not in stop and t != ""]
        for t in kept:
            occ[(label, t)] += 1
        for t in set(kept):
            docs[(label, t)] += 1
    got = {(r.label, r.term): (r.n_occurrences, r.n_documents) for r in messages.sms_term_counts(spark, sf_mid).collect()}
    assert got == {k: (occ[k], docs[k]) for k in occ}


def test_tf_idf_match_python(spark, sf_mid, corpus, stop):
    n = len(corpus)
    df = Counter()
    per_text = {}
    for _, text in corpus:
        kept = [t for t in py_tokens(text) if t not in stop]
        df.update(set(kept))
        per_text[text or ""] = Counter(kept)
    want = {}
    for text, counts in per_text.items():
        for term, tf in counts.items():
            want[(text, term)] = (tf, tf * math.log((n + 1) / (df[term] + 1)))
    got = {(r.text, r.term): (r.tf, r.weight) for r in messages.sms_tf_idf(spark, sf_mid).collect()}
    assert set(got) == set(want)
    for k, (tf, w) in want.items():
        assert got[k][0] == tf and math.isclose(got[k][1], w, rel_tol=1e-9, abs_tol=1e-12)


def test_naive_bayes_parameters(spark, sf_mid, corpus, stop):
    occ, n_label = Counter(), Counter()
    for cls, text in corpus:
        label = cls.strip().lower()
        if label not in ("ham", "spam"):
            continue
        n_label[label] += 1
        for t in py_tokens(text):
            if t not in stop and t != "":
                occ[(label, t)] += 1
    vocab = {t for _, t in occ}
    total = Counter()
    for (label, _), c in occ.items():
        total[label] += c
    n = sum(n_label.values())
    rows = messages.spam_naive_bayes_model(spark, sf_mid).collect()
    assert len(rows) == 2 * len(vocab)
    for r in rows:
        assert math.isclose(r.log_prior, math.log((n_label[r.label] + 1) / (n + 2)), rel_tol=1e-12)
        want = math.log((occ[(r.label, r.term)] + 1) / (total[r.label] + len(vocab)))
        assert math.isclose(r.log_likelihood, want, rel_tol=1e-9)
    for label in ("ham", "spam"):
        assert math.isclose(sum(math.exp(r.log_likelihood) for r in rows if r.label == label), 1.0, rel_tol=1e-9)


def test_spam_classifier_quality(spark, sf_mid):
    m = {r.metric: r.value for r in messages.spam_classifier(spark, sf_mid).collect()}
    assert m["weighted_f1"] >= 0.9 and m["accuracy"] >= 0.9


def test_spam_features_fitted_on_all_rows_option(spark, sf_small):
    ev = messages.evaluate_spam_classifier(messages.load_messages(spark, sf_small), fit_features_on="all")
    m = {r.metric: r.value for r in ev.metrics.collect()}
    assert 0 <= m["weighted_f1"] <= 1 and m["n_test"] > 0
    with pytest.raises(ValueError):
        messages.evaluate_spam_classifier(messages.load_messages(spark, sf_small), fit_features_on="test")
