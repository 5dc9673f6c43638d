"""Labelled text message jobs: lengths, tokens, term statistics, spam models.

Input table ``sms_messages`` (class, text).  Labels come in variants such as
``Ham`` or ``spam `` that normalise to ham/spam; text may be null, empty,
repeated, or contain tabs, line breaks and non-ASCII symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import char_length, normalised_label
from quarry.models.fits import metric_table
from quarry.models.metrics import weighted_f1
from quarry.models.split import quantile_split
from quarry.models.term_bayes import TermModel, fit_term_model, score_terms
from quarry.operators.text import non_empty, term_counts_by, tf_idf_rows, tokenize
from quarry.session import ensure_checkpoint_dir, fresh_folder
from quarry.sources import read_table, write_table, write_tables

LABELS = ("ham", "spam")


def load_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled message table ``sms_messages``."""
    return read_table(spark, tables_dir, "sms_messages")


def with_label(messages: DataFrame) -> DataFrame:
    """Messages with ``label`` = class trimmed of white space and lower-cased."""
    return messages.withColumn("label", normalised_label("class"))


def labelled(messages: DataFrame) -> DataFrame:
    """Messages with a normalised label, restricted to ham and spam."""
    return with_label(messages).where(F.col("label").isin(*LABELS))


def sms_length_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean length in characters per class exactly as stored."""
    m = load_messages(spark, tables_dir)
    return m.groupBy("class").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(char_length("text")).alias("mean_length")
    )


SMS_LENGTH_BY_CLASS_SQL = """
SELECT class, count(*) AS n_rows, avg(length(text)) AS mean_length FROM sms_messages GROUP BY class
"""


def sms_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case whitespace tokens of each message, and those without stop words."""
    return tokenize(load_messages(spark, tables_dir), "text").select("class", "text", "tokens", "kept")


def sms_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and document frequency of each kept term per normalised label."""
    m = tokenize(with_label(load_messages(spark, tables_dir)), "text")
    return term_counts_by(m, "label", non_empty("kept"))


def sms_tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of every term in every distinct message text."""
    return tf_idf_rows(load_messages(spark, tables_dir), "text")


def conflicting_message_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts stored under both the ham and the spam label, with row counts."""
    m = labelled(load_messages(spark, tables_dir)).where(F.col("text").isNotNull())
    per = m.groupBy("text").agg(
        F.count_if(F.col("label") == "ham").alias("n_ham"),
        F.count_if(F.col("label") == "spam").alias("n_spam"),
    )
    return per.where((F.col("n_ham") > 0) & (F.col("n_spam") > 0))


_LABEL_SQL = "lower(regexp_replace(class, '^\\s+|\\s+$', '', 'g'))"

CONFLICTING_MESSAGE_LABELS_SQL = f"""
WITH m AS (SELECT {_LABEL_SQL} AS label, text FROM sms_messages WHERE text IS NOT NULL)
SELECT text, count(*) FILTER (WHERE label = 'ham') AS n_ham, count(*) FILTER (WHERE label = 'spam') AS n_spam
FROM m WHERE label IN ('ham', 'spam') GROUP BY text
HAVING count(*) FILTER (WHERE label = 'ham') > 0 AND count(*) FILTER (WHERE label = 'spam') > 0
"""


@dataclass
class CleanCorpus:
    """Deduplicated labelled corpus and the rows quarantined for an unknown label."""
    corpus: DataFrame
    quarantined: DataFrame


def dedupe_corpus(messages: DataFrame) -> CleanCorpus:
    """Distinct (label, text) pairs with copy counts; unknown labels quarantined."""
    norm = with_label(messages)
    known = F.col("label").isin(*LABELS)
    corpus = norm.where(known).groupBy("label", "text").agg(F.count(F.lit(1)).alias("n_copies"))
    return CleanCorpus(corpus=corpus, quarantined=norm.where(~known).select("class", "text"))


def dedupe_sms_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated labelled corpus and the quarantine; return the corpus."""
    out = out_dir or fresh_folder(spark, "sms-corpus")
    clean = dedupe_corpus(load_messages(spark, tables_dir))
    write_table(clean.corpus, f"{out}/corpus")
    write_table(clean.quarantined, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/corpus")


DEDUPE_SMS_CORPUS_SQL = f"""
WITH m AS (SELECT {_LABEL_SQL} AS label, text FROM sms_messages)
SELECT label, text, count(*) AS n_copies FROM m WHERE label IN ('ham', 'spam') GROUP BY label, text
"""


def keyword_rule(text: str, words=("free", "prize", "claim")) -> F.Column:
    """'spam' when the lower-cased text contains any keyword, else 'ham' (null text too)."""
    lowered = F.lower(F.col(text))
    hit = F.lit(False)
    for w in words:
        hit = hit | F.coalesce(F.contains(lowered, F.lit(w)), F.lit(False))
    return F.when(hit, F.lit("spam")).otherwise(F.lit("ham"))


def spam_keyword_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 and accuracy of a fixed keyword spam rule."""
    m = labelled(load_messages(spark, tables_dir)).withColumn("predicted", keyword_rule("text"))
    return weighted_f1(m, "label", "predicted")


SPAM_KEYWORD_F1_SQL = f"""
WITH m AS (
  SELECT {_LABEL_SQL} AS y,
         CASE WHEN coalesce(contains(lower(text), 'free') OR contains(lower(text), 'prize')
                            OR contains(lower(text), 'claim'), false) THEN 'spam' ELSE 'ham' END AS p
  FROM sms_messages),
v AS (SELECT * FROM m WHERE y IN ('ham', 'spam')),
c AS (SELECT k.label,
             count(*) FILTER (WHERE v.y = k.label) AS support,
             count(*) FILTER (WHERE v.p = k.label) AS predicted,
             count(*) FILTER (WHERE v.y = k.label AND v.p = k.label) AS tp
      FROM v, (VALUES ('ham'), ('spam')) k(label) GROUP BY k.label)
SELECT sum(CASE WHEN support + predicted = 0 THEN 0 ELSE 2.0 * tp / (support + predicted) END * support)
         / sum(support) AS weighted_f1,
       sum(tp) / sum(support) AS accuracy, CAST(sum(support) AS BIGINT) AS n_rows
FROM c
"""


def spam_naive_bayes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial Naive Bayes parameters of the labelled messages."""
    return spam_naive_bayes_rows(load_messages(spark, tables_dir))


def spam_naive_bayes_rows(messages: DataFrame) -> DataFrame:
    """Multinomial Naive Bayes log prior and log likelihood per (label, term), smoothing 1.

    One pass over the messages: each document contributes one mark per
    kept term and one marker row (null term) that counts the document, and a
    single grouped aggregation yields term occurrences per label and
    documents per label.  That aggregate (vocabulary x labels rows) is
    checkpointed, and every total (N, K, V, per-label sums) and the
    (label, term) grid derive from it.  Every label is paired with every
    term by exploding the label array on each vocabulary row, never by a
    cross join; the per-label totals have one row per label, a proven size
    bound, so they are broadcast.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    docs = tokenize(labelled(messages), "text").select(
        "label", non_empty("kept").alias("terms")
    )
    marks = F.concat(
        F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(1).alias("o"))),
        F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(0).alias("o"))),
    )
    agg = (
        docs.select("label", F.inline(marks))
        .groupBy("label", "term")
        .agg(F.sum("o").cast("bigint").alias("s"), F.count(F.lit(1)).alias("c"))
        .checkpoint(eager=True)
    )
    counts = agg.where(F.col("term").isNotNull()).select("label", "term", "s")
    per_label = agg.groupBy("label").agg(
        F.sum(F.when(F.col("term").isNull(), F.col("c"))).alias("n_label"),
        F.sum("s").alias("total"),
    )
    n_rows = per_label.agg(F.coalesce(F.sum("n_label"), F.lit(0))).first()[0]
    vocab = counts.select("term").distinct()
    n_terms = vocab.count()
    # Both labels have a row for every term, even if the messages hold only one of them.
    grid = vocab.select(F.explode(F.array(*[F.lit(x) for x in LABELS])).alias("label"), "term")
    own, total = (F.coalesce(c, F.lit(0)) for c in ("n_label", "total"))
    return (
        grid.join(counts, ["label", "term"], "left")
        .join(F.broadcast(per_label), "label", "left")
        .select(
            "label", "term",
            F.ln((own + 1) / F.lit(n_rows + len(LABELS))).alias("log_prior"),
            F.ln((F.coalesce("s", F.lit(0)) + 1) / (total + n_terms)).alias("log_likelihood"),
        )
    )


def fit_spam_model(messages: DataFrame, weigh_on: DataFrame | None = None) -> TermModel:
    """Naive Bayes over the TF-IDF weights and lengths of labelled messages."""
    return fit_term_model(messages, "text", F.col("label") == "spam", weigh_on)


@dataclass
class SpamEvaluation:
    """Holdout metrics of the spam model and mean message length per label."""
    metrics: DataFrame
    length_by_label: DataFrame


def evaluate_spam_classifier(messages: DataFrame, seed: int = 42, fit_features_on: str = "train") -> SpamEvaluation:
    """Fit on ~70% of messages (split by a hash of the text) and score the rest.

    ``fit_features_on="all"`` takes vocabulary and term weights from every
    message before the split, which lets test rows shape the features; it
    exists to measure that leak.  The default fits every stage on the
    training rows only.
    """
    if fit_features_on not in ("train", "all"):
        raise ValueError("fit_features_on must be 'train' or 'all'")
    data = labelled(messages).select("label", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    train, test = quantile_split(data, seed, ["text"], 0.7)
    model = fit_spam_model(train, data if fit_features_on == "all" else None)
    scored = score_terms(test, "text", model, "probability")
    spam = F.col("label") == "spam"
    f1 = weighted_f1(scored, spam.cast("double"), (F.col("probability") > 0.5).cast("double")).first()
    spark = messages.sparkSession
    return SpamEvaluation(
        metrics=metric_table(spark, {
            "weighted_f1": f1["weighted_f1"], "accuracy": f1["accuracy"], "n_test": f1["n_rows"],
        }),
        length_by_label=data.groupBy("label").agg(F.avg(char_length("text")).alias("mean_length")),
    )


def spam_classifier(spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Holdout weighted F1, accuracy and test size of the TF-IDF Naive Bayes spam model.

    Mean lengths per label go to ``<out>/length_by_label``.
    """
    result = evaluate_spam_classifier(load_messages(spark, tables_dir), seed)
    write_tables({"length_by_label": result.length_by_label}, out_dir or fresh_folder(spark, "spam-classifier"))
    return result.metrics
