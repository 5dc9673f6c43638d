"""Client account jobs: churn rollups, score AUC, churn model fit and scoring.

Input tables ``churn_accounts`` (labelled) and ``new_accounts`` (to score).
Neither has an id column; names and companies may repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import safe_corr
from quarry.models.features import assembler
from quarry.models.fits import coefficient_table, logistic_regression, metric_table
from quarry.models.metrics import hard_label_auc, roc_auc
from quarry.models.split import quantile_split
from quarry.operators.summary import describe_table
from quarry.session import fresh_folder
from quarry.sources import read_table, write_tables

CHURN_FEATURES = ["age", "total_purchase", "account_manager", "years", "num_sites"]
ACCOUNT_KEYS = ["names", "company", "onboard_date", "location"] + CHURN_FEATURES


def load_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled account table ``churn_accounts``."""
    return read_table(spark, tables_dir, "churn_accounts")


def churn_by_onboard_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate, mean purchase and share with many sites per year and manager flag."""
    a = load_accounts(spark, tables_dir)
    return a.groupBy(F.year("onboard_date").alias("year"), "account_manager").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("churn").alias("churn_rate"),
        F.avg("total_purchase").alias("mean_purchase"),
        (100.0 * F.count_if(F.col("num_sites") > 10) / F.count(F.lit(1))).alias("percent_many_sites"),
    )


CHURN_BY_ONBOARD_YEAR_SQL = """
SELECT CAST(year(onboard_date) AS INTEGER) AS year, account_manager, count(*) AS n,
       avg(churn) AS churn_rate, avg(total_purchase) AS mean_purchase,
       100.0 * count(*) FILTER (WHERE num_sites > 10) / count(*) AS percent_many_sites
FROM churn_accounts GROUP BY year(onboard_date), account_manager
"""


def churn_score_auc(spark: SparkSession, tables_dir: str, cut: float = 9.0) -> DataFrame:
    """AUC of num_sites as a churn score (ties count one half) and of num_sites > cut."""
    a = load_accounts(spark, tables_dir).where(F.col("num_sites").isNotNull()).select(
        F.col("churn").cast("double").alias("label"), F.col("num_sites").cast("double").alias("score")
    )
    hard = hard_label_auc(a, "label", (F.col("score") > cut).cast("double")).first()
    auc = roc_auc(a, "label", "score")
    return spark.createDataFrame(
        [(auc, hard["auc_hard"], hard["n_pos"], hard["n_neg"])],
        "auc double, auc_hard double, n_pos bigint, n_neg bigint",
    )


CHURN_SCORE_AUC_SQL = """
WITH s AS (SELECT churn AS y, num_sites AS x FROM churn_accounts WHERE num_sites IS NOT NULL),
r AS (SELECT y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rk FROM s),
c AS (SELECT count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n FROM s)
SELECT CASE WHEN c.p = 0 OR c.n = 0 THEN NULL
            ELSE (sum(rk) FILTER (WHERE y = 1) - c.p * (c.p + 1) / 2.0) / (c.p * c.n) END AS auc,
       ((SELECT count(*) FROM s WHERE y = 1 AND x > 9) / CAST(c.p AS DOUBLE)
        + (SELECT count(*) FROM s WHERE y = 0 AND NOT x > 9) / CAST(c.n AS DOUBLE)) / 2 AS auc_hard,
       c.p AS n_pos, c.n AS n_neg
FROM r, c GROUP BY c.p, c.n
"""


def usable_accounts(df: DataFrame) -> DataFrame:
    """Accounts with all five churn features present."""
    return df.na.drop(subset=CHURN_FEATURES)


def churn_pipeline() -> Pipeline:
    """Assemble the five features and fit an unregularised logistic regression."""
    return Pipeline(stages=[
        assembler(CHURN_FEATURES, "features"),
        logistic_regression("features", "churn"),
    ])


@dataclass
class ChurnFit:
    """Coefficients of the churn model and a summary of its training predictions."""
    coefficients: DataFrame
    training_summary: DataFrame


def fit_churn(accounts: DataFrame) -> ChurnFit:
    """Fit the churn model and describe label and prediction on the training rows."""
    spark = accounts.sparkSession
    data = usable_accounts(accounts).withColumn("churn", F.col("churn").cast("double"))
    model = churn_pipeline().fit(data)
    lr = model.stages[-1]
    summary = describe_table(lr.summary.predictions, ["churn", "prediction"])
    return ChurnFit(
        coefficients=coefficient_table(spark, CHURN_FEATURES, lr.coefficients, lr.intercept),
        training_summary=summary,
    )


def churn_logistic_fit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coefficients of the unregularised churn logistic regression.

    Also written, below the output folder: training_summary.
    """
    result = fit_churn(load_accounts(spark, tables_dir))
    write_tables({"training_summary": result.training_summary}, out_dir or fresh_folder(spark, "churn-fit"))
    return result.coefficients


def churn_holdout_report(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Quality of the churn classifier on held-out accounts, and a summary of its training rows."""
    data = usable_accounts(load_accounts(spark, tables_dir)).withColumn("churn", F.col("churn").cast("double"))
    train, test = quantile_split(data, seed, ACCOUNT_KEYS, 0.7)
    model = churn_pipeline().fit(train)
    scored = model.transform(test)
    hard = hard_label_auc(scored, "churn", "prediction").first()
    stats = {"mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    columns = {"label": "churn", "prediction": "prediction"}
    summary = model.transform(train).agg(
        F.count(F.lit(1)).alias("n_train"), *[fn(c).alias(f"{name}_{stat}") for name, c in columns.items() for stat, fn in stats.items()]
    )
    return metric_table(spark, {
        "auc_hard_label": hard["auc_hard"],
        "auc": roc_auc(scored, "churn", "probability"),
        "n_test": hard["n_pos"] + hard["n_neg"],
        **summary.first().asDict(),
    })


@dataclass
class ChurnScoring:
    """Holdout AUC, training summary of the refitted model, and the scored new accounts."""
    holdout_auc: float | None
    training_summary: DataFrame
    scored: DataFrame


def score_accounts(model: PipelineModel, accounts: DataFrame) -> DataFrame:
    """names, company, 0/1 prediction and churn probability; null when a feature is missing."""
    complete = F.lit(True)
    for c in CHURN_FEATURES:
        complete = complete & F.col(c).isNotNull()
    keep = model.stages[0].copy({model.stages[0].handleInvalid: "keep"})
    scored = PipelineModel([keep] + model.stages[1:]).transform(accounts)
    prob = vector_to_array("probability")[1]
    return scored.select(
        "names", "company",
        F.when(complete, F.col("prediction")).alias("prediction"),
        F.when(complete, prob).alias("probability"),
    )


def churn_workflow(labelled: DataFrame, new: DataFrame, seed: int = 42) -> ChurnScoring:
    """Validate on a 70/30 split, refit on all usable labelled rows, score new rows."""
    data = usable_accounts(labelled).withColumn("churn", F.col("churn").cast("double"))
    train, test = quantile_split(data, seed, ACCOUNT_KEYS, 0.7)
    validation = churn_pipeline().fit(train)
    auc = roc_auc(validation.transform(test), "churn", "probability")
    final = churn_pipeline().fit(data)
    summary = describe_table(final.stages[-1].summary.predictions, ["churn", "prediction"])
    return ChurnScoring(holdout_auc=auc, training_summary=summary, scored=score_accounts(final, new))


def churn_scoring(
    spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Scored new accounts from a churn model refitted on all labelled accounts.

    Below the output folder go the scored rows, which are returned as read
    back, the holdout AUC and the training summary.
    """
    result = churn_workflow(
        load_accounts(spark, tables_dir), read_table(spark, tables_dir, "new_accounts"), seed
    )
    out = out_dir or fresh_folder(spark, "scored-accounts")
    auc = metric_table(spark, {"auc": result.holdout_auc})
    write_tables({"scored": result.scored, "holdout": auc, "training_summary": result.training_summary}, out)
    return spark.read.parquet(f"{out}/scored")


def churn_feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of churn features and of each with the label.

    A screen for collinearity before the logistic fit.  All pairs come from
    one aggregation pass (pairwise-complete rows per pair; null when a side
    is constant or fewer than two rows remain), then one row per pair.
    """
    a = load_accounts(spark, tables_dir)
    cols = CHURN_FEATURES + ["churn"]
    pairs = [(x, y) for i, x in enumerate(cols) for y in cols[i + 1:]]
    stats = a.agg(
        *[safe_corr(x, y).alias(f"c{i}") for i, (x, y) in enumerate(pairs)],
        *[F.count(F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), 1)).alias(f"n{i}") for i, (x, y) in enumerate(pairs)],
    )
    rows = F.array(*[
        F.struct(F.lit(x).alias("feature_a"), F.lit(y).alias("feature_b"),
                 F.col(f"n{i}").alias("n"), F.col(f"c{i}").alias("correlation"))
        for i, (x, y) in enumerate(pairs)
    ])
    return stats.select(F.inline(rows))


def _corr_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN regr_count({y}, {x}) < 2 OR regr_sxx({y}, {x}) = 0 OR regr_syy({y}, {x}) = 0 THEN NULL "
        f"ELSE regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


_CHURN_COLS = CHURN_FEATURES + ["churn"]
CHURN_FEATURE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{x}' AS feature_a, '{y}' AS feature_b, regr_count({y}, {x}) AS n, {_corr_sql(x, y)} AS correlation "
    f"FROM churn_accounts"
    for i, x in enumerate(_CHURN_COLS) for y in _CHURN_COLS[i + 1:]
)
