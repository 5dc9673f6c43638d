"""Evaluation metrics computed as single aggregations over scored rows."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def regression_metrics(df: DataFrame, label: str | Column, prediction: str | Column) -> DataFrame:
    """n, mse, rmse, mae and r2 = 1 - SSE/SST in one pass.

    SST is n times the population variance of the label (Spark's stable
    central-moment aggregate), so no second pass for the mean is needed.
    r2 is null when the label is constant.
    """
    err = _c(prediction).cast("double") - _c(label).cast("double")
    stats = df.where(_c(label).isNotNull() & _c(prediction).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(_c(label).cast("double")) * F.count(F.lit(1))).alias("sst"),
    )
    return stats.select(
        "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.when(F.col("sst") > 0, F.col("sst")))).alias("r2"),
    )


def hard_label_auc(df: DataFrame, label: str | Column, prediction: str | Column) -> DataFrame:
    """Area under ROC of 0/1 predictions, i.e. (TPR + TNR) / 2, with class sizes."""
    y, p = _c(label).cast("double"), _c(prediction).cast("double")
    stats = df.agg(
        F.count_if(y == 1).alias("n_pos"),
        F.count_if(y == 0).alias("n_neg"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    tpr = F.try_divide(F.col("tp").cast("double"), F.col("n_pos"))
    tnr = F.try_divide(F.col("tn").cast("double"), F.col("n_neg"))
    return stats.select(((tpr + tnr) / 2).alias("auc_hard"), "n_pos", "n_neg")


def roc_auc(df: DataFrame, label: str, score: str) -> float | None:
    """Exact area under ROC of a numeric or probability-vector score.

    Equal scores are one threshold, so ties count one half (the
    Mann-Whitney statistic).  Spark sorts the distinct scores across the
    cluster and sums trapezoids; ``numBins=0`` keeps every threshold.
    Returns None when either class is empty.
    """
    counts = df.agg(
        F.count_if(F.col(label).cast("double") == 1).alias("p"),
        F.count_if(F.col(label).cast("double") == 0).alias("n"),
    ).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(df.withColumn(label, F.col(label).cast("double"))))


def weighted_f1(df: DataFrame, label: str | Column, prediction: str | Column) -> DataFrame:
    """Per-class F1 weighted by true class size, plus accuracy and row count.

    One aggregation builds the confusion counts per (label, prediction);
    each count then marks its true class (support, true positives) and its
    predicted class, and a second aggregation over those few rows gives
    per-class totals.  The scored input is evaluated once.  A class with no
    support and no predictions contributes 0.
    """
    pairs = df.groupBy(_c(label).alias("y"), _c(prediction).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    zero = F.lit(0).cast("bigint")
    marks = F.array(
        F.struct(
            F.col("y").alias("cls"), F.col("c").alias("support"), zero.alias("predicted"),
            F.when(F.col("y") == F.col("p"), F.col("c")).otherwise(zero).alias("tp"),
        ),
        F.struct(F.col("p").alias("cls"), zero.alias("support"), F.col("c").alias("predicted"), zero.alias("tp")),
    )
    per_class = pairs.select(F.inline(marks)).groupBy("cls").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp")
    )
    f1 = F.coalesce(F.try_divide(2.0 * F.col("tp"), F.col("support") + F.col("predicted")), F.lit(0.0))
    return per_class.agg(
        F.try_divide(F.sum(f1 * F.col("support")), F.sum("support")).alias("weighted_f1"),
        F.try_divide(F.sum("tp").cast("double"), F.sum("support")).alias("accuracy"),
        F.sum("support").cast("bigint").alias("n_rows"),
    )
