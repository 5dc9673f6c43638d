"""Pet-food batch jobs: which preservative best explains spoilage.

Input table ``food_batches`` (a, b, c, d amounts; spoiled 1.0/0.0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.features import assembler
from quarry.models.fits import decision_tree, importance_table, random_forest
from quarry.sources import read_table

PRESERVATIVES = ["a", "b", "c", "d"]


def load_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Food batches with the four preservative amounts assembled as ``features``."""
    b = read_table(spark, tables_dir, "food_batches")
    return assembler(PRESERVATIVES, "features").transform(b).withColumn(
        "spoiled", F.col("spoiled").cast("double")
    )


def spoilage_key_factor(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Importance of each preservative in one Gini tree of depth 5 (no holdout).

    Tree growth is distributed: each level aggregates binned split
    statistics across executors and only the tree reaches the driver.
    """
    model = decision_tree("features", "spoiled", seed).fit(load_batches(spark, tables_dir))
    return importance_table(spark, PRESERVATIVES, model.featureImportances)


def spoilage_forest_importances(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Importance of each preservative averaged over a seeded 20-tree forest."""
    model = random_forest("features", "spoiled", seed, 20).fit(load_batches(spark, tables_dir))
    return importance_table(spark, PRESERVATIVES, model.featureImportances)
