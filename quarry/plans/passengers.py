"""Ship passenger jobs: survival rates, summaries, imputation, encodings, model.

Input table ``passengers``; ``passenger_id`` is unique.  ``age`` is missing in
about a fifth of rows, ``fare`` and ``embarked`` rarely.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.features import assembler, one_hot, string_indexer, vector_indexer
from quarry.models.fits import logistic_regression, metric_table
from quarry.models.metrics import hard_label_auc, roc_auc
from quarry.models.split import quantile_split, split_side
from quarry.functions import hash_bucket
from quarry.operators.missing import impute_mean
from quarry.operators.summary import describe_table
from quarry.sources import read_table


def load_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passenger table ``passengers``."""
    return read_table(spark, tables_dir, "passengers")


def family_size_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival rate and share of women by family size aboard."""
    p = load_passengers(spark, tables_dir)
    size = (F.col("sibsp") + F.col("parch") + 1).alias("family_size")
    return p.groupBy(size).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("survived").alias("survival_rate"),
        F.avg((F.col("sex") == "female").cast("double")).alias("share_female"),
    )


FAMILY_SIZE_SURVIVAL_SQL = """
SELECT CAST(sibsp + parch + 1 AS INTEGER) AS family_size, count(*) AS n,
       avg(survived) AS survival_rate, avg(CASE WHEN sex = 'female' THEN 1.0 ELSE 0.0 END) AS share_female
FROM passengers GROUP BY sibsp + parch + 1
"""


def survival_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival rate, mean fare and mean age per class and sex."""
    p = load_passengers(spark, tables_dir)
    return p.groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("survived").alias("survival_rate"),
        F.avg("fare").alias("mean_fare"),
        F.avg("age").alias("mean_age"),
    )


SURVIVAL_RATES_SQL = """
SELECT pclass, sex, count(*) AS n, avg(survived) AS survival_rate, avg(fare) AS mean_fare,
       avg(age) AS mean_age
FROM passengers GROUP BY pclass, sex
"""


def describe_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed count/mean/stddev/min/max of every passenger column."""
    return describe_table(load_passengers(spark, tables_dir))


def _describe_sql(columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, numeric in columns:
        mean = f"avg({name})" if numeric else "CAST(NULL AS DOUBLE)"
        sd = f"stddev_samp({name})" if numeric else "CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT '{name}' AS \"column\", count({name}) AS n, {mean} AS mean, {sd} AS stddev, "
            f"CAST(min({name}) AS VARCHAR) AS min_value, CAST(max({name}) AS VARCHAR) AS max_value FROM passengers"
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_PASSENGERS_SQL = _describe_sql([
    ("passenger_id", True), ("survived", True), ("pclass", True), ("name", False), ("sex", False),
    ("age", True), ("sibsp", True), ("parch", True), ("ticket", False), ("fare", True),
    ("cabin", False), ("embarked", False),
])


def impute_passenger_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing ages replaced by the mean known age, with a flag for filled rows."""
    p = load_passengers(spark, tables_dir).select("passenger_id", "age")
    return impute_mean(p, ["age"], flag_suffix="_imputed")


IMPUTE_PASSENGER_AGE_SQL = """
SELECT passenger_id, coalesce(age, (SELECT avg(age) FROM passengers)) AS age, age IS NULL AS age_imputed
FROM passengers
"""


def embarked_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port index by frequency and a one-hot vector with the last port dropped."""
    p = load_passengers(spark, tables_dir).where(F.col("embarked").isNotNull())
    stages = Pipeline(stages=[
        string_indexer(["embarked"], ["port_index"]),
        one_hot(["port_index"], ["port_vec"], drop_last=True),
    ]).fit(p)
    return stages.transform(p).select(
        "passenger_id", "embarked", "port_index", vector_to_array("port_vec").alias("vector")
    )


def passenger_holdout_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Reproducible ~70/30 train/test side per passenger from an MD5 hash bucket."""
    p = load_passengers(spark, tables_dir).select("passenger_id")
    return p.select(
        "passenger_id",
        hash_bucket(seed, "passenger_id").alias("bucket"),
        split_side(seed, ["passenger_id"], 70).alias("side"),
    )


PASSENGER_HOLDOUT_SPLIT_SQL = """
SELECT passenger_id,
       CAST(('0x' || substr(md5('42:' || CAST(passenger_id AS VARCHAR)), 1, 8))::UBIGINT % 100 AS INTEGER) AS bucket,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(passenger_id AS VARCHAR)), 1, 8))::UBIGINT % 100 < 70
            THEN 'train' ELSE 'test' END AS side
FROM passengers
"""

VECTOR_SLOTS = ["pclass", "age", "sibsp", "parch", "fare"]


def passenger_vector_index(spark: SparkSession, tables_dir: str, max_categories: int = 20) -> DataFrame:
    """Category maps of the low-cardinality slots of the passenger vector.

    ``VectorIndexer`` finds, per slot, whether it has at most
    ``max_categories`` distinct values (bounded per-slot sets merged across
    executors) and maps each value to a category: 0.0 first when present,
    then ascending.  The maps are model-sized and come back as rows.
    """
    p = load_passengers(spark, tables_dir).na.drop(subset=VECTOR_SLOTS)
    vec = assembler(VECTOR_SLOTS, "features").transform(p)
    model = vector_indexer("features", "indexed", max_categories).fit(vec)
    rows = [
        (int(slot), VECTOR_SLOTS[slot], float(value), int(category))
        for slot, mapping in model.categoryMaps.items()
        for value, category in mapping.items()
    ]
    return spark.createDataFrame(rows, "slot int, feature string, value double, category int")


SURVIVAL_NUMERIC = ["pclass", "age", "sibsp", "parch", "fare"]
SURVIVAL_CATEGORICAL = ["sex", "embarked"]


def survival_pipeline(train: DataFrame) -> Pipeline:
    """Index and one-hot sex and port, assemble with the numbers, logistic fit.

    The last category of the training rows has no slot, nor have categories
    that they lack, so both are all zeros.
    """
    idx = [f"{c}_index" for c in SURVIVAL_CATEGORICAL]
    vec = [f"{c}_vec" for c in SURVIVAL_CATEGORICAL]
    indexer = string_indexer(SURVIVAL_CATEGORICAL, idx, handle_invalid="keep").fit(train)
    slots = {v: list(range(len(labels) - 1)) for v, labels in zip(vec, indexer.labelsArray, strict=True)}
    slicers = [VectorSlicer(inputCol=v, outputCol=f"{v}_slots", indices=k) for v, k in slots.items() if k]
    return Pipeline(stages=[
        indexer,
        one_hot(idx, vec, drop_last=True),
        *slicers,
        assembler([*SURVIVAL_NUMERIC, *[s.getOutputCol() for s in slicers]], "features"),
        logistic_regression("features", "survived"),
    ])


def survival_classifier(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Holdout AUC of the survival classifier; every stage fitted on training rows."""
    p = load_passengers(spark, tables_dir).na.drop(
        subset=["survived"] + SURVIVAL_NUMERIC + SURVIVAL_CATEGORICAL
    )
    train, test = quantile_split(p, seed, ["passenger_id"], 0.7)
    model = survival_pipeline(train).fit(train)
    scored = model.transform(test.withColumn("survived", F.col("survived").cast("double")))
    hard = hard_label_auc(scored, "survived", "prediction").first()
    auc = roc_auc(scored, "survived", "probability")
    return metric_table(spark, {
        "auc_hard_label": hard["auc_hard"],
        "auc": auc,
        "n_test": hard["n_pos"] + hard["n_neg"],
    })
