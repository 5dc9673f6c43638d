"""Cruise ship jobs: fleet summaries, line index, correlations and crew models.

Input table ``ships``.  ``cruise_line`` is skewed (one line has a single
ship); ``length`` and ``cabins`` have a few nulls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import safe_corr, safe_ratio
from quarry.models.features import assembler, frequency_index, string_indexer
from quarry.models.fits import coefficient_table, linear_regression, metric_table
from quarry.models.metrics import regression_metrics
from quarry.models.split import quantile_split
from quarry.session import fresh_folder
from quarry.sources import read_table, write_tables

MEASURES = ["age", "tonnage", "passengers", "length", "cabins", "passenger_density"]
FEATURES = MEASURES + ["cruise_line_index"]
SHIP_COLUMNS = ["ship_name", "cruise_line"] + MEASURES + ["crew"]


def load_ships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cruise ship table ``ships``."""
    return read_table(spark, tables_dir, "ships")


def cruise_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet summary per cruise line, largest fleets first."""
    s = load_ships(spark, tables_dir)
    return (
        s.groupBy("cruise_line")
        .agg(
            F.count(F.lit(1)).alias("n_ships"),
            F.avg("age").alias("mean_age"),
            F.avg("tonnage").alias("mean_tonnage"),
            F.sum("passengers").alias("total_passengers"),
            F.sum("crew").alias("total_crew"),
            F.max("length").alias("max_length"),
        )
        .select(
            "cruise_line", "n_ships", "mean_age", "mean_tonnage", "total_passengers", "total_crew",
            safe_ratio("total_crew", "total_passengers").alias("crew_per_passenger"), "max_length",
        )
        .orderBy(F.col("n_ships").desc(), F.col("cruise_line").asc())
    )


CRUISE_LINE_SUMMARY_SQL = """
SELECT cruise_line, count(*) AS n_ships, avg(age) AS mean_age, avg(tonnage) AS mean_tonnage,
       sum(passengers) AS total_passengers, sum(crew) AS total_crew,
       CASE WHEN sum(passengers) = 0 THEN NULL ELSE sum(crew) / sum(passengers) END AS crew_per_passenger,
       max(length) AS max_length
FROM ships GROUP BY cruise_line ORDER BY n_ships DESC, cruise_line
"""


def cruise_line_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency index of each cruise line, most frequent first."""
    return frequency_index(load_ships(spark, tables_dir), "cruise_line", "line_index", "n_ships")


CRUISE_LINE_INDEX_SQL = """
SELECT cruise_line, count(*) AS n_ships,
       CAST(row_number() OVER (ORDER BY count(*) DESC, cruise_line) - 1 AS DOUBLE) AS line_index
FROM ships GROUP BY cruise_line
"""


def crew_correlation_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of crew with passengers and with cabins, per line and overall.

    ``rollup`` yields the per-line rows and the all-ships row (cruise_line
    null) from one aggregation; cruise_line is never null in the input, so
    the total row is unambiguous.
    """
    s = load_ships(spark, tables_dir)
    return s.rollup("cruise_line").agg(
        F.count(F.lit(1)).alias("n_ships"),
        safe_corr("crew", "passengers").alias("corr_passengers"),
        safe_corr("crew", "cabins").alias("corr_cabins"),
    )


_CORR = """CASE WHEN regr_count(crew, {x}) < 2 OR regr_sxx(crew, {x}) = 0 OR regr_syy(crew, {x}) = 0
            THEN NULL ELSE regr_sxy(crew, {x}) / sqrt(regr_sxx(crew, {x}) * regr_syy(crew, {x})) END"""

CREW_CORRELATION_BY_LINE_SQL = f"""
SELECT cruise_line, count(*) AS n_ships,
       {_CORR.format(x='passengers')} AS corr_passengers,
       {_CORR.format(x='cabins')} AS corr_cabins
FROM ships GROUP BY ROLLUP (cruise_line)
"""


def crew_rule_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error metrics of the fixed estimate crew = cabins / 2."""
    s = load_ships(spark, tables_dir).where(F.col("crew").isNotNull() & F.col("cabins").isNotNull())
    m = regression_metrics(s, "crew", F.col("cabins") * 0.5)
    return m.select("n", "mse", "rmse", "mae", "r2")


CREW_RULE_METRICS_SQL = """
WITH s AS (SELECT crew, 0.5 * cabins AS p FROM ships WHERE crew IS NOT NULL AND cabins IS NOT NULL)
SELECT count(*) AS n, avg((p - crew) * (p - crew)) AS mse, sqrt(avg((p - crew) * (p - crew))) AS rmse,
       avg(abs(p - crew)) AS mae,
       CASE WHEN var_pop(crew) = 0 THEN NULL
            ELSE 1 - sum((p - crew) * (p - crew)) / (var_pop(crew) * count(*)) END AS r2
FROM s
"""


def usable_ships(ships: DataFrame) -> DataFrame:
    """Ships with crew, cruise line and every measure present."""
    return ships.na.drop(subset=["crew", "cruise_line"] + MEASURES)


def crew_pipeline() -> Pipeline:
    """Index the cruise line (as a plain number), assemble, least squares."""
    return Pipeline(stages=[
        string_indexer(["cruise_line"], ["cruise_line_index"]),
        assembler(FEATURES, "features"),
        linear_regression("features", "crew"),
    ])


def crew_linear_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of crew on the six measures and the line index."""
    data = usable_ships(load_ships(spark, tables_dir))
    model = crew_pipeline().fit(data).stages[-1]
    return coefficient_table(spark, FEATURES, model.coefficients, model.intercept)


@dataclass
class CrewRegression:
    """Holdout metrics, fitted coefficients and crew correlations of the crew model."""
    metrics: DataFrame
    coefficients: DataFrame
    correlations: DataFrame


def crew_regression_workflow(ships: DataFrame, seed: int = 42) -> CrewRegression:
    """Fit crew on train, report holdout metrics, coefficients and crew correlations.

    The split orders rows by a seeded hash of every column and cuts at the
    70% quantile, so it is the same on any cluster and identical ships share
    a side.  The line index is learned over all usable ships (it is a
    dictionary, not a fitted weight), so a line seen only in the test rows
    still gets an index.
    """
    spark = ships.sparkSession
    data = usable_ships(ships)
    indexer = string_indexer(["cruise_line"], ["cruise_line_index"]).fit(data)
    indexed = indexer.transform(data)
    train, test = quantile_split(indexed, seed, SHIP_COLUMNS, 0.7)
    fit = Pipeline(stages=[assembler(FEATURES, "features"), linear_regression("features", "crew")]).fit(train)
    m = regression_metrics(fit.transform(test), "crew", "prediction").first()
    lr = fit.stages[-1]
    return CrewRegression(
        metrics=metric_table(spark, {"rmse": m["rmse"], "mse": m["mse"], "r2": m["r2"], "n_test": m["n"]}),
        coefficients=coefficient_table(spark, FEATURES, lr.coefficients, lr.intercept),
        correlations=ships.agg(
            safe_corr("crew", "passengers").alias("corr_crew_passengers"),
            safe_corr("crew", "cabins").alias("corr_crew_cabins"),
        ),
    )


def crew_size_regression(spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Holdout rmse, mse, r2 and test size of the crew regression.

    Also written, below the output folder: coefficients, correlations.
    """
    result = crew_regression_workflow(load_ships(spark, tables_dir), seed)
    write_tables({"coefficients": result.coefficients, "correlations": result.correlations}, out_dir or fresh_folder(spark, "crew-regression"))
    return result.metrics
