"""Person record jobs: record walkthrough and age profile.

Input table ``people`` (age int, name string); repeats and untrimmed names
occur and there is no id column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.summary import describe_table
from quarry.session import fresh_folder
from quarry.sources import read_table, write_tables


def load_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with the declared schema ``age int, name string``."""
    p = read_table(spark, tables_dir, "people")
    return p.select(F.col("age").cast("int"), F.col("name").cast("string"))


@dataclass
class Walkthrough:
    """Derived records, the age summary and the SQL-view lookup of people aged 30."""
    records: DataFrame
    age_summary: DataFrame
    aged_30: DataFrame


def records_walkthrough(people: DataFrame, view: str = "people") -> Walkthrough:
    """Derive doubled age, rename age, summarise ages and look up age 30 by SQL.

    The lookup goes through a temporary view and a parameterised SQL
    statement; SQL equality never matches a null age.
    """
    spark = people.sparkSession
    people.createOrReplaceTempView(view)
    aged_30 = spark.sql(f"SELECT * FROM {view} WHERE age = :age", args={"age": 30})
    records = people.withColumn("double_age", F.col("age") * 2).withColumnsRenamed({"age": "new_age"})
    return Walkthrough(
        records=records.select("new_age", "name", "double_age"),
        age_summary=describe_table(people, ["age"]),
        aged_30=aged_30,
    )


def people_records_walkthrough(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every person with age renamed to new_age and a doubled age.

    Also written, below the output folder: age_summary, aged_30.
    """
    result = records_walkthrough(load_people(spark, tables_dir))
    write_tables({"age_summary": result.age_summary, "aged_30": result.aged_30}, out_dir or fresh_folder(spark, "people-records"))
    return result.records


PEOPLE_RECORDS_WALKTHROUGH_SQL = """
SELECT age AS new_age, name, CAST(age * 2 AS INTEGER) AS double_age FROM people
"""


def people_view_lookup(spark: SparkSession, tables_dir: str, age: int = 30, view: str = "people") -> DataFrame:
    """People of one age, by SQL over the view that the people are registered as."""
    load_people(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT age, name FROM {view} WHERE age = :age", args={"age": age})


PEOPLE_VIEW_LOOKUP_SQL = "SELECT age, name FROM people WHERE age = 30"


def people_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per ten-year age band; missing ages form their own band."""
    p = load_people(spark, tables_dir)
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return p.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.trim("name")).alias("n_names"),
        F.avg("age").alias("mean_age"),
    )


PEOPLE_AGE_PROFILE_SQL = """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS band, count(*) AS n,
       count(DISTINCT trim(name, ' ')) AS n_names, avg(age) AS mean_age
FROM people GROUP BY floor(age / 10)
"""
