"""quarry: Spark-native table exploration, cleaning and modelling jobs.

Every job is a lazy DataFrame plan built from Spark SQL functions and
``pyspark.ml`` stages.  Jobs take the folder that holds the input tables and
return a DataFrame; reusable building blocks live in the sub-packages:

* ``sources``   readers for JSON Lines, header CSV and headerless delimited
                text, plus table sinks.
* ``functions`` column expressions (calendar parts, safe ratios, number
                formatting, rating validity, hash buckets).
* ``operators`` DataFrame-to-DataFrame operators (missing data, summaries,
                global ordering, validation, keyed merges, text features).
* ``models``    feature stages, deterministic splits, model fits and metrics.
* ``plans``     the named jobs over the exploration and modelling tables.
* ``streaming`` Structured Streaming versions of the rating and bar jobs.
"""

__version__ = "0.1.0"
