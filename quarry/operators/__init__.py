"""DataFrame-to-DataFrame operators built from Spark SQL functions."""
