"""Feature stages, deterministic splits, model fits and evaluation metrics.

Fits use stock ``pyspark.ml`` estimators: their solvers aggregate gradients
or sufficient statistics across executors, so only model-sized state (a
coefficient vector, tree nodes, centres, factor matrices) reaches the driver.
"""
