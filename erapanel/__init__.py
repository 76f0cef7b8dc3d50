"""Prepare, model, score and evaluate era-indexed panel data on Apache Spark.

A panel has one observation per row: a key `id`, a time period `era`, numeric features and a
forward-looking `target`. `erapanel.plans` and `erapanel.streaming` contain ready-made jobs; the
other packages provide their building blocks.
"""

__version__ = "0.1.0"
