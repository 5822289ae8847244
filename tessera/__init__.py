"""tessera: social-graph, review, rating, lead-scoring, text and covariate-shift
analytics as Spark DataFrame jobs.

Every job is a function from DataFrames to DataFrames built on Spark SQL,
``pyspark.ml`` and Structured Streaming.  ``tessera.plans`` holds the jobs,
``tessera.operators`` and ``tessera.functions`` the building blocks they share,
``tessera.sources`` the readers and writers, and ``tessera.streaming`` the
streaming variants.
"""

__all__ = ["session", "tables"]
