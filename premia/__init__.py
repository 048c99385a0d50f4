"""premia: motor-insurance premium analytics on Apache Spark.

Turns raw policy renewal deliveries, a commercial contract register and online
quote requests into modelling tables, profiles them, trains pooled and
per-segment premium models with Spark ML, evaluates and explains them, and
prices quote requests in batch or as a Structured Streaming job.
"""

__version__ = "0.1.0"
