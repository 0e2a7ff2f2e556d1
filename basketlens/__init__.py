"""basketlens: shopping-behaviour analytics on Spark.

Reports (popular items and merchants, buyer demographics), per-pair and per-user
feature engineering, and a repeat-purchase random forest, all expressed with the
DataFrame API, Spark SQL functions, Spark ML and Structured Streaming.
"""

__version__ = "0.1.0"
