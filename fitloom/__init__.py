"""fitloom: supervised learning on large tables with Spark.

The library reads delimited files and Parquet tables, repairs and encodes their
columns, draws repeatable train/test splits, fits Spark ML classifiers and
regressors, scores them, and reports the scores as a long-format table.

Every function takes and returns Spark ``DataFrame`` objects (or fitted
``pyspark.ml`` models); none of them creates a session, prints, or collects
data rows to the driver beyond small, bounded summaries such as a model's
category labels or a histogram of a fixed number of buckets.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
