"""nimbus: a Spark-native weather observation warehouse.

Raw service replies are landed as JSON, flattened, deduplicated, validated and enriched with
built-in Spark expressions, loaded into a fact table, a city dimension and a load audit, and
summarised by report, profile and run-history queries. Every public function takes and returns
DataFrames (or Columns), so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
