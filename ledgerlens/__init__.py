"""ledgerlens: sales, customer and churn analytics as Spark DataFrame jobs.

Every public function takes and returns Spark DataFrames (or fitted
``pyspark.ml`` models) so that the work runs distributed: filters and column
selections reach the Parquet scan, aggregations combine map-side before the
shuffle, and nothing row-level is collected to the driver.
"""

__version__ = "0.1.0"
