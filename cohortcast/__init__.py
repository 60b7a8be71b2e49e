"""cohortcast: cohort lifetime value, ROAS forecasting and payback analytics on Spark.

Every public function is a lazy DataFrame transformation: it takes DataFrames
(or a data folder and a SparkSession) and returns a DataFrame whose plan Spark
optimizes and runs.  Nothing collects user-level rows to the driver.
"""

__all__ = ["config"]
