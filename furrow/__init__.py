"""furrow: data preparation, feature engineering, scoring and evaluation on Spark.

Every operator is a function from DataFrames to a DataFrame (or a fitted
``pyspark.ml`` model).  Reports are tidy DataFrames, one row per column,
pair or group, never dictionaries on the driver.  Jobs in ``furrow.plans``
wire the operators to the named input tables of a folder.
"""

__version__ = "0.1.0"
