"""quarry: DataFrame operators and ready-made analyses for cleaning, reshaping and
analysing tabular, JSON, text and HTML data with Spark.

Every public function either maps DataFrames to a DataFrame (so it composes with
``DataFrame.transform``) or is a job taking a ``SparkSession`` plus input and output
locations.  Work stays in Catalyst-visible DataFrame expressions; Python runs on
executors only for Porter stemming and HTML parsing.
"""

__version__ = "0.1.0"
