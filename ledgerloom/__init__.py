"""Clean, audit and report on a bank's sales workbook with Apache Spark.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. See the README for the full list.
"""

__version__ = "0.2.0"
