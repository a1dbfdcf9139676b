"""Built-in queries. Each takes a SparkSession and a folder of the shop's tables and returns a DataFrame.

Stateful queries store their state in a new folder under ``spark.checkpoint.dir``. The ``sql`` folder
contains the DuckDB reference SQL that the tests compare the query results against.
"""
