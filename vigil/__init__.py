"""vigil: rule-driven data quality on Apache Spark.

Rules live in tables and are bound to columns through tags.  The engine
validates whole tables in one scan, stores one verdict per row and check,
repairs values outside an allowed list by fuzzy or nearest-number matching,
and reports on the verdict history and the process logs.  Every operator is
a function from DataFrames to DataFrames; nothing row-level passes through
the Spark driver.
"""

__version__ = "0.1.0"
