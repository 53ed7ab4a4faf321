"""Insurance data cleaning and reporting on Apache Spark.

The library turns raw insurance extracts (customers, policies, claims,
payments and six lookup tables) into typed tables, checks them against
business rules, repairs what can be repaired, moves duplicate, overlapping
and orphaned rows to a quarantine table, and builds summary marts and
dashboard metrics from the result.

Every transformation takes and returns a ``pyspark.sql.DataFrame`` and
starts no Spark job; only the functions in ``indemnity.sources`` and the
jobs in ``indemnity.plans`` read or write storage.
"""

__version__ = "0.1.0"
