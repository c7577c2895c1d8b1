"""visitflow: clickstream analytics for e-commerce visit-action logs on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet scan
and plan partial aggregation; no operator collects data to the driver.
"""

__version__ = "0.1.0"
