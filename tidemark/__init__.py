"""tidemark: data-quality and master-data jobs for Spark.

Raw delivery batches land in an append-only bronze table, every row is
checked against declarative rules, failures are quarantined with their
reasons, a location master is derived with an audit trail, and daily
completeness, accuracy, timeliness and consistency metrics are published
as tables that can be queried by name.

Every step is a function from DataFrames to DataFrames built from Spark
built-ins, so Catalyst prunes columns, pushes filters into the Parquet scan
and combines aggregates map-side before any shuffle.
"""

__version__ = "0.1.0"
