"""lakemart: a retail sales lakehouse on plain Apache Spark and Parquet.

Raw deliveries land in bronze with audit columns, are deduplicated and merged
into silver (type 1 and type 2), and feed a star schema with daily KPIs and
reporting queries in gold. Every transform is a ``DataFrame -> DataFrame``
function so Catalyst plans the whole job; readers and writers are thin.
"""

__version__ = "0.1.0"
