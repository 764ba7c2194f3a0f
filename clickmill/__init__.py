"""Clickstream processing for online shops on Apache Spark.

Events are ingested from CSV exports through a keyed message log into three Parquet layers: bronze
(raw), silver (validated and deduplicated) and gold (daily and category funnels).
"""

__version__ = "0.1.0"
