"""lakecart: e-commerce lakehouse jobs written as Spark DataFrame transforms.

Raw order drops become curated order tables, click events become daily
rollups, and both feed a customer-360 table with recency, frequency,
lifetime value, value segments and churn risk.  Around that core sit
data-quality checks, profiling, masking of personal data, table upkeep
jobs (backfill, compaction, retention) and Structured Streaming ingestion.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the
Parquet scan and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
