"""Lake bookkeeping and governance jobs: drop audits, checksums, inventory,
freshness, retention, customer contract defaults, masking and encryption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecart.jobs.common import AS_OF, load
from lakecart.operators import governance, quality
from lakecart.operators.customers import as_of_timestamp
from lakecart.session import work_dir
from lakecart.sources.sinks import rebalanced

AUDIT_DROP_FILES_SQL = """
SELECT d.path, l.size_bytes AS file_size,
       CASE WHEN l.size_bytes IS NULL THEN 'missing' WHEN l.size_bytes = 0 THEN 'empty'
            WHEN l.size_bytes > 10737418240 THEN 'too_large' ELSE 'ok' END AS status,
       (l.size_bytes IS NOT NULL AND l.size_bytes > 0 AND l.size_bytes <= 10737418240) AS passed
FROM (SELECT DISTINCT path FROM drop_manifest) d LEFT JOIN landing_files l ON d.path = l.path"""


def audit_drop_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared drop file: missing, empty, over 10 GiB, or ok."""
    return governance.audit_drop_files(load(spark, tables_dir, "drop_manifest"), load(spark, tables_dir, "landing_files"))


VERIFY_CHECKSUMS_SQL = """
SELECT l.path, l.dataset,
       CASE WHEN count(m.path) = 0 THEN 'undeclared' WHEN l.sha256 IS NULL THEN 'unverified'
            WHEN coalesce(bool_or(lower(m.expected_sha256) = lower(l.sha256)), false) THEN 'verified'
            ELSE 'mismatch' END AS status,
       CASE WHEN count(m.path) > 0 THEN coalesce(bool_or(m.expected_bytes = l.size_bytes), false) END AS size_matches
FROM landing_files l LEFT JOIN drop_manifest m ON l.path = m.path
GROUP BY l.path, l.dataset, l.sha256, l.size_bytes"""


def verify_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's digest and size against its sender's declaration."""
    return governance.verify_checksums(load(spark, tables_dir, "landing_files"), load(spark, tables_dir, "drop_manifest"))


LAKE_INVENTORY_SQL = r"""
WITH cat AS (
  SELECT dataset,
         '^' || replace(regexp_replace(path_glob, '([.\[\](){}+?^$|\\])', '\\\1', 'g'), '*', '[^/]*') || '$' AS allow_re,
         '^' || replace(regexp_replace(deny_glob, '([.\[\](){}+?^$|\\])', '\\\1', 'g'), '*', '[^/]*') || '$' AS deny_re
  FROM datasets
), f AS (
  SELECT path, size_bytes, row_count,
         CASE WHEN starts_with(path, 's3a://lake/') THEN substr(path, 12) END AS rel FROM landing_files
), m AS (
  SELECT f.*, c.dataset FROM f LEFT JOIN cat c
    ON regexp_full_match(f.rel, c.allow_re) AND NOT coalesce(regexp_full_match(f.rel, c.deny_re), false)
)
SELECT d.dataset, count(m.path) AS files, sum(m.size_bytes) AS bytes, sum(m.row_count) AS rows
FROM datasets d LEFT JOIN m ON d.dataset = m.dataset GROUP BY d.dataset
UNION ALL
SELECT NULL, count(*), sum(size_bytes), sum(row_count) FROM m WHERE dataset IS NULL HAVING count(*) > 0"""


def lake_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and rows per catalogued dataset by path pattern and deny list."""
    return governance.lake_inventory(load(spark, tables_dir, "datasets"), load(spark, tables_dir, "landing_files"))


DATASET_FRESHNESS_SQL = """
WITH f AS (
  SELECT dataset, count(*) AS files, max(modified_at) AS newest
  FROM landing_files WHERE modified_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY dataset
)
SELECT d.dataset, d.owner, d.tags, d.description, coalesce(f.files, 0) AS files,
       f.newest AS newest_modified_at,
       (epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch(f.newest)) / 3600.0 AS lag_hours,
       d.sla_hours,
       CASE WHEN d.sla_hours IS NULL THEN true WHEN f.newest IS NULL THEN false
            ELSE (epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch(f.newest)) / 3600.0 <= d.sla_hours END AS within_sla
FROM datasets d LEFT JOIN f ON d.dataset = f.dataset"""


def dataset_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, newest file time, lag and SLA status per catalogued dataset."""
    return governance.dataset_freshness(
        load(spark, tables_dir, "datasets"), load(spark, tables_dir, "landing_files"), as_of_timestamp(AS_OF)
    )


APPLY_RETENTION_SQL = """
WITH z AS (
  SELECT path, split_part(substr(path, 12), '/', 1) AS zone, run_date,
         CAST(DATE '2026-07-01' - run_date AS INTEGER) AS age_days
  FROM landing_files
)
SELECT *, CASE WHEN zone = 'raw' AND age_days >= 365 THEN 'expire'
               WHEN zone = 'raw' AND age_days >= 90 THEN 'move_to_cold'
               WHEN zone = 'archive' AND age_days >= 730 THEN 'expire' ELSE 'keep' END AS action
FROM z"""


def apply_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated file's lifecycle action; the file list is written partitioned by action."""
    actions = governance.apply_retention(load(spark, tables_dir, "landing_files"), AS_OF)
    out = work_dir(spark, "retention")
    rebalanced(actions, ["action"]).write.mode("overwrite").partitionBy("action").parquet(out)
    return spark.read.parquet(out).select("path", "zone", "run_date", "age_days", "action")


APPLY_DEFAULTS_SQL = """
SELECT customer_id, email, first_name, last_name, phone, date_of_birth, gender, registration_date,
       coalesce(customer_tier, 'bronze') AS customer_tier, coalesce(marketing_opt_in, false) AS marketing_opt_in,
       coalesce(preferred_language, 'en') AS preferred_language, coalesce(preferred_currency, 'USD') AS preferred_currency
FROM shoppers"""


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers with the customer contract's defaults filled into NULLs."""
    return governance.apply_defaults(load(spark, tables_dir, "shoppers"), fill_nulls=True)


# Salt of the masking tokens; rotating it breaks joins across maskings.
MASKING_SALT = "lake-salt-v1"

MASK_TAGGED_COLUMNS_SQL = """
SELECT customer_id, sha256('lake-salt-v1' || email) AS email, sha256('lake-salt-v1' || first_name) AS first_name,
       sha256('lake-salt-v1' || last_name) AS last_name, sha256('lake-salt-v1' || phone) AS phone,
       sha256('lake-salt-v1' || date_of_birth) AS date_of_birth, gender, registration_date, customer_tier,
       marketing_opt_in, preferred_language, preferred_currency
FROM shoppers"""


def mask_tagged_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers with personal columns replaced by salted SHA-256 tokens, tags kept as metadata."""
    return governance.mask_tagged_columns(load(spark, tables_dir, "shoppers"), MASKING_SALT)


def encrypt_columns(spark: SparkSession, tables_dir: str, key: bytes) -> DataFrame:
    """Shoppers' email and phone encrypted with AES-GCM under the caller's 256-bit key."""
    return governance.encrypt_columns(load(spark, tables_dir, "shoppers"), ["email", "phone"], key)


LOAD_SHOPPERS_SQL = "SELECT DISTINCT * FROM shoppers"


def load_shoppers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Check the customer export against its contract, then land distinct rows as the customers table.

    Below ``out`` the table and the report replace those of the previous run.
    """
    shoppers = load(spark, tables_dir, "shoppers")
    out = out or work_dir(spark, "customers")
    quality.check_customer_contract(shoppers).coalesce(1).write.mode("overwrite").parquet(f"{out}/contract_report")
    shoppers.dropDuplicates().write.mode("overwrite").parquet(f"{out}/customers")
    return spark.read.parquet(f"{out}/customers")
