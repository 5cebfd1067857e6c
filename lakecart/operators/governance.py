"""Governance: contract defaults, tagging and masking of personal data, encryption,
and the lake's file-level bookkeeping (inventory, freshness, retention, audits)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.schemas import CUSTOMER, CUSTOMER_DEFAULTS

LAKE_ROOT = "s3a://lake/"

# Name fragments that tag a column, and columns the customer contract marks
# as personal data although their names carry no fragment.
PII_NAME_PARTS = ["email", "phone", "address"]
PII_CONTRACT_COLUMNS = ["first_name", "last_name", "date_of_birth"]
CUSTOMER_DATA_COLUMNS = ["customer_id"]
FINANCIAL_NAME_PARTS = ["amount", "price", "revenue"]

TAG_PII = "PII"
TAG_CUSTOMER = "CustomerData"
TAG_FINANCIAL = "Financial"


def apply_defaults(
    df: DataFrame,
    defaults: Mapping[str, object] = CUSTOMER_DEFAULTS,
    contract: T.StructType = CUSTOMER,
    fill_nulls: bool = True,
) -> DataFrame:
    """Add absent contract columns with their defaults; optionally fill NULLs too.

    Present values, off-case ones included, are never changed.
    """
    cols = []
    for field in contract.fields:
        default = defaults.get(field.name)
        if field.name not in df.columns:
            value = F.lit(default).cast(field.dataType) if default is not None else F.lit(None).cast(field.dataType)
            cols.append(value.alias(field.name))
        elif default is not None and fill_nulls:
            cols.append(F.coalesce(F.col(field.name), F.lit(default).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    extra = [c for c in df.columns if c not in contract.fieldNames()]
    return df.select(*cols, *extra)


def column_tags(
    columns: Sequence[str],
    pii_parts: Sequence[str] = PII_NAME_PARTS,
    pii_columns: Sequence[str] = PII_CONTRACT_COLUMNS,
) -> dict[str, list[str]]:
    """Governance tags per column name."""
    tags: dict[str, list[str]] = {}
    for name in columns:
        lower = name.lower()
        found = []
        if any(p in lower for p in pii_parts) or name in pii_columns:
            found.append(TAG_PII)
        if name in CUSTOMER_DATA_COLUMNS:
            found.append(TAG_CUSTOMER)
        if any(p in lower for p in FINANCIAL_NAME_PARTS):
            found.append(TAG_FINANCIAL)
        if found:
            tags[name] = found
    return tags


def salted_token(value: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of the salt followed by the value (UTF-8); NULL stays NULL."""
    return F.sha2(F.concat(F.lit(salt), value), 256)


def mask_tagged_columns(df: DataFrame, salt: str, tags: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Replace every PII-tagged value by its salted token and record tags as column metadata.

    Equal values give equal tokens, so masked columns still join and count.
    """
    tags = dict(tags or column_tags(df.columns))
    cols = []
    for name in df.columns:
        col_tags = tags.get(name, [])
        c = F.col(name)
        if TAG_PII in col_tags:
            c = salted_token(c.cast("string"), salt)
        if col_tags:
            c = c.alias(name, metadata={"tags": col_tags})
        else:
            c = c.alias(name)
        cols.append(c)
    return df.select(*cols)


def _hidden(key: bytes) -> Column:
    """The key as a value read when the query runs, so that no plan or log shows it."""
    return SparkSession.active().createDataFrame([(bytearray(key),)], "key binary").scalar()


def encrypt_columns(df: DataFrame, columns: Sequence[str], key: bytes, keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    """AES-GCM encrypt ``columns`` with the caller's 16/24/32-byte key into ``<col>_enc``.

    Each value gets a random 12-byte nonce (stored first) and the tag is
    stored last, as Spark's ``aes_encrypt`` lays it out; NULL stays NULL.
    """
    k = _hidden(key)
    return df.select(
        *[F.col(c) for c in keep],
        *[F.aes_encrypt(F.col(c), k, F.lit("GCM")).alias(f"{c}_enc") for c in columns],
    )


def decrypt_column(col: Column, key: bytes) -> Column:
    """Inverse of :func:`encrypt_columns` for one column; fails with a wrong key."""
    return F.aes_decrypt(col, _hidden(key), F.lit("GCM")).cast("string")


def glob_to_regex(glob: Column) -> Column:
    """Translate a path glob into an anchored regular expression, inside the plan.

    ``*`` matches any run of characters except ``/``; every other character
    matches itself.
    """
    escaped = F.regexp_replace(glob, r"([\\.\[\]\(\)\{\}\+\?\^\$\|])", r"\\$1")
    return F.concat(F.lit("^"), F.regexp_replace(escaped, r"\*", "[^/]*"), F.lit("$"))


def _relative(path: Column, root: str) -> Column:
    return F.when(path.startswith(root), F.substr(path, F.lit(len(root) + 1)))


def _first_segment(path: Column) -> Column:
    return F.substring_index(path, "/", 1)


def lake_inventory(datasets: DataFrame, files: DataFrame, root: str = LAKE_ROOT) -> DataFrame:
    """Files, bytes and rows per catalogued dataset, matched by path glob minus deny glob.

    Files join the catalog on their first path segment (the zone), then the
    glob decides; a file matching two
    datasets counts in both, and files matching none form a NULL dataset.
    """
    catalog = datasets.select(
        F.col("dataset").alias("matched_dataset"),
        _first_segment(F.col("path_glob")).alias("segment"),
        glob_to_regex(F.col("path_glob")).alias("allow_re"),
        F.when(F.col("deny_glob").isNotNull(), glob_to_regex(F.col("deny_glob"))).alias("deny_re"),
    )
    listed = files.select(
        "path", "size_bytes", "row_count", _relative(F.col("path"), root).alias("rel")
    ).withColumn("segment", _first_segment(F.col("rel")))
    # A glob may leave the zone open; its dataset is then joined on "*", which every file offers as well.
    catalog = catalog.withColumn("segment", F.when(F.col("segment").contains("*"), "*").otherwise(F.col("segment")))
    offered = listed.withColumn("segment", F.explode(F.array("segment", F.lit("*"))))
    hits = offered.join(catalog, "segment").where(
        F.expr("rel rlike allow_re") & ~F.coalesce(F.expr("rel rlike deny_re"), F.lit(False))
    )
    rest = listed.join(hits.select("path").distinct(), "path", "left_anti").withColumn(
        "matched_dataset", F.lit(None).cast("string")
    )
    columns = ["matched_dataset", "size_bytes", "row_count"]
    matched = hits.select(*columns).unionByName(rest.select(*columns))
    per_dataset = matched.groupBy("matched_dataset").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.sum("row_count").alias("rows"),
    )
    names = datasets.select(F.col("dataset"))
    known = names.join(per_dataset, names["dataset"] == per_dataset["matched_dataset"], "left").select(
        "dataset", F.coalesce(F.col("files"), F.lit(0)).alias("files"), "bytes", "rows"
    )
    unmatched = per_dataset.filter(F.col("matched_dataset").isNull()).select(
        F.lit(None).cast("string").alias("dataset"), "files", "bytes", "rows"
    )
    return known.unionByName(unmatched)


def dataset_freshness(datasets: DataFrame, files: DataFrame, as_of: Column) -> DataFrame:
    """Files, newest modification, lag in hours and SLA status per catalogued dataset.

    Files modified after ``as_of`` are ignored.  A dataset without a target
    is always within it; one with a target and no file is not.
    """
    seen = (
        files.filter(F.col("modified_at") <= as_of)
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("files"), F.max("modified_at").alias("newest_modified_at"))
    )
    joined = datasets.join(seen, "dataset", "left")
    lag = (F.unix_micros(as_of) - F.unix_micros(F.col("newest_modified_at"))) / 3_600_000_000.0
    return joined.select(
        "dataset",
        "owner",
        "tags",
        "description",
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        "newest_modified_at",
        lag.alias("lag_hours"),
        "sla_hours",
        F.when(F.col("sla_hours").isNull(), F.lit(True))
        .when(F.col("newest_modified_at").isNull(), F.lit(False))
        .otherwise(lag <= F.col("sla_hours"))
        .alias("within_sla"),
    )


# Lifecycle of dated files per zone: (minimum age in days, action), oldest first.
RETENTION_POLICY = {
    "raw": [(365, "expire"), (90, "move_to_cold")],
    "archive": [(730, "expire")],
}
RETENTION_KEEP = "keep"


def zone_of(path: Column, root: str = LAKE_ROOT) -> Column:
    """The path segment right after the lake root."""
    return _first_segment(_relative(path, root))


def apply_retention(
    files: DataFrame,
    as_of: str | dt.date,
    policy: Mapping[str, list[tuple[int, str]]] = RETENTION_POLICY,
    root: str = LAKE_ROOT,
) -> DataFrame:
    """Each dated file's lifecycle action by zone and age in days."""
    if isinstance(as_of, dt.date):
        as_of = as_of.isoformat()
    zone = zone_of(F.col("path"), root)
    age = F.datediff(F.lit(as_of).cast("date"), F.col("run_date"))
    action = None
    for zone_name, steps in policy.items():
        for min_age, label in steps:
            cond = (F.col("zone") == zone_name) & (F.col("age_days") >= min_age)
            action = F.when(cond, label) if action is None else action.when(cond, label)
    action = action.otherwise(RETENTION_KEEP) if action is not None else F.lit(RETENTION_KEEP)
    return files.select("path", zone.alias("zone"), "run_date", age.alias("age_days")).withColumn("action", action)


# Largest accepted drop file: exactly this size still passes.
MAX_DROP_BYTES = 10 * 1024**3


def audit_drop_files(manifest: DataFrame, listing: DataFrame, max_bytes: int = MAX_DROP_BYTES) -> DataFrame:
    """One row per declared path: missing, empty, too large, or ok."""
    declared = manifest.select("path").distinct()
    sizes = listing.select("path", F.col("size_bytes").alias("file_size"))
    joined = declared.join(sizes, "path", "left")
    status = (
        F.when(F.col("file_size").isNull(), "missing")
        .when(F.col("file_size") == 0, "empty")
        .when(F.col("file_size") > max_bytes, "too_large")
        .otherwise("ok")
    )
    return joined.select("path", "file_size", status.alias("status")).withColumn("passed", F.col("status") == "ok")


def verify_checksums(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each listed file's digest and size with what its sender declared.

    Manifest rows are joined on the exact path and folded per listed file:
    some declaration with the same digest (ignoring case) verifies it.
    """
    declared = manifest.select(
        "path", F.lower(F.col("expected_sha256")).alias("expected"), "expected_bytes", F.lit(True).alias("declared")
    )
    files = listing.select("path", "dataset", F.lower(F.col("sha256")).alias("actual"), "size_bytes")
    pairs = files.join(declared, "path", "left")
    per_file = pairs.groupBy("path", "dataset", "actual", "size_bytes").agg(
        F.count("declared").alias("declarations"),
        F.max(F.col("expected") == F.col("actual")).alias("digest_match"),
        F.max(F.col("expected_bytes") == F.col("size_bytes")).alias("size_match"),
    )
    status = (
        F.when(F.col("declarations") == 0, "undeclared")
        .when(F.col("actual").isNull(), "unverified")
        .when(F.coalesce(F.col("digest_match"), F.lit(False)), "verified")
        .otherwise("mismatch")
    )
    return per_file.select(
        "path",
        "dataset",
        status.alias("status"),
        F.when(F.col("declarations") > 0, F.coalesce(F.col("size_match"), F.lit(False))).alias("size_matches"),
    )
