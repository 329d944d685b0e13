"""Key jobs over the position log: deterministic salting and key-layout
validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import keys
from ledgerflow.operators.migration import migrate_to_hashed_keys
from ledgerflow.operators.versions import latest_values
from ledgerflow.plans.positions import read_log
from ledgerflow.sources.tables import write_table
from ledgerflow.workspace import run_dir


def key_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each write (distinct ``seq``) re-keyed as ``row_key_salt``; the salt
    derives from ``seq`` so a retried job writes the same keys."""
    writes = read_log(spark, data_dir).select("seq", "row_key").dropDuplicates(["seq"])
    return writes.select(
        "seq", keys.salt("seq").alias("salt"), keys.salted_key("row_key", "seq").alias("salted_key")
    )


def validate_key_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every distinct row key as plain, salted, dash or invalid,
    and write the invalid keys to a quarantine table."""
    classified = (
        read_log(spark, data_dir)
        .select("row_key")
        .distinct()
        .select(
            "row_key",
            keys.key_layout("row_key").alias("layout"),
            keys.key_account("row_key").alias("account"),
            keys.key_date("row_key").alias("date"),
        )
    )
    work = run_dir(spark, "validate_key_layout")
    classified = write_table(classified, f"{work}/layouts")
    write_table(classified.where(F.col("layout") == "invalid").select("row_key"), f"{work}/quarantine")
    return classified


def migrate_log_to_hashed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the position log to hashed keys and read the current table from
    the migrated log."""
    migrated = migrate_to_hashed_keys(read_log(spark, data_dir), run_dir(spark, "migrate_log_to_hashed_keys"))
    return latest_values(migrated).withColumnRenamed("row_key", "hashed_key")


# Reference SQL (DuckDB dialect) for the jobs above.

SALT_SQL_EXPR = "CAST(('0x' || substr(md5(CAST(seq AS VARCHAR)), 1, 8))::BIGINT - 2147483648 AS INTEGER)"

KEY_SALTED_SQL = f"""
SELECT DISTINCT seq, {SALT_SQL_EXPR} AS salt, row_key || '_' || CAST({SALT_SQL_EXPR} AS VARCHAR) AS salted_key
FROM position_writes"""

_ACCT = "[0-9]+(?:_INS[0-9]+)?"
_DATE = "[0-9]{2}-(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2}"

VALIDATE_KEY_LAYOUT_SQL = f"""
WITH k AS (SELECT DISTINCT row_key FROM position_writes),
c AS (
  SELECT row_key, CASE
    WHEN regexp_full_match(row_key, '{_ACCT}_{_DATE}') THEN 'plain'
    WHEN regexp_full_match(row_key, '{_ACCT}_{_DATE}_-?[0-9]+') THEN 'salted'
    WHEN regexp_full_match(row_key, '{_ACCT}-{_DATE}') THEN 'dash'
    ELSE 'invalid' END AS layout
  FROM k
)
SELECT row_key, layout,
  CASE WHEN layout <> 'invalid' THEN regexp_extract(row_key, '^({_ACCT})[_-]{_DATE}', 1) END AS account,
  CASE WHEN layout <> 'invalid' THEN regexp_extract(row_key, '^(?:{_ACCT})[_-]({_DATE})', 1) END AS date
FROM c"""


MIGRATE_LOG_TO_HASHED_KEYS_SQL = f"""
WITH writes AS (
  SELECT *, regexp_extract(row_key, '^({_ACCT})[_-]{_DATE}', 1) AS account FROM position_writes
  WHERE regexp_full_match(row_key, '{_ACCT}(_{_DATE}(_-?[0-9]+)?|-{_DATE})')
)
SELECT upper(md5(account)) || '_' || account || '_' || substr(row_key, length(account) + 2) AS hashed_key,
  first(accountKey ORDER BY version DESC, seq DESC) FILTER (WHERE accountKey IS NOT NULL) AS accountKey,
  first(balance ORDER BY version DESC, seq DESC) FILTER (WHERE balance IS NOT NULL) AS balance,
  first(units ORDER BY version DESC, seq DESC) FILTER (WHERE units IS NOT NULL) AS units
FROM writes GROUP BY hashed_key"""
