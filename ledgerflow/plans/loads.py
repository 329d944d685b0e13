"""Jobs that write position tables: versioned seeding, salted bulk loads,
hashed-key loads with a key manifest, range layouts and range reports.

Writes go to fresh folders under the shared checkpoint folder; every job
returns what it wrote, read back from the files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import keys
from ledgerflow.operators import scans, versions
from ledgerflow.plans.positions import read_log, read_lookups
from ledgerflow.sources.tables import append_table, write_table
from ledgerflow.workspace import run_dir


def seed_versioned_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log's rows into an empty log in two batches (even, then odd
    ``seq``), each keeping its own version, and resolve what was written.

    Every batch is an append: the log keeps every version, and the order in
    which batches land does not change the resolved table.
    """
    log_path = f"{run_dir(spark, 'seed_versioned_positions')}/log"
    source = read_log(spark, data_dir).select("row_key", "version", "seq", *versions.VALUE_COLUMNS)
    append_table(source.where(F.col("seq") % 2 == 0), log_path)
    append_table(source.where(F.col("seq") % 2 != 0), log_path)
    return versions.latest_values(spark.read.parquet(log_path))


def load_positions(log: DataFrame, *, one_per_write: bool = True) -> DataFrame:
    """Positions to load, one per distinct write (``seq``).

    Taken from writes that set accountKey and balance and whose key starts
    with ``accountKey_``; ``date`` is the key text after that prefix up to
    the next ``_``. Replayed writes are exact copies, so callers that group
    or de-duplicate afterwards pass ``one_per_write=False`` and save a
    shuffle of the whole log.
    """
    rest = F.expr("substr(row_key, length(accountKey) + 2)")
    positions = (
        log.where(
            F.col("accountKey").isNotNull()
            & F.col("balance").isNotNull()
            & F.col("row_key").startswith(F.concat(F.col("accountKey"), F.lit("_")))
        )
        .select(
            "seq",
            F.col("accountKey").alias("acctKey"),
            F.substring_index(rest, "_", 1).alias("date"),
            "balance",
            "units",
        )
    )
    return positions.dropDuplicates(["seq"]) if one_per_write else positions


def bulk_load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write positions under ``account_date_salt`` keys and read them back.

    The salt comes from the write's ``seq``, so a retried task writes the
    same keys, and repeated writes for one account and date stay separate
    rows.
    """
    table = f"{run_dir(spark, 'bulk_load_positions')}/positions"
    positions = load_positions(read_log(spark, data_dir))
    rows = positions.select(
        "seq",
        keys.salted_key(keys.composite_key("acctKey", "date"), "seq").alias("row_key"),
        F.col("acctKey").alias("accountKey"),
        "balance",
        "units",
    )
    append_table(rows, table)
    return spark.read.parquet(table)


def hashed_positions(log: DataFrame, *, one_per_write: bool = True) -> DataFrame:
    """Load positions keyed by ``MD5(account)_account_date``."""
    return load_positions(log, one_per_write=one_per_write).withColumn("row_key", keys.hashed_key("acctKey", "date"))


def load_positions_with_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write positions under hashed keys, then a manifest of the keys
    produced (one row per account and key) to drive later lookups."""
    work = run_dir(spark, "load_positions_with_manifest")
    positions = write_table(hashed_positions(read_log(spark, data_dir)), f"{work}/positions")
    manifest = positions.select(F.col("acctKey").alias("accountKey"), "row_key").distinct()
    return write_table(manifest, f"{work}/manifest")


def key_range_layout(rows: DataFrame) -> DataFrame:
    """Distinct row keys with their ``range_id``, range-partitioned on the
    key and sorted by range and key within each task, ready for a write
    partitioned by ``range_id``.

    Keys are de-duplicated before the range exchange: the partial aggregate
    combines a key written many times inside each map task, so no range
    task receives every copy of a hot key.
    """
    return (
        rows.select("row_key")
        .distinct()
        .repartitionByRange(F.col("row_key"))
        .withColumn("range_id", keys.range_id("row_key"))
        .sortWithinPartitions("range_id", "row_key")
    )


def layout_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the hashed-key table out in twenty equal ranges of the hex key space.

    Rows are range-partitioned on the key and sorted within each task, then
    written partitioned by ``range_id``: every task covers a contiguous key
    span, so each range folder holds sorted files, and the work is spread
    over as many tasks as the data needs rather than one task per range.
    """
    table = f"{run_dir(spark, 'layout_key_ranges')}/ranges"
    rows = key_range_layout(hashed_positions(read_log(spark, data_dir), one_per_write=False))
    rows.write.partitionBy("range_id").parquet(table)
    return spark.read.parquet(table).select("row_key", F.col("range_id").cast("int"))


def _every_range(rows: DataFrame, counts: tuple[str, ...]) -> DataFrame:
    """Sums of the ``counts`` columns of ``rows`` per ``range_id``, for every
    range id, zero where a range holds no rows.

    A row of zeros per range is added to the rows and everything is summed
    in one aggregation, combined in each task before the shuffle, so each
    task sends at most one row per range; this is cheaper than an outer
    join with the range list.
    """
    zeros = rows.sparkSession.range(keys.RANGE_COUNT).select(
        F.col("id").cast("int").alias("range_id"), *[F.lit(0).cast("long").alias(c) for c in counts]
    )
    return (
        rows.select(F.col("range_id").cast("int").alias("range_id"), *[F.col(c).cast("long") for c in counts])
        .unionByName(zeros)
        .groupBy("range_id")
        .agg(*[F.sum(c).alias(c) for c in counts])
    )


def hashed_key_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and accounts per range of the hashed layout, empty ranges included.

    Counting goes through (range, account) first, so an account holding a
    large share of the keys is summed per task before any shuffle.
    """
    manifest = (
        hashed_positions(read_log(spark, data_dir), one_per_write=False)
        .select(F.col("acctKey").alias("accountKey"), "row_key")
        .distinct()
    )
    per_account = manifest.groupBy(keys.range_id("row_key").alias("range_id"), "accountKey").agg(
        F.count(F.lit(1)).alias("keys")
    )
    return _every_range(per_account.select("range_id", "keys", F.lit(1).alias("accounts")), ("keys", "accounts"))


def scan_key_ranges(
    spark: SparkSession, data_dir: str, conditions: Mapping[str, object] | None = None
) -> DataFrame:
    """Rows and matches of an equality scan per key range of the current
    table, empty ranges reported as zero."""
    conditions = {"units": "0"} if conditions is None else conditions
    current = versions.latest_values(read_log(spark, data_dir))
    passes = scans.equality_condition(current, conditions)
    per_row = current.select(
        keys.range_id("row_key").alias("range_id"),
        F.lit(1).alias("rows"),
        F.when(passes, 1).otherwise(0).alias("matches"),
    )
    return _every_range(per_row, ("rows", "matches"))


def lookup_hashed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored positions of the requested accounts in a hashed-key table.

    Each requested account's hash prefix is rebuilt and matched with an
    equi-join on the 32-character hash, then checked against the full
    ``hash_account_`` prefix, so the lookup never compares every account
    with every key. The join comes before versions are resolved: only the
    requested accounts' rows are resolved, and when the account list is
    small Spark broadcasts it, so the table is filtered without a shuffle.
    A hashed key names one account, so each key matches at most one request.
    """
    rows = hashed_positions(read_log(spark, data_dir), one_per_write=False).select(
        F.col("row_key").alias("hashed_key"), "seq", "balance", "units", F.substring("row_key", 1, 32).alias("_hash")
    )
    accounts = (
        read_lookups(spark, data_dir)
        .where(F.col("rowKey").isNotNull())
        .select(F.substring_index("rowKey", "_", 1).alias("account"))
        .distinct()
        .select("account", keys.account_hash("account").alias("_hash"), keys.hashed_prefix("account").alias("_prefix"))
    )
    matched = rows.join(accounts, "_hash").where(F.col("hashed_key").startswith(F.col("_prefix")))
    return (
        matched.groupBy("account", "hashed_key")
        .agg(F.max_by(F.struct("balance", "units"), F.col("seq")).alias("_p"))
        .select("account", "hashed_key", "_p.balance", "_p.units")
    )


# Reference SQL (DuckDB dialect) for the jobs above.

_SALT = "CAST(('0x' || substr(md5(CAST(seq AS VARCHAR)), 1, 8))::BIGINT - 2147483648 AS VARCHAR)"

LOAD_POSITIONS_CTE = """
load AS (
  SELECT DISTINCT seq, accountKey AS acctKey,
    split_part(substr(row_key, length(accountKey) + 2), '_', 1) AS date, balance, units
  FROM position_writes
  WHERE accountKey IS NOT NULL AND balance IS NOT NULL AND starts_with(row_key, accountKey || '_')
), hashed AS (
  SELECT *, upper(md5(acctKey)) || '_' || acctKey || '_' || date AS row_key FROM load
)"""

RANGES_CTE = """
bounds AS (SELECT printf('%08X', i * 214748364) AS b FROM range(1, 20) t(i)),
ranges AS (SELECT CAST(i AS INTEGER) AS range_id FROM range(0, 20) t(i))"""

BULK_LOAD_POSITIONS_SQL = f"""WITH {LOAD_POSITIONS_CTE}
SELECT seq, acctKey || '_' || date || '_' || {_SALT} AS row_key, acctKey AS accountKey, balance, units
FROM load"""

LOAD_POSITIONS_WITH_MANIFEST_SQL = f"""WITH {LOAD_POSITIONS_CTE}
SELECT DISTINCT acctKey AS accountKey, row_key FROM hashed"""

LAYOUT_KEY_RANGES_SQL = f"""WITH {LOAD_POSITIONS_CTE}, {RANGES_CTE}
SELECT k.row_key, CAST((SELECT count(*) FROM bounds WHERE b <= k.row_key) AS INTEGER) AS range_id
FROM (SELECT DISTINCT row_key FROM hashed) k"""

HASHED_KEY_RANGE_COUNTS_SQL = f"""WITH {LOAD_POSITIONS_CTE}, {RANGES_CTE},
keyed AS (
  SELECT DISTINCT acctKey, row_key, (SELECT count(*) FROM bounds WHERE b <= row_key) AS range_id FROM hashed
)
SELECT r.range_id, count(k.row_key) AS keys, count(DISTINCT k.acctKey) AS accounts
FROM ranges r LEFT JOIN keyed k ON k.range_id = r.range_id GROUP BY r.range_id"""

SCAN_KEY_RANGES_SQL = f"""WITH {RANGES_CTE},
current AS (
  SELECT row_key,
    first(units ORDER BY version DESC, seq DESC) FILTER (WHERE units IS NOT NULL) AS units
  FROM position_writes GROUP BY row_key
), keyed AS (
  SELECT *, (SELECT count(*) FROM bounds WHERE b <= row_key) AS range_id FROM current
)
SELECT r.range_id, count(k.row_key) AS rows,
  count(k.row_key) FILTER (WHERE k.units = '0' OR k.units IS NULL) AS matches
FROM ranges r LEFT JOIN keyed k ON k.range_id = r.range_id GROUP BY r.range_id"""

LOOKUP_HASHED_POSITIONS_SQL = f"""WITH {LOAD_POSITIONS_CTE},
stored AS (
  SELECT row_key AS hashed_key, balance, units FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY seq DESC) AS rn FROM hashed
  ) WHERE rn = 1
), accounts AS (
  SELECT DISTINCT split_part(rowKey, '_', 1) AS account FROM position_lookups WHERE rowKey IS NOT NULL
)
SELECT a.account, s.hashed_key, s.balance, s.units
FROM stored s JOIN accounts a
  ON starts_with(s.hashed_key, upper(md5(a.account)) || '_' || a.account || '_')"""
