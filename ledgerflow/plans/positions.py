"""Jobs that read the position change log (``position_writes``).

Every job resolves the log on read (see :mod:`ledgerflow.operators.versions`).
Key predicates are pushed below the resolution into the Parquet scan;
value predicates run after it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.keys import key_account, key_layout
from ledgerflow.operators import lookups, scans, versions
from ledgerflow.operators.balances import balance_movements, balances_on_days, monthly_statements
from ledgerflow.operators.periods import validity_periods
from ledgerflow.sources.tables import read_table, write_table
from ledgerflow.workspace import run_dir

LOG_TABLE = "position_writes"
LOOKUP_TABLE = "position_lookups"

# 2018-07-01, 2018-05-01 and 2018-10-01 00:00 UTC in epoch milliseconds.
DEFAULT_AS_OF_VERSION = 1530403200000
DEFAULT_CHANGES_FROM = 1525132800000
DEFAULT_CHANGES_TO = 1538352000000


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_TABLE)


def busiest_account(log: DataFrame) -> str:
    """The accountKey set by the most writes, ties to the smallest.

    A top-1 over a grouped count: Spark aggregates partially per task and
    keeps one row per task for the final pick; only that one value reaches
    the driver.
    """
    row = (
        log.where(F.col("accountKey").isNotNull())
        .groupBy("accountKey")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("accountKey").asc())
        .select("accountKey")
        .first()
    )
    return "" if row is None else row[0]


def busiest_date(log: DataFrame, account: str) -> str:
    """Among plain keys ``account_D``, the date D written most often, ties to
    the smallest. The account prefix is pushed into the scan."""
    row = (
        log.where(F.col("row_key").startswith(F.lit(account + "_")))
        .where((key_layout("row_key") == "plain") & (key_account("row_key") == F.lit(account)))
        .groupBy("row_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("row_key").asc())
        .select("row_key")
        .first()
    )
    return "" if row is None else row[0][len(account) + 1 :]


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the change log into the current table, written to a new path."""
    current = versions.latest_values(read_log(spark, data_dir))
    return write_table(current, f"{run_dir(spark, 'latest_values')}/current")


def scan_table(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("balance",)) -> DataFrame:
    """Whole-table scan of current values, projected to ``columns``."""
    log = read_log(spark, data_dir)
    values = [c for c in dict.fromkeys(columns) if c != "row_key"]
    current = versions.latest_values(log, values) if values else log.select("row_key").distinct()
    return current.select(*columns)


def filter_key_prefix(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Current rows whose key starts with ``prefix`` (default: the busiest
    account followed by ``_``)."""
    log = read_log(spark, data_dir)
    if prefix is None:
        prefix = busiest_account(log) + "_"
    return scans.filter_key_prefix(log, prefix)


def filter_columns_equal(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, object] | None = None,
    columns: Sequence[str] = ("row_key", "balance"),
) -> DataFrame:
    """Current rows where every condition holds or the column is unset."""
    conditions = {"units": "0"} if conditions is None else conditions
    current = versions.latest_values(read_log(spark, data_dir))
    return scans.filter_columns_equal(current, conditions, columns)


def account_positions(spark: SparkSession, data_dir: str, account: str | None = None) -> DataFrame:
    """All positions of an account by open key prefix."""
    log = read_log(spark, data_dir)
    account = busiest_account(log) if account is None else account
    return scans.account_positions(log, account)


def account_positions_exact(spark: SparkSession, data_dir: str, account: str | None = None) -> DataFrame:
    """Positions of an account whose key part ends at a separator."""
    log = read_log(spark, data_dir)
    account = busiest_account(log) if account is None else account
    return scans.account_positions(log, account, exact=True)


def account_date_positions(
    spark: SparkSession, data_dir: str, account: str | None = None, date: str | None = None
) -> DataFrame:
    """Positions of an account on one position date (plain and salted keys)."""
    log = read_log(spark, data_dir)
    account = busiest_account(log) if account is None else account
    date = busiest_date(log, account) if date is None else date
    return scans.account_date_positions(log, account, date)


def project_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current row as a position record."""
    return versions.as_positions(versions.latest_values(read_log(spark, data_dir)))


def count_matches(
    spark: SparkSession,
    data_dir: str,
    prefix: str | None = None,
    conditions: Mapping[str, object] | None = None,
) -> DataFrame:
    """Number of current rows under a key prefix passing the conditions."""
    log = read_log(spark, data_dir)
    prefix = busiest_account(log) if prefix is None else prefix
    current = scans.filter_key_prefix(log, prefix)
    if conditions:
        current = scans.filter_columns_equal(current, conditions)
    return scans.count_matches(current)


def scan_key_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current balances in ascending byte order of the key, with an ordinal."""
    current = versions.latest_values(read_log(spark, data_dir), ("balance",))
    return scans.scan_key_ordered(current, f"{run_dir(spark, 'scan_key_ordered')}/numbered")


def latest_version_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the version of its newest account-key cell."""
    return versions.latest_version_stamp(read_log(spark, data_dir))


def version_history(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """Up to ``n`` newest versions of every cell, newest first (every
    version when ``n`` is None)."""
    work = f"{run_dir(spark, 'version_history')}/ranked"
    return versions.version_history(read_log(spark, data_dir), n, work_path=work)


def positions_as_of_version(spark: SparkSession, data_dir: str, version: int = DEFAULT_AS_OF_VERSION) -> DataFrame:
    """The current table as it stood at ``version``."""
    return versions.latest_values_as_of(read_log(spark, data_dir), version)


def position_changes_between_versions(
    spark: SparkSession, data_dir: str, v1: int = DEFAULT_CHANGES_FROM, v2: int = DEFAULT_CHANGES_TO
) -> DataFrame:
    """Rows of the current table that differ between two versions."""
    return versions.changes_between_versions(read_log(spark, data_dir), v1, v2)


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving snapshot (newest whole write per key), written as a table."""
    snap = versions.snapshot(read_log(spark, data_dir))
    return write_table(snap, f"{run_dir(spark, 'snapshot_upsert')}/snapshot")


def snapshot_current_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the snapshot and the per-column current values disagree."""
    return versions.snapshot_mismatch(read_log(spark, data_dir))


def compact_position_log(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """The change log without replayed writes, written as a new log. Every
    read, also as of an old version, gives the same from it.

    With ``n``, only the ``n`` newest versions of every cell are kept, and
    reads as of versions before those differ."""
    log = read_log(spark, data_dir)
    compacted = log.distinct() if n is None else versions.retain_versions(log, n)
    return write_table(compacted, f"{run_dir(spark, 'compact_position_log')}/log")


def read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOOKUP_TABLE)


def lookup_positions_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current position for each requested row key, duplicates and
    misses kept."""
    return lookups.lookup_by_keys(read_log(spark, data_dir), read_lookups(spark, data_dir))


def snapshot_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot record for each requested row key, or NULLs."""
    return lookups.snapshot_lookup(read_log(spark, data_dir), read_lookups(spark, data_dir))


def position_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log as a history table: each key's states and how long each held."""
    return validity_periods(read_log(spark, data_dir), run_dir(spark, "position_validity_periods"))


def account_balance_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's balances by day, in the order of time, with the change
    since the one before."""
    return balance_movements(read_log(spark, data_dir), run_dir(spark, "account_balance_movements"))


def monthly_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening and closing balance of every account and month, also of months
    without positions."""
    return monthly_statements(read_log(spark, data_dir))


def balances_on_requested_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance in force on each requested account and day, which may be
    that of an earlier day."""
    return balances_on_days(read_log(spark, data_dir), read_lookups(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what each job above returns, over
# the input tables registered as views under their own names.

CURRENT_VALUES_CTE = """
current AS (
  SELECT row_key,
    first(accountKey ORDER BY version DESC, seq DESC) FILTER (WHERE accountKey IS NOT NULL) AS accountKey,
    first(balance ORDER BY version DESC, seq DESC) FILTER (WHERE balance IS NOT NULL) AS balance,
    first(units ORDER BY version DESC, seq DESC) FILTER (WHERE units IS NOT NULL) AS units
  FROM position_writes GROUP BY row_key
)"""

BUSIEST_ACCOUNT_CTE = """
busiest AS (
  SELECT accountKey AS a FROM position_writes WHERE accountKey IS NOT NULL
  GROUP BY accountKey ORDER BY count(*) DESC, accountKey LIMIT 1
)"""

LATEST_VALUES_SQL = f"WITH {CURRENT_VALUES_CTE} SELECT * FROM current"

SCAN_TABLE_SQL = f"WITH {CURRENT_VALUES_CTE} SELECT balance FROM current"

FILTER_KEY_PREFIX_SQL = f"""WITH {CURRENT_VALUES_CTE}, {BUSIEST_ACCOUNT_CTE}
SELECT c.* FROM current c, busiest b WHERE starts_with(c.row_key, b.a || '_')"""

FILTER_COLUMNS_EQUAL_SQL = f"""WITH {CURRENT_VALUES_CTE}
SELECT row_key, balance FROM current WHERE units = '0' OR units IS NULL"""

ACCOUNT_POSITIONS_SQL = f"""WITH {CURRENT_VALUES_CTE}, {BUSIEST_ACCOUNT_CTE}
SELECT 1 AS num, accountKey AS acctKey, balance, row_key AS date, units
FROM current, busiest WHERE starts_with(row_key, a)"""

ACCOUNT_POSITIONS_EXACT_SQL = f"""WITH {CURRENT_VALUES_CTE}, {BUSIEST_ACCOUNT_CTE}
SELECT 1 AS num, accountKey AS acctKey, balance, row_key AS date, units
FROM current, busiest
WHERE row_key = a OR starts_with(row_key, a || '_') OR starts_with(row_key, a || '-')"""

ACCOUNT_DATE_POSITIONS_SQL = f"""WITH {CURRENT_VALUES_CTE}, {BUSIEST_ACCOUNT_CTE},
busiest_date AS (
  SELECT substr(row_key, length(a) + 2) AS d FROM position_writes, busiest
  WHERE starts_with(row_key, a || '_')
    AND regexp_full_match(a, '[0-9]+(_INS[0-9]+)?')
    AND regexp_full_match(substr(row_key, length(a) + 2),
        '[0-9]{{2}}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{2}}')
  GROUP BY row_key, a ORDER BY count(*) DESC, row_key LIMIT 1
)
SELECT 1 AS num, accountKey AS acctKey, balance, row_key AS date, units
FROM current, busiest, busiest_date WHERE starts_with(row_key, a || '_' || d)"""

PROJECT_POSITIONS_SQL = f"""WITH {CURRENT_VALUES_CTE}
SELECT 1 AS num, accountKey AS acctKey, balance, row_key AS date, units FROM current"""

COUNT_MATCHES_SQL = f"""WITH {CURRENT_VALUES_CTE}, {BUSIEST_ACCOUNT_CTE}
SELECT count(*) AS matches FROM current, busiest WHERE starts_with(row_key, a)"""

SCAN_KEY_ORDERED_SQL = f"""WITH {CURRENT_VALUES_CTE}
SELECT row_number() OVER (ORDER BY row_key) AS ordinal, row_key, balance FROM current"""

LATEST_VERSION_STAMP_SQL = """
SELECT row_key, max(version) FILTER (WHERE accountKey IS NOT NULL) AS version
FROM position_writes GROUP BY row_key"""

VERSION_HISTORY_SQL = """
WITH cells AS (
  SELECT DISTINCT row_key, qualifier, version, seq, value FROM (
    SELECT row_key, 'accountKey' AS qualifier, version, seq, accountKey AS value FROM position_writes
    UNION ALL SELECT row_key, 'balance', version, seq, balance FROM position_writes
    UNION ALL SELECT row_key, 'units', version, seq, units FROM position_writes
  ) WHERE value IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC, seq DESC) AS rank
  FROM cells
)
SELECT row_key, qualifier, rank, version, seq, value FROM ranked WHERE rank <= 10"""

_AS_OF_CTE = """
{name} AS (
  SELECT row_key,
    first(accountKey ORDER BY version DESC, seq DESC) FILTER (WHERE accountKey IS NOT NULL) AS accountKey,
    first(balance ORDER BY version DESC, seq DESC) FILTER (WHERE balance IS NOT NULL) AS balance,
    first(units ORDER BY version DESC, seq DESC) FILTER (WHERE units IS NOT NULL) AS units
  FROM position_writes WHERE version <= {version} GROUP BY row_key
)"""

POSITIONS_AS_OF_VERSION_SQL = (
    "WITH " + _AS_OF_CTE.format(name="as_of", version=DEFAULT_AS_OF_VERSION) + " SELECT * FROM as_of"
)

POSITION_CHANGES_BETWEEN_VERSIONS_SQL = (
    "WITH "
    + _AS_OF_CTE.format(name="v1", version=DEFAULT_CHANGES_FROM)
    + ", "
    + _AS_OF_CTE.format(name="v2", version=DEFAULT_CHANGES_TO)
    + """
SELECT 'before' AS side, * FROM (SELECT * FROM v1 EXCEPT SELECT * FROM v2)
UNION ALL
SELECT 'after' AS side, * FROM (SELECT * FROM v2 EXCEPT SELECT * FROM v1)"""
)

_SNAPSHOT_CTE = """
snapshot AS (
  SELECT row_key, accountKey, balance, units, version, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY version DESC, seq DESC) AS rn
    FROM position_writes
  ) WHERE rn = 1
)"""

SNAPSHOT_UPSERT_SQL = f"WITH {_SNAPSHOT_CTE} SELECT * FROM snapshot"

SNAPSHOT_CURRENT_MISMATCH_SQL = f"""WITH {CURRENT_VALUES_CTE}, {_SNAPSHOT_CTE}
SELECT c.row_key,
  c.accountKey AS current_accountKey, c.balance AS current_balance, c.units AS current_units,
  s.accountKey AS snapshot_accountKey, s.balance AS snapshot_balance, s.units AS snapshot_units
FROM current c JOIN snapshot s USING (row_key)
WHERE c.accountKey IS DISTINCT FROM s.accountKey
   OR c.balance IS DISTINCT FROM s.balance
   OR c.units IS DISTINCT FROM s.units"""


LOOKUP_POSITIONS_BY_KEYS_SQL = f"""WITH {CURRENT_VALUES_CTE}
SELECT l.rowKey, l.batch_id, 1 AS num, c.accountKey AS acctKey, c.balance, c.row_key AS date, c.units
FROM position_lookups l LEFT JOIN current c ON l.rowKey = c.row_key"""

SNAPSHOT_LOOKUP_SQL = f"""WITH {_SNAPSHOT_CTE}
SELECT l.rowKey, l.batch_id, s.accountKey, s.balance, s.units
FROM position_lookups l LEFT JOIN snapshot s ON l.rowKey = s.row_key"""

COMPACT_POSITION_LOG_SQL = """
SELECT DISTINCT row_key, version, seq, accountKey, balance, units FROM position_writes"""


POSITION_VALIDITY_PERIODS_SQL = """
WITH writes AS (
  SELECT row_key, version,
    first(accountKey ORDER BY seq DESC) FILTER (WHERE accountKey IS NOT NULL) AS a,
    first(balance ORDER BY seq DESC) FILTER (WHERE balance IS NOT NULL) AS b,
    first(units ORDER BY seq DESC) FILTER (WHERE units IS NOT NULL) AS u
  FROM position_writes GROUP BY row_key, version
), states AS (
  SELECT row_key, version,
    last_value(a IGNORE NULLS) OVER w AS a, last_value(b IGNORE NULLS) OVER w AS b, last_value(u IGNORE NULLS) OVER w AS u
  FROM writes WINDOW w AS (PARTITION BY row_key ORDER BY version)
), begun AS (
  SELECT *, row_number() OVER w = 1 OR a IS DISTINCT FROM lag(a) OVER w
    OR b IS DISTINCT FROM lag(b) OVER w OR u IS DISTINCT FROM lag(u) OVER w AS begins
  FROM states WINDOW w AS (PARTITION BY row_key ORDER BY version)
)
SELECT row_key, version AS valid_from, lead(version) OVER (PARTITION BY row_key ORDER BY version) AS valid_to,
  a AS accountKey, b AS balance, u AS units
FROM begun WHERE begins"""
