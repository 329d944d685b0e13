"""Position-log jobs against their reference SQL, on regular and odd data."""

from __future__ import annotations

import pytest

from ledgerflow.plans import positions as P
from tests.compare import assert_same_rows

CASES = {
    "latest_values": (P.latest_values, P.LATEST_VALUES_SQL),
    "scan_table": (P.scan_table, P.SCAN_TABLE_SQL),
    "filter_key_prefix": (P.filter_key_prefix, P.FILTER_KEY_PREFIX_SQL),
    "filter_columns_equal": (P.filter_columns_equal, P.FILTER_COLUMNS_EQUAL_SQL),
    "account_positions": (P.account_positions, P.ACCOUNT_POSITIONS_SQL),
    "account_positions_exact": (P.account_positions_exact, P.ACCOUNT_POSITIONS_EXACT_SQL),
    "account_date_positions": (P.account_date_positions, P.ACCOUNT_DATE_POSITIONS_SQL),
    "project_positions": (P.project_positions, P.PROJECT_POSITIONS_SQL),
    "count_matches": (P.count_matches, P.COUNT_MATCHES_SQL),
    "scan_key_ordered": (P.scan_key_ordered, P.SCAN_KEY_ORDERED_SQL),
    "latest_version_stamp": (P.latest_version_stamp, P.LATEST_VERSION_STAMP_SQL),
    "version_history": (P.version_history, P.VERSION_HISTORY_SQL),
    "positions_as_of_version": (P.positions_as_of_version, P.POSITIONS_AS_OF_VERSION_SQL),
    "position_changes_between_versions": (
        P.position_changes_between_versions,
        P.POSITION_CHANGES_BETWEEN_VERSIONS_SQL,
    ),
    "snapshot_upsert": (P.snapshot_upsert, P.SNAPSHOT_UPSERT_SQL),
    "snapshot_current_mismatch": (P.snapshot_current_mismatch, P.SNAPSHOT_CURRENT_MISMATCH_SQL),
    "compact_position_log": (P.compact_position_log, P.COMPACT_POSITION_LOG_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_scan_returns_the_key(spark, small):
    keys = {r[0] for r in P.scan_table(spark, small, ["row_key"]).collect()}
    both = P.scan_table(spark, small, ["row_key", "balance"])
    assert both.columns == ["row_key", "balance"] and {r[0] for r in both.collect()} == keys
