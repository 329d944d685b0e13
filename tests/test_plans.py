"""Plan checks: key predicates reach the Parquet scan, resolution shuffles
once, and jobs over the log run no Python."""

from __future__ import annotations

import tempfile

import pytest

from ledgerflow import settings
from ledgerflow.operators import lookups, versions
from ledgerflow.plans import cells, dates, extracts, keys, loads, messages, positions
from ledgerflow.sources.tables import read_written


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prefix_reaches_the_scan(spark, small):
    plan = plan_text(positions.filter_key_prefix(spark, small, prefix="4251_"))
    assert "PushedFilters: [IsNotNull(row_key), StringStartsWith(row_key,4251_)]" in plan


def test_version_bound_reaches_the_scan(spark, small):
    plan = plan_text(positions.positions_as_of_version(spark, small, 1530403200000))
    assert "LessThanOrEqual(version,1530403200000)" in plan


def test_topic_reaches_the_scan(spark, small):
    plan = plan_text(messages.parse_account_xml(spark, small))
    assert "EqualTo(topic,ledger.accounts)" in plan


def test_resolution_shuffles_once(spark, small):
    plan = plan_text(positions.project_positions(spark, small))
    assert plan.count("Exchange") == 1


def test_paired_views_need_no_join(spark, small):
    for df in (
        positions.position_changes_between_versions(spark, small),
        positions.snapshot_current_mismatch(spark, small),
    ):
        plan = plan_text(df)
        assert "Join" not in plan and plan.count("Exchange") == 1


def test_message_is_parsed_once(spark, small):
    plan = plan_text(messages.key_hashed(spark, small))
    assert plan.count("ArrowEvalPython [") == 1


JOBS = [
    positions.latest_values, positions.version_history, positions.lookup_positions_by_keys,
    positions.position_validity_periods, positions.account_balance_movements, keys.validate_key_layout,
    keys.migrate_log_to_hashed_keys, cells.merge_cell_export_into_log,
    loads.hashed_key_range_counts, loads.lookup_hashed_positions, cells.cells_to_rows,
    cells.reconcile_cells_with_log, extracts.diff_symmetric, dates.split_date_ranges,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_per_row(spark, small, job):
    plan = plan_text(job(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_rankings_are_trimmed_before_the_shuffle(spark, small):
    # A partial WindowGroupLimit below the exchange caps what a hot key sends.
    for df in (positions.version_history(spark, small), versions.retain_versions(positions.read_log(spark, small), 3)):
        plan = plan_text(df)
        assert plan.count("WindowGroupLimit") == 2


def test_settings_trim_rankings_of_any_depth(spark, small):
    name = "spark.sql.optimizer.windowGroupLimitThreshold"
    spark.conf.set(name, settings.scale_settings()[name])
    try:
        log = positions.read_log(spark, small)
        for df in (versions.version_history(log, 5000), versions.retain_versions(log, 5000)):
            assert plan_text(df).count("WindowGroupLimit") == 2
    finally:
        spark.conf.unset(name)


def test_range_layout_combines_keys_before_the_range_exchange(spark, small):
    rows = loads.hashed_positions(positions.read_log(spark, small), one_per_write=False)
    plan = plan_text(loads.key_range_layout(rows))
    # Top-down: the range exchange sits above the hash exchange of the
    # de-duplication, whose partial aggregate runs before it.
    assert plan.index("Exchange rangepartitioning(row_key") < plan.index("Exchange hashpartitioning(row_key")


def test_a_table_not_written_yet_is_read_without_a_job(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/none"
    missing = read_written(spark, path, "row_key string, version bigint")
    assert missing.dtypes == [("row_key", "string"), ("version", "bigint")]
    assert plan_text(missing).startswith("LocalTableScan <empty>")
    assert missing.collect() == [] and missing.count() == 0


def test_existence_gate_stops_at_the_first_partition_with_a_row(spark):
    keys_in_eight = spark.range(0, 80, 1, 8).selectExpr("concat('777_', id) as row_key")
    spark.sparkContext.setJobGroup("gate", "existence gate")
    try:
        assert lookups.gate_open(keys_in_eight, "777")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("gate") for stage in tracker.getJobInfo(job).stageIds]
    assert [tracker.getStageInfo(stage).numTasks for stage in stages] == [1]


def test_existence_gate_looks_through_every_partition(spark):
    # Keys in the last partition only, twice; NULL keys match no prefix.
    late = spark.range(0, 80, 1, 8).selectExpr("if(id >= 78, '777_07-Mar-16', null) as row_key")
    assert lookups.gate_open(late, "777") and lookups.gate_open(late, "")
    assert not lookups.gate_open(late, "778")
    assert not lookups.gate_open(late.where("row_key is null"), "")
    assert not lookups.gate_open(late.where("false"), "")
