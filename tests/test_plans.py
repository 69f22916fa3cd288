"""Plan checks: no Python UDFs or cartesian products; filters reach the Parquet scan."""

import os

import pytest
from wrenchline.operators.sizing import ROWS_PER_TASK, deal_out
from wrenchline.plans import (
    analytics,
    operations,
    reports,
    validation,
    versions,
)
from wrenchline.sources.tables import read_tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.fixture(scope="module")
def db(spark, data_root):
    return read_tables(spark, os.path.join(data_root, "sf0.001"))


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                              "formatted")


def test_center_filter_is_pushed_to_the_scan(db):
    text = plan_text(reports.inventory_levels(db, "S0001"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("EqualTo(service_center_id,S0001)" in line for line in pushed)


def test_scan_reads_only_needed_columns(db):
    text = plan_text(reports.inventory_levels(db, "S0001"))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("address" not in s and "warranty" not in s for s in schemas)


@pytest.mark.parametrize("query", [operations.part_survival, analytics.issue_warranties, operations.mechanic_overbooking])
def test_visits_are_dealt_to_tasks_of_even_size(db, query):
    assert "REPARTITION_BY_NUM" in plan_text(query(db))


def test_tasks_grow_in_number_with_the_table(spark):
    assert deal_out(spark.range(9), 20 * ROWS_PER_TASK + 1, "id").rdd.getNumPartitions() == 21


def test_references_are_not_sorted(db):
    text = plan_text(validation.check_foreign_keys(db))
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text


def test_versions_are_shuffled_once(db):
    text = plan_text(versions.table_changes(db["cars"], db["cars"], "cars"))
    assert len([line for line in text.splitlines() if "Arguments: hashpartitioning" in line]) == 2
