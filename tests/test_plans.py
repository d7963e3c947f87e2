"""Plan checks: reports stay in the JVM and never rank all customers in one task."""

import pytest

from oracle import data_dir
from ledgerline.plans import corrections, customers, profile, repair, sales
from ledgerline.sources.tables import read_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [
        customers.customer_totals,
        customers.customer_scorecard,
        customers.purchase_sequence,
        sales.category_profitability,
        sales.regional_performance,
        profile.customer_value_summary,
    ],
)
def test_no_python_evaluation(spark, report):
    plan = _plan(report(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_distributed_ranking_has_no_global_rank_window(spark):
    plan = _plan(customers.customer_ranking(spark, data_dir("sf0.001")))
    assert "rank(" not in plan and "ntile(" not in plan


def test_running_total_never_windows_a_whole_customer(spark):
    df = customers.purchase_sequence(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The line-level numbering is partitioned by customer, day and order.
    for spec in plan.split("row_number()")[1:]:
        head = spec.split("specifiedwindowframe")[0]
        assert "order_id" in head and "order_date" in head


def test_repeated_lines_are_formed_last(spark):
    df = customers.purchase_sequence_fanout(spark, data_dir("sf0.001"))
    after_joins = df._jdf.queryExecution().executedPlan().toString().split("Join ")[0]
    assert "explode(" in after_joins and "Exchange" not in after_joins and "Window" not in after_joins


def test_repaired_rows_are_moved_once(spark):
    df = repair.repair_rows(read_raw(spark, data_dir("sf0.001")))
    # Above the union of whole rows with what is to change in them.
    assert df._jdf.queryExecution().executedPlan().toString().split("Union")[0].count("Exchange") == 1


@pytest.mark.parametrize("report", [corrections.merge_late_rows, corrections.late_rows_change_log])
def test_versions_of_records_are_compared_after_they_are_moved(spark, report):
    plan = report(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # No sorting or aggregation of whole rows between a file and the first exchange.
    below = [part.split("FileScan")[0] for part in plan.split("Exchange hashpartitioning(row_id")[1:]]
    assert below and not any("Aggregate" in part or "Sort" in part for part in below)


def test_subtotals_move_each_order_once(spark):
    plan = sales.sales_subtotals(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "order_id" in line]
    assert moved and not any("by_region" in line for line in moved)
