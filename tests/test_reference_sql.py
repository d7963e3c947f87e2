"""Every report equals its reference SQL (DuckDB) on small and on dirty data."""

import importlib
import os

import pytest

from oracle import assert_same, data_dir

PLAN_MODULES = ["customers", "sales", "profile", "behaviour", "quality", "corrections", "pricing", "repair"]
FOLDERS = ["sf0.001", "odd"]


def _cases():
    for mod in PLAN_MODULES:
        sql = importlib.import_module(f"ledgerline.plans.{mod}_sql")
        plans = importlib.import_module(f"ledgerline.plans.{mod}")
        for const in sorted(dir(sql)):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[:-4].lower()
                if hasattr(plans, name):
                    yield pytest.param(mod, name, const, id=f"{name}")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("mod,name,const", list(_cases()))
def test_report_matches_sql(spark, data_root, folder, mod, name, const):
    path = data_dir(folder)
    if not os.path.exists(path):
        pytest.skip(f"no {folder} tables")
    plans = importlib.import_module(f"ledgerline.plans.{mod}")
    sql = getattr(importlib.import_module(f"ledgerline.plans.{mod}_sql"), const)
    assert_same(getattr(plans, name)(spark, path), path, sql)


JOB_CASES = [
    ("customers_table", "CUSTOMERS_SQL"),
    ("products_table", "PRODUCTS_SQL"),
    ("order_lines_table", "ORDER_LINES_SQL"),
    ("build_sales_model", "ROW_COUNTS_SQL"),
    ("reload_raw_and_rebuild", "RELOADED_ROW_COUNTS_SQL"),
    ("publish_order_lines_by_year", "LINES_BY_YEAR_SQL"),
]


@pytest.mark.parametrize("job,const", JOB_CASES)
def test_job_output_matches_sql(spark, data_root, job, const):
    from ledgerline.plans import jobs, model_sql

    path = data_dir("odd")
    assert_same(getattr(jobs, job)(spark, path), path, getattr(model_sql, const))


def test_written_merge_matches_sql(spark):
    from ledgerline.plans import corrections_sql, jobs

    path = data_dir("odd")
    assert_same(jobs.merge_late_rows_job(spark, path), path, corrections_sql.MERGE_LATE_ROWS_SQL)
    assert_same(
        jobs.order_lines_after_corrections_job(spark, path), path, corrections_sql.ORDER_LINES_AFTER_CORRECTIONS_SQL
    )
    from ledgerline.plans import quality_sql

    assert_same(jobs.quarantine_invalid_rows_job(spark, path), path, quality_sql.QUARANTINE_INVALID_ROWS_SQL)
