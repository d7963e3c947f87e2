"""Table-writing jobs: idempotent builds, restarts, reloads, publishing and merges."""

import os

from pyspark.sql import functions as F

from oracle import data_dir
from ledgerline.plans import jobs
from ledgerline.plans.corrections import latest_versions
from ledgerline.plans.profile import row_counts
from ledgerline.sources.tables import read_raw, read_table, write_table


def _counts(df):
    return {r.tbl: r.rows for r in df.collect()}


def _unfinished(df, location, number=1):
    """A version whose write was stopped after its data files."""
    out = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    out.parquet(f"{location}/version-{number:08d}-stopped")


def test_a_stopped_replacement_leaves_the_old_table(spark, workdir):
    write_table(spark.range(3), workdir, "t")
    _unfinished(spark.range(9), workdir + "/t", 2)
    assert read_table(spark, workdir, "t").count() == 3
    os.makedirs(workdir + "/t/version-00000003-empty")  # stopped before its first file
    assert read_table(spark, workdir, "t").count() == 3
    assert not write_table(spark.range(5), workdir, "t", replace=False)
    write_table(read_table(spark, workdir, "t").limit(2), workdir, "t")
    assert read_table(spark, workdir, "t").count() == 2


def test_a_rerun_of_a_stopped_merge_keeps_earlier_batches(spark, workdir):
    folder = data_dir("odd")
    merged = sorted(map(tuple, jobs.merge_late_rows_job(spark, folder, workdir).collect()), key=str)
    _unfinished(spark.range(1), workdir + "/order_rows", 2)
    assert sorted(map(tuple, read_table(spark, workdir, "order_rows").collect()), key=str) == merged
    again = jobs.merge_late_rows_job(spark, folder, workdir)
    assert sorted(map(tuple, again.collect()), key=str) == merged


def test_build_is_create_if_absent(spark, workdir):
    folder = data_dir("sf0.001")
    ns = workdir + "/model"
    first = _counts(jobs.build_sales_model(spark, folder, ns))
    assert first == _counts(row_counts(spark, folder))
    stamp = os.path.getmtime(ns + "/customers")
    assert _counts(jobs.build_sales_model(spark, folder, ns)) == first
    assert os.path.getmtime(ns + "/customers") == stamp


def test_restart_after_stop_rebuilds_missing_tables(spark, workdir):
    folder = data_dir("odd")
    ns = workdir + "/model"
    jobs.load_raw_into(read_raw(spark, folder), ns)
    raw = read_table(spark, ns, "order_rows")
    write_table(jobs.build_customers(raw), ns, "customers")
    # A products write that never finished leaves a version without its end mark.
    _unfinished(raw.select("product_id").limit(3), ns + "/products")
    assert _counts(jobs.restart_model_build(spark, ns)) == _counts(row_counts(spark, folder))


def test_reload_replaces_every_table(spark, workdir):
    folder = data_dir("sf0.001")
    got = _counts(jobs.reload_raw_and_rebuild(spark, folder, workdir + "/model"))
    late = read_raw(spark, folder, "late_rows")
    from ledgerline.plans.model import SalesModel

    assert got == _counts(row_counts(SalesModel(late)))


def test_publish_by_year_replaces_output(spark, workdir):
    folder = data_dir("odd")
    target = workdir + "/pub"
    once = {r.year: r.lines for r in jobs.publish_order_lines_by_year(spark, folder, target).collect()}
    twice = {r.year: r.lines for r in jobs.publish_order_lines_by_year(spark, folder, target).collect()}
    assert once == twice and None in once
    assert sum(once.values()) == _counts(row_counts(spark, folder))["order_lines"]


def test_merge_is_idempotent_and_order_free(spark):
    folder = data_dir("odd")
    current, batch = read_raw(spark, folder), read_raw(spark, folder, "late_rows")
    once = latest_versions(current, batch)
    twice = latest_versions(once, batch)
    halves = batch.randomSplit([0.5, 0.5], seed=4)
    pieces = latest_versions(latest_versions(current, halves[1]), halves[0])

    def rows(df):
        return sorted(tuple(r) for r in df.orderBy("row_id").collect())

    assert rows(once) == rows(twice) == rows(pieces)
    assert once.count() == current.select("row_id").union(batch.select("row_id")).distinct().count()


def test_full_report_writes_every_report(spark, workdir):
    got = {r.report: r.rows for r in jobs.full_sales_report(spark, data_dir("sf0.001"), workdir + "/run").collect()}
    assert set(got) == {"row_counts", *jobs.REPORTS}
    assert got["row_counts"] == 4 and got["totals_reconciliation"] == 5


def test_quarantine_split_keeps_every_row(spark, workdir):
    folder = data_dir("odd")
    quarantine = jobs.quarantine_invalid_rows_job(spark, folder, workdir + "/q")
    clean = read_table(spark, workdir + "/q", "clean_rows")
    assert quarantine.count() + clean.count() == read_raw(spark, folder).count()
    assert quarantine.where(F.size("reasons") == 0).count() == 0
