"""Daily database and log jobs: profiles against SQL, landed files, reruns and resumes."""

import datetime as dt
import tempfile

import pytest

from tests.helpers import assert_same_rows, duck
from verdant.plans import db_job, landing_jobs, log_job
from verdant.schemas import WAREHOUSE_SPECS
from verdant.sources import storage


def _fresh():
    return tempfile.mkdtemp(prefix="verdant-test-")


def test_db_bootstrap_run_matches_sql(spark, sf001):
    landing = _fresh()
    assert_same_rows(db_job.db_bootstrap_run(spark, sf001, landing, "2024-06-19"), duck(sf001), db_job.DB_BOOTSTRAP_RUN_SQL)
    assert db_job.saved_runs(spark, landing) == {dt.date(2024, 6, 19): "first"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_daily_run_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(log_job.run_log_daily_run(spark, root), duck(root), log_job.LOG_DAILY_RUN_SQL)


def test_log_backfill_matches_sql_and_resumes(spark, sf001):
    landing = _fresh()
    entries = log_job._entries(spark, sf001)
    log_job.log_backfill_days(spark, entries, landing, "2024-06-01", "2024-06-03").count()
    out = log_job.log_backfill_days(spark, entries, landing, "2024-06-01", "2024-06-30")
    assert_same_rows(out, duck(sf001), log_job.LOG_BACKFILL_DAYS_SQL)
    names = storage.list_names(spark, f"{landing}/2024-06-30")
    assert {"transformed_open_category.csv", "transformed_open_product.csv", "transformed_search_product.csv"} <= set(names)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_round_trips(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(landing_jobs.run_csv_export(spark, root), duck(root), landing_jobs.CSV_EXPORT_SQL)
    assert_same_rows(landing_jobs.run_csv_typed_load(spark, root), duck(root), landing_jobs.CSV_TYPED_LOAD_SQL)


def test_landing_publish_twice_leaves_one_copy(spark, sf001):
    landing = _fresh()
    first = {r.table_name: r.row_count for r in landing_jobs.landing_publish(spark, sf001, landing, "2024-06-19").collect()}
    second = {r.table_name: r.row_count for r in landing_jobs.landing_publish(spark, sf001, landing, "2024-06-19").collect()}
    assert first == second and len(first) == 10


def test_inferred_scan_names_tables_by_stem(spark, sf001):
    report = landing_jobs.run_csv_inferred_scan(spark, sf001)
    tables = {r.table_name for r in report.select("table_name").distinct().collect()}
    assert "shop_transactions" in tables and len(tables) == 10
    types = {(r.table_name, r.column_name): r.inferred_type for r in report.collect()}
    assert types[("transaction_items", "quantity")] in ("int", "bigint")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scheduled_runs_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(db_job.run_db_scheduled_runs(spark, root), duck(root), db_job.DB_SCHEDULED_RUNS_SQL)


def test_a_failed_first_run_is_repeated_as_a_first_run(spark, monkeypatch):
    """Hand-worked: one row from before the first run's day, one of it, and one of the day after."""
    day = [dt.datetime(2024, 6, d, 10) for d in (1, 17, 18)]
    rows = [("a", day[0], day[0], 1), ("b", day[1], day[1], 2), ("b", day[1], day[1], 2), ("c", day[2], None, 3)]
    tables = {"things": spark.createDataFrame(rows, "id string, created_at timestamp_ntz, updated_at timestamp_ntz, n int")}
    landing = _fresh()

    def run(date, **options):
        return [tuple(r)[1:] for r in db_job.db_scheduled_run(spark, tables, landing, date, **options).collect()]

    with monkeypatch.context() as m:
        m.setattr(db_job, "write_daily_csv", lambda *a: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            run("2024-06-17")
    assert run("2024-06-17") == [("first", "things", 3, 2)]
    assert run("2024-06-18") == [("daily", "things", 1, 1)]
    assert run("2024-06-19") == [("daily", "things", 0, 0)]
    assert run("2024-06-18", force_first=True) == [("first", "things", 4, 3)]
    with pytest.raises(FileExistsError):
        db_job.db_bootstrap_run(spark, tables, landing, "2024-06-20")
