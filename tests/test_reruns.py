"""Jobs that stop half-way or run again: nothing is lost, doubled or wrongly called complete."""

import datetime as dt
import tempfile

import pytest

from tests.helpers import rows_of_spark
from verdant.operators.events import event_rows, local_day_filter, local_days_filter
from verdant.plans import db_job, log_job
from verdant.plans import warehouse_jobs as wj
from verdant.sources import storage
from verdant.sources.logs import read_log_entries
from verdant.sources.operational import read_table

DAY = dt.date(2024, 6, 19)


def test_a_failed_rerun_leaves_the_day_incomplete(spark, sf001, monkeypatch):
    landing = tempfile.mkdtemp(prefix="verdant-landing-")
    entries = read_log_entries(spark, f"{sf001}/app_log_entries.parquet")
    folder = f"{landing}/{DAY.isoformat()}"
    log_job.land_log_day(spark, entries, landing, DAY)
    assert storage.is_complete(spark, folder, log_job.COMPLETE_MARKER)
    with monkeypatch.context() as m:
        m.setattr(log_job, "write_daily_csv", lambda *a: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            log_job.land_log_day(spark, entries, landing, DAY)
    assert not storage.is_complete(spark, folder, log_job.COMPLETE_MARKER)
    log_job.log_backfill_days(spark, entries, landing, DAY, DAY)
    assert storage.is_complete(spark, folder, log_job.COMPLETE_MARKER)


def test_reloading_an_empty_day_clears_it(spark, sf001):
    warehouse = tempfile.mkdtemp(prefix="verdant-wh-")
    entries = read_log_entries(spark, f"{sf001}/app_log_entries.parquet")
    wj.load_event_days(spark, warehouse, entries, "2024-06-18", "2024-06-20")
    wj.load_event_days(spark, warehouse, entries.limit(0), DAY, DAY)
    left = event_rows(local_days_filter(entries, "2024-06-18", "2024-06-20")).where(f"local_date != DATE '{DAY}'")
    assert rows_of_spark(wj.read_event_tables(spark, warehouse)) == rows_of_spark(left.select("event_table", "timestamp", "user_id", "argument"))


def test_tables_can_be_given_as_dataframes_and_first_runs_are_not_repeated(spark, sf001):
    tables = {n: read_table(spark, sf001, n) for n in ("users", "vouchers")}
    landing = tempfile.mkdtemp(prefix="verdant-landing-")
    profile = db_job.db_bootstrap_run(spark, tables, landing, DAY)
    assert {r.table_name for r in profile.collect()} == {"users", "vouchers"}
    with pytest.raises(FileExistsError):
        db_job.db_bootstrap_run(spark, tables, landing, DAY)
    db_job.db_bootstrap_run(spark, tables, landing, DAY, again=True)


def test_day_range_reaches_the_log_scan(spark, sf001):
    entries = read_log_entries(spark, f"{sf001}/app_log_entries.parquet")
    plan = event_rows(local_day_filter(entries, DAY))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(time" in plan  # cut short by the plan's text
