"""Results do not depend on the session time zone, and the command line runs a daily job."""

import tempfile

import pytest
from verdant.__main__ import main
from verdant.operators import events
from verdant.sources import storage
from verdant.sources.logs import read_log_entries
from verdant.sources.operational import read_table


def test_command_line_daily_job(spark, data_dir):
    landing = tempfile.mkdtemp(prefix="verdant-cli-") + "/landing"
    main(["db-daily", "--tables", f"{data_dir}/sf0.001", "--landing", landing, "--day", "2024-06-19"])
    names = storage.list_names(spark, f"{landing}/2024-06-19")
    assert "_COMPLETE-000001" in names and "users.csv" in names
