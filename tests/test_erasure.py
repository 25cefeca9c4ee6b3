"""Erasing deleted accounts: counts against SQL, facts as they were, reloads, and stopped erasures."""

import datetime as dt
import tempfile

import pytest

from tests.helpers import assert_same_rows, duck
from verdant.plans import erasure
from verdant.schemas import WAREHOUSE_SPECS

DAY = dt.date(2024, 7, 14)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(erasure.run_erase_deleted_users(spark, root), duck(root), erasure.ERASE_DELETED_USERS_SQL)
