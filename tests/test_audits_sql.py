"""Landing-file parsing, routing and the audits against their expected-result SQL."""

import pytest
from verdant.plans import audits


def test_missing_days_hand_worked(spark, tmp_path):
    """users came on the 2nd, 5th (twice, late) and 6th; products only on the 3rd; nothing else ever."""
    names = ["2024-01-02/users.csv", "2024-01-05/users.csv", "2024-01-05/users.csv", "2024-01-06/users.csv", "2024-01-03/products.csv",
             "2024-02-31/users.csv", "2024-01-09/unknown.csv", "2023-01-01/a/users.csv"]
    spark.createDataFrame([(str(i), "b", n) for i, n in enumerate(names)], "event_id string, bucket string, name string").write.parquet(f"{tmp_path}/object_events.parquet")
    got = {(r.target_table, r.first_missing.day, r.last_missing.day, r.missing_days) for r in audits.missing_landing_days(spark, str(tmp_path)).collect()}
    assert {g for g in got if g[0] == "users"} == {("users", 3, 4, 2)}
    assert {g for g in got if g[0] == "products"} == {("products", 2, 2, 1), ("products", 4, 6, 3)}
    assert len(got) == 3 + 13 and ("admins", 2, 6, 5) in got


def test_far_future_creation_times_are_microseconds(spark, tmp_path):
    row = ("1", "b", "2024-01-02/users.csv", 1, "55976-05-15T17:18:10.000Z")
    spark.createDataFrame([row], "event_id string, bucket string, name string, generation long, time_created string").write.parquet(f"{tmp_path}/object_events.parquet")
    (got,) = audits.landing_file_audit(spark, str(tmp_path)).collect()
    assert str(got.first_created) == "2024-01-03 10:07:16.690000" and got.days_late == 0
