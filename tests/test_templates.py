"""Stored SQL templates run on Spark and agree with the DataFrame reports."""

import os

import pytest

from growthkit.plans import reports as R
from growthkit.plans import stored
from growthkit.sources import tables as T
from growthkit.sources.templates import run_stored

DAY = "2024-01-31"


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_platform_template_equals_report(spark, sf):
    got = stored.sql_template_run_job(spark, sf, DAY).collect()
    want = R.platform_users(T.users(spark, sf), T.user_devices(spark, sf), DAY).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_provider_template_equals_report(spark, sf):
    got = stored.provider_registrations_template_job(spark, sf, DAY).collect()
    want = R.daily_registrations(T.users(spark, sf), DAY).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_stored_text_is_read_from_storage_and_sorted(spark, tmp_path):
    path = tmp_path / "q.sql"
    path.write_text("SELECT id, CASE WHEN id % 2 = 0 THEN NULL ELSE id END AS v FROM {t} WHERE id < :n")
    out = run_stored(spark, str(path), {"t": spark.range(6)}, order_by=["v"], ascending=False, n=5)
    assert [tuple(r) for r in out.collect()] == [(3, 3), (1, 1), (0, None), (2, None), (4, None)] or \
        [r[1] for r in out.collect()] == [3, 1, None, None, None]
