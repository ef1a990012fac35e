"""Replays type only the requests they read, and type each of them once.

All accounts and requests here are made up for the test.
"""

import glob

from shopframe.plans import writes
from tests.test_credentials import _account, _shop


def _typed_tables(spark, job, data_dir):
    """The tables of typed requests that a job writes, each as its list of seqs."""
    pattern = f"{spark.sparkContext.getConf().get('spark.checkpoint.dir')}/shopframe-runs/typed-requests-*/requests"
    before = set(glob.glob(pattern))
    job(spark, data_dir).collect()
    return [sorted(r.seq for r in spark.read.parquet(p).select("seq").collect()) for p in set(glob.glob(pattern)) - before]


REQUESTS = [
    (1, "POST", "/user/signup", _account("ann@example.com")),
    (2, "POST", "/orders", "{}"),
    (3, "DELETE", "/user/0123456789abcdef01234567", None),
    (4, "GET", "/products/0123456789abcdef01234567", None)]


def test_account_replay_types_account_requests_only(spark, tmp_path):
    data_dir = _shop(spark, tmp_path / "shop", REQUESTS)
    assert _typed_tables(spark, writes.users_after_log, data_dir) == [[1, 3]]
    assert _typed_tables(spark, writes.account_lifetimes, data_dir) == [[1, 3]]


def test_statuses_type_the_log_once(spark, tmp_path):
    data_dir = _shop(spark, tmp_path / "shop", REQUESTS)
    assert _typed_tables(spark, writes.request_statuses, data_dir) == [[1, 2, 3, 4]]
