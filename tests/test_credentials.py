"""Credentials: no submitted password reaches a written file, and costly hashes verify.

All accounts, passwords and requests here are made up for the test.
"""

import ctypes.util
import glob
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from shopframe import schemas
from shopframe.functions.passwords import fastest_scrypt, verify_password
from shopframe.plans import writes
from shopframe.plans.inputs import ShopData
from tests.conftest import scale_dir

SECRET = "made-up-secret-7731"
AT = "2026-03-02 10:00:00"


def _shop(spark, folder, requests):
    """A data folder with the given (seq, method, path, body) requests and empty collections."""
    rows = [(seq, method, path, None, "application/json", body) for seq, method, path, body in requests]
    log = spark.createDataFrame(rows, "seq long, method string, path string, authorization string, content_type string, body string") \
        .withColumn("ts", F.to_timestamp(F.lit(AT)))
    log.select(*schemas.HTTP_REQUESTS.fieldNames()).write.parquet(f"{folder}/http_requests.parquet")
    for name, schema in [*schemas.COLLECTIONS.values(), ("upload_store", schemas.UPLOAD_STORE), ("upload_parts", schemas.UPLOAD_PARTS)]:
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _account(email):
    return json.dumps({"email": email, "password": SECRET})


def test_hash_with_high_cost_verifies(spark):
    salt = b"made-up-salt"
    key = hashlib.scrypt(SECRET.encode(), salt=salt, n=1 << 18, r=8, p=1, dklen=32, maxmem=1 << 29)
    stored = f"scrypt${1 << 18}$8$1${salt.hex()}${key.hex()}"
    df = spark.createDataFrame([(stored, SECRET), (stored, "wrong")], "h string, p string")
    assert [r[0] for r in df.select(verify_password(F.col("h"), F.col("p"))).collect()] == [True, False]


@pytest.mark.parametrize("installed", [True, False])
def test_keys_are_the_same_with_and_without_libsodium(monkeypatch, installed):
    if not installed:
        monkeypatch.setattr(ctypes.util, "find_library", lambda name: None)
    scrypt = fastest_scrypt()()
    assert (scrypt.__name__ == "native") == bool(ctypes.util.find_library("sodium"))
    # The third test vector of RFC 7914, then passwords made up for the test.
    assert scrypt(b"pleaseletmein", b"SodiumChloride", 16384, 8, 1, 64).hex().startswith("7023bdcb3afd7348461c06cd81fd38eb")
    for password in ("", "a\0b", "p\u00e4ss\u2713", SECRET * 100):
        secret = password.encode()
        assert scrypt(secret, b"\0salt", 16, 8, 1, 32) == hashlib.scrypt(secret, salt=b"\0salt", n=16, r=8, p=1, dklen=32)


def test_no_written_file_holds_a_password(spark, tmp_path):
    data_dir = _shop(spark, tmp_path / "shop", [
        (1, "POST", "/user/signup", _account("ann@example.com")),
        (2, "POST", "/user/login", _account("ann@example.com")),
        (3, "POST", "/user/signup", _account("ann@example.com"))])
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    before = set(glob.glob(f"{root}/**/*.parquet", recursive=True))
    assert {r.seq: r.outcome for r in writes.signup_users(spark, data_dir).collect()} == {1: "created", 3: "mail_exists"}
    assert {r.seq: r.status for r in writes.request_statuses(spark, data_dir).collect()} == {1: 201, 2: 200, 3: 409}
    assert writes.users_after_log(spark, data_dir).count() == 1
    new = {p for p in glob.glob(f"{root}/**/*.parquet", recursive=True) if os.path.isfile(p)} - before
    assert new
    for path in new:
        text = spark.read.parquet(path)
        for row in text.select([F.col(f"`{c}`").cast("string") for c, t in text.dtypes if t != "variant"]).collect():
            assert SECRET not in str(row)


def test_many_claims_of_one_email(spark, tmp_path):
    seqs = range(1, 61)
    ids = {s: hashlib.md5(f"users:{s}".encode()).hexdigest()[:24] for s in seqs}
    # Deletes need a token, so the replay gets them as authorised typed requests.
    data_dir = _shop(spark, tmp_path / "shop", [
        (s, "POST", "/user/signup", _account("ann@example.com")) if s % 2 else (s, "DELETE", f"/user/{ids[s - 1]}", None)
        for s in seqs])
    from shopframe.operators.replay import replay_users
    d = ShopData(spark, data_dir)
    typed = d.typed_mutations.withColumn("access", F.struct(F.lit(True).alias("allowed")))
    # In one stripe, and in many.
    for stripe in (200_000, 7):
        out = replay_users(d.users, typed, str(tmp_path / f"work-{stripe}"), stripe)
        assert {r.seq for r in out.outcomes.where("outcome = 'created'").collect()} == {s for s in seqs if s % 2}
        assert out.created.count() == 0


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_hashes_verify_and_salts_differ(spark, scale):
    data_dir = scale_dir(scale)
    hashed = writes.hash_passwords(spark, data_dir).join(
        _submitted(spark, data_dir), "seq").cache()
    assert hashed.count() > 0
    assert hashed.where(~verify_password(F.col("password_hash"), F.col("password"))).count() == 0
    salts = hashed.select(F.split("password_hash", r"\$")[4].alias("salt"))
    assert salts.distinct().count() == salts.count()


def _submitted(spark, data_dir):
    from shopframe.operators.users import credential_requests
    return credential_requests(ShopData(spark, data_dir).credentials("signup_users"), "signup_users").select("seq", "password")
