"""Password hashes in the form ``scrypt$N$r$p$<salt hex>$<key hex>``.

Hashing and verification are slow by design and run as Arrow-batched pandas
UDFs.  Callers filter rows before applying them, because a UDF is evaluated
for every row that reaches it.
"""

from __future__ import annotations

import ctypes
import ctypes.util
import hashlib
import hmac
import os

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCRYPT_PATTERN = r"^scrypt\$[0-9]+\$[0-9]+\$[0-9]+\$[0-9a-fA-F]+\$[0-9a-fA-F]+$"
BCRYPT_PATTERN = r"^\$2[aby]\$"
KEY_BYTES = 32
SALT_BYTES = 16


def _verify_udf():
    """The verification UDF.  Its helpers are nested so that the function is
    shipped to Python workers by value and needs no installed package there."""

    def verify_one(stored: str, password: str) -> bool:
        parts = stored.split("$")
        if len(parts) != 6 or parts[0] != "scrypt":
            return False
        n, r, p = int(parts[1]), int(parts[2]), int(parts[3])
        if n < 2 or n & (n - 1) or r < 1 or p < 1 or r * p >= 1 << 30 or len(parts[4]) % 2 or len(parts[5]) % 2:
            return False
        salt, key = bytes.fromhex(parts[4]), bytes.fromhex(parts[5])
        # The hash's own parameters say how much memory it takes.  Running out
        # of it fails the task; it must never look like a wrong password.
        got = hashlib.scrypt(password.encode("utf-8"), salt=salt, n=n, r=r, p=p,
                             dklen=len(key), maxmem=128 * r * (n + p + 2) + (1 << 20))
        return hmac.compare_digest(got, key)

    def verify_series(stored: pd.Series, password: pd.Series) -> pd.Series:
        out = [None if s is None or p is None else verify_one(s, p)
               for s, p in zip(stored, password)]
        return pd.Series(out, dtype="boolean")

    return F.pandas_udf(verify_series, T.BooleanType())


def verify_password(stored_hash: Column, password: Column) -> Column:
    """True when the scrypt hash verifies the password; legacy hashes fail."""
    return F.coalesce(_verify_udf()(F.when(stored_hash.rlike(SCRYPT_PATTERN), stored_hash), password),
                      F.lit(False))


def fastest_scrypt():
    """A function that returns the machine's fastest ``scrypt(password, salt, n, r, p, key_bytes)``.

    That is libsodium's where it is installed: it gives the same keys as
    Python's own in about three quarters of the time.  The function is nested,
    so it ships to Python workers by value and picks there.
    """

    def pick():
        def standard(password: bytes, salt: bytes, n: int, r: int, p: int, key_bytes: int) -> bytes:
            return hashlib.scrypt(password, salt=salt, n=n, r=r, p=p,
                                  dklen=key_bytes, maxmem=128 * r * (n + p + 2) + (1 << 20))

        name = ctypes.util.find_library("sodium")
        try:
            sodium = ctypes.CDLL(name) if name else None
            derive = sodium and sodium.crypto_pwhash_scryptsalsa208sha256_ll
        except (OSError, AttributeError):
            return standard
        if not derive or sodium.sodium_init() < 0:
            return standard
        data = [ctypes.c_char_p, ctypes.c_size_t]
        derive.argtypes = [*data, *data, ctypes.c_uint64, ctypes.c_uint32, ctypes.c_uint32, *data]

        def native(password: bytes, salt: bytes, n: int, r: int, p: int, key_bytes: int) -> bytes:
            key = ctypes.create_string_buffer(key_bytes)
            if derive(password, len(password), salt, len(salt), n, r, p, key, key_bytes):
                raise MemoryError(f"scrypt failed with n={n}, r={r}, p={p}")
            return key.raw

        return native

    return pick


def _hash_udf(n: int, r: int, p: int):
    pick_scrypt = fastest_scrypt()

    def hash_password(password: pd.Series) -> pd.Series:
        scrypt = pick_scrypt()
        out = []
        for pw in password:
            if pw is None:
                out.append(None)
                continue
            salt = os.urandom(SALT_BYTES)
            key = scrypt(pw.encode("utf-8"), salt, n, r, p, KEY_BYTES)
            out.append(f"scrypt${n}${r}${p}${salt.hex()}${key.hex()}")
        return pd.Series(out, dtype="object")

    return F.pandas_udf(hash_password, T.StringType()).asNondeterministic()


def hash_password(password: Column, n: int, r: int = 8, p: int = 1) -> Column:
    """Salted scrypt hash of a plaintext column (a fresh salt per row)."""
    return _hash_udf(n, r, p)(password)


def hash_scheme(stored: Column) -> Column:
    return (F.when(stored.rlike(SCRYPT_PATTERN), F.lit("scrypt"))
            .when(stored.rlike(BCRYPT_PATTERN), F.lit("bcrypt"))
            .otherwise(F.lit("unknown")))


def hash_cost(stored: Column) -> Column:
    scheme = hash_scheme(stored)
    return (F.when(scheme == "scrypt", F.get(F.split(stored, r"\$"), 1).try_cast("bigint"))
            .when(scheme == "bcrypt",
                  F.regexp_extract(stored, r"^\$2[aby]\$([0-9]+)", 1).try_cast("bigint")))
