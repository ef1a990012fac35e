"""Deployment settings of the shop.

Values are read from the Spark session when set there (``spark.shopframe.*``),
otherwise the defaults below apply.
"""

from __future__ import annotations

import secrets

from pyspark.sql import SparkSession

# Base of the links placed in API results.
BASE_URL = "http://localhost:3000"

# Largest accepted upload, in bytes (5 MiB), and the accepted declared types.
UPLOAD_LIMIT_BYTES = 5 * 1024 * 1024
ACCEPTED_IMAGE_TYPES = ("image/jpeg", "image/png")

# Lifetime of a session token issued at login, in seconds.
TOKEN_LIFETIME_SECONDS = 3600

# HS256 signing key of the shop's test deployment.  Production deployments
# set ``spark.shopframe.tokenKey`` instead.
DEFAULT_TOKEN_KEY = "shop-fixture-hs256-key-0b7e41c9"

# scrypt cost parameters for newly hashed passwords (N, r, p).
DEFAULT_SCRYPT_N = 16384
SCRYPT_R = 8
SCRYPT_P = 1


def token_key(spark: SparkSession) -> str:
    return spark.conf.get("spark.shopframe.tokenKey", DEFAULT_TOKEN_KEY)


def scrypt_n(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.shopframe.scryptN", str(DEFAULT_SCRYPT_N)))


def base_url(spark: SparkSession) -> str:
    return spark.conf.get("spark.shopframe.baseUrl", BASE_URL)


def mask_secret(spark: SparkSession) -> bytes:
    """Secret of the pseudonyms in masked logs (``spark.shopframe.maskSecret``).

    Without the setting every run draws its own, so that pseudonyms can be
    linked within one masked log only.
    """
    return (spark.conf.get("spark.shopframe.maskSecret", None) or secrets.token_hex(32)).encode()
