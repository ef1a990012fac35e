"""Session tokens: which are checked, and how their parts are read.  All tokens here are made up for the test."""

import base64
import hashlib
import hmac
import json

from pyspark.sql import functions as F

from shopframe import schemas
from shopframe.functions.tokens import with_token_check
from shopframe.operators.requests import typed_requests

KEY = "made-up-key"
USER = "ÿþ?>~~"  # gives both '-' and '_' in base64url


def _token():
    def part(data):
        return base64.urlsafe_b64encode(data).rstrip(b"=").decode()

    claims = {"email": "ann@example.com", "userId": USER, "iat": 1, "exp": 4102444800}
    text = part(b'{"alg":"HS256"}') + "." + part(json.dumps(claims, ensure_ascii=False).encode())
    return f"Bearer {text}.{part(hmac.new(KEY.encode(), text.encode(), hashlib.sha256).digest())}"


def _requests(spark, *rows):
    log = spark.createDataFrame([(i, *row, _token(), None, None) for i, row in enumerate(rows)],
                                "seq long, method string, path string, authorization string, content_type string, body string")
    return log.withColumn("ts", F.lit("2026-03-02 10:00:00").cast("timestamp")).select(*schemas.HTTP_REQUESTS.fieldNames())


def test_token_parts_are_read_without_a_lookup_per_character(spark):
    assert "-" in _token() and "_" in _token()
    checked = with_token_check(_requests(spark, ("GET", "/orders")), "authorization", "ts", KEY)
    assert checked.select("access.allowed", "access.user_id").first() == (True, USER)
    assert "translate(" not in checked._jdf.queryExecution().optimizedPlan().toString()


def test_only_needed_tokens_are_checked_on_request(spark):
    log = _requests(spark, ("GET", "/orders"), ("GET", "/products"))
    for every_token, reasons in ((True, [None, None]), (False, [None, "missing"])):
        typed = typed_requests(log, KEY, every_token=every_token)
        assert [r.reason for r in typed.orderBy("seq").select("access.reason").collect()] == reasons
