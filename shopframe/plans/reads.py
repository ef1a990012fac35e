"""Read-only jobs: listings, lookups, validation reports and log analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.functions import routes
from shopframe.operators import images as I
from shopframe.operators import orders as O
from shopframe.operators import products as P
from shopframe.operators import reports as Rep
from shopframe.operators import requests as R
from shopframe.operators import users as U
from shopframe.plans.inputs import ShopData
from shopframe.session import run_folder
from shopframe.sources.sinks import Materialiser


# Products and orders -----------------------------------------------------

def list_products(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return P.list_products(d.products, d.base_url)


def count_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.count_rows(ShopData(spark, data_dir).products)


def count_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.count_rows(ShopData(spark, data_dir).orders)


def get_products(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return P.get_products(d.requests("get_products"), d.products, d.base_url)


def list_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return O.list_orders(d.orders, d.products, d.base_url)


def get_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return O.get_orders(d.requests("get_orders"), d.orders, d.products)


def validate_product_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.validate_product_requests(ShopData(spark, data_dir).requests("create_products"))


def validate_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.validate_order_requests(ShopData(spark, data_dir).requests("create_orders"))


def check_product_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return O.check_product_refs(d.requests("create_orders"), d.products)


def fold_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.fold_patches(ShopData(spark, data_dir).requests("update_products"))


def orders_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return O.orders_per_product(d.orders, d.products)


def dangling_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return O.dangling_orders(d.orders, d.products)


def top_products_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return O.top_products_by_orders(d.orders, d.products)


def monthly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return O.monthly_product_sales(d.orders, d.products)


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.hot_products(ShopData(spark, data_dir).orders, 0.01)


def duplicate_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.duplicate_product_names(ShopData(spark, data_dir).products)


# Images ------------------------------------------------------------------

def screen_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.screen_uploads(ShopData(spark, data_dir).parts)


def ingest_images(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return I.ingest_images(d.parts, R.distinct_requests(d.raw_requests))


def fetch_images(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return I.fetch_images(d.products, d.store)


def missing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return I.missing_images(d.products, d.store)


def orphan_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return I.orphan_uploads(d.store, d.products)


def image_content_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return I.image_content_mismatch(d.store, d.parts)


def upload_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.upload_size_profile(ShopData(spark, data_dir).parts)


def approx_upload_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.upload_size_quantiles(ShopData(spark, data_dir).parts)


# Accounts ----------------------------------------------------------------

def find_users(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return U.find_users(d.requests("signup_users", "verify_logins"), d.users)


def validate_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.validate_signups(ShopData(spark, data_dir).requests("signup_users"))


def check_new_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return U.check_new_emails(d.requests("signup_users"), d.users)


def first_per_email(spark: SparkSession, data_dir: str) -> DataFrame:
    cut = Materialiser(run_folder(spark, "first-per-email"))
    return U.first_per_email(ShopData(spark, data_dir).requests("signup_users"), cut)


def verify_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return U.verify_logins(d.credentials("verify_logins"), d.users)


def case_colliding_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.case_colliding_emails(ShopData(spark, data_dir).users)


def password_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.password_hash_audit(ShopData(spark, data_dir).users)


def login_failures_per_email(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return Rep.login_failures_per_email(U.login_attempts(d.credentials("verify_logins"), d.users), d.users)


def brute_force_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return Rep.brute_force_windows(U.login_attempts(d.credentials("verify_logins"), d.users))


def approx_login_emails_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return Rep.approx_login_emails_daily(U.login_attempts(d.credentials("verify_logins"), d.users))


# Request log ---------------------------------------------------------------

def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.classify_requests(ShopData(spark, data_dir).typed)


def audit_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.audit_access(ShopData(spark, data_dir).typed)


def requests_per_action_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.requests_per_action_daily(ShopData(spark, data_dir).typed)


def denied_requests_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.denied_requests_by_reason(ShopData(spark, data_dir).token_decisions(*routes.TOKEN_ACTIONS))


def token_usage_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return Rep.token_usage_per_user(d.token_decisions(), d.users)


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.session_activity(ShopData(spark, data_dir).token_decisions())


def approx_distinct_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.approx_distinct_users_daily(ShopData(spark, data_dir).token_decisions())


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rep.duplicate_log_rows(ShopData(spark, data_dir).raw_requests)


def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    return Rep.late_log_rows(R.distinct_requests(d.raw_requests))

