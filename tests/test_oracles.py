"""Queries that plain SQL can state, checked against DuckDB over the same tables."""

import pytest

from shopframe.operators import images, orders, products, reports, requests, users
from shopframe.plans import reads, writes
from tests.compare import duckdb_rows, spark_rows
from tests.conftest import scale_dir

CASES = {
    "list_products": (reads.list_products, products.PRODUCT_LISTING_SQL),
    "count_products": (reads.count_products, products.PRODUCT_COUNT_SQL),
    "count_orders": (reads.count_orders, orders.ORDER_COUNT_SQL),
    "list_orders": (reads.list_orders, orders.ORDER_LISTING_SQL),
    "export_order_listing": (writes.export_order_listing, orders.ORDER_LISTING_SQL),
    "orders_per_product": (reads.orders_per_product, orders.ORDERS_PER_PRODUCT_SQL),
    "dangling_orders": (reads.dangling_orders, orders.DANGLING_ORDERS_SQL),
    "top_products_by_orders": (reads.top_products_by_orders, orders.TOP_PRODUCTS_SQL),
    "monthly_product_sales": (reads.monthly_product_sales, orders.MONTHLY_PRODUCT_SALES_SQL),
    "screen_uploads": (reads.screen_uploads, images.SCREENED_UPLOADS_SQL),
    "ingest_images": (reads.ingest_images, images.UPLOADED_IMAGES_SQL),
    "fetch_images": (reads.fetch_images, images.PRODUCT_IMAGES_SQL),
    "missing_images": (reads.missing_images, images.MISSING_IMAGES_SQL),
    "orphan_uploads": (reads.orphan_uploads, images.ORPHAN_UPLOADS_SQL),
    "image_content_mismatch": (reads.image_content_mismatch, images.CONTENT_MISMATCH_SQL),
    "upload_size_profile": (reads.upload_size_profile, images.UPLOAD_SIZE_PROFILE_SQL),
    "case_colliding_emails": (reads.case_colliding_emails, users.CASE_COLLIDING_EMAILS_SQL),
    "password_hash_audit": (reads.password_hash_audit, users.PASSWORD_HASH_AUDIT_SQL),
    "duplicate_product_names": (reads.duplicate_product_names, reports.DUPLICATE_PRODUCT_NAMES_SQL),
    "duplicate_log_rows": (reads.duplicate_log_rows, reports.DUPLICATE_LOG_ROWS_SQL),
    "late_log_rows": (reads.late_log_rows, reports.LATE_LOG_ROWS_SQL),
    "load_snapshot": (writes.load_snapshot, reports.SNAPSHOT_COUNTS_SQL),
    "classify_requests": (reads.classify_requests, requests.CLASSIFIED_REQUESTS_SQL),
    "requests_per_action_daily": (reads.requests_per_action_daily,
                                  requests.REQUESTS_PER_ACTION_DAILY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    data_dir = scale_dir(scale)
    columns, got = spark_rows(job(spark, data_dir))
    want = duckdb_rows(data_dir, sql, columns)
    assert len(got) == len(want)
    assert got == want
