"""Reads of the stored collections and logs, and table sinks."""

from shopframe.sources.tables import (
    read_collection, read_orders, read_products, read_requests, read_upload_parts,
    read_upload_store, read_users, stream_requests,
)

__all__ = [
    "read_collection", "read_orders", "read_products", "read_requests",
    "read_upload_parts", "read_upload_store", "read_users", "stream_requests",
]
