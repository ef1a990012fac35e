"""Jobs that change or persist tables.

Each job writes under a fresh run folder inside the session's checkpoint
folder.  A changed collection is written as version 1 of a versioned table
(the dump it was read from stands for version 0 and is never copied);
inserted rows are written beside the outcomes as ``created``, so an insert
job never rewrites its collection; and per-request outcomes are written and
read back, so the returned DataFrame is cheap to use twice and never
recomputes a nondeterministic step such as password hashing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe import config, schemas
from shopframe.operators import demand, history
from shopframe.operators import orders as O
from shopframe.operators import products as P
from shopframe.operators import replies
from shopframe.operators import reports as Rep
from shopframe.operators import requests as R
from shopframe.operators import statuses as St
from shopframe.operators import users as U
from shopframe.operators.replay import NEVER, UserReplay, order_changes, replay_orders, replay_products, replay_users
from shopframe.plans.inputs import ShopData
from shopframe.session import run_folder
from shopframe.sources import tables
from shopframe.sources.sinks import Materialiser, TableStore, export_documents, write_table

OUTCOMES = "seq long, action string, outcome string, _id string"


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


ALL_COLLECTIONS = ("products", "shop_orders", "users")

# The requests that the replay of accounts reads.
ACCOUNT_CHANGES = ("signup_users", "delete_users")


def load_snapshot_into(d: ShopData, store: TableStore,
                       collections: tuple[str, ...] = ALL_COLLECTIONS,
                       version: int = 0) -> dict[str, DataFrame]:
    """Write the typed ``collections`` (no ``__v``) as ``version``; a job
    copies only the collections it changes."""
    sources = {"products": d.products, "shop_orders": d.orders, "users": d.users}
    out = {}
    for collection in collections:
        store.write(collection, sources[collection], version)
        out[collection] = store.read(collection, schemas.COLLECTIONS[collection][1], version)
    return out


def _collections(d: ShopData) -> dict[str, DataFrame]:
    """The typed stored collections, read straight from the dump.  Batch jobs
    change them by writing a new version, so the dump needs no copy first."""
    return {"products": d.products, "shop_orders": d.orders, "users": d.users}


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed copies of the three collections, with row and violation counts."""
    d = ShopData(spark, data_dir)
    store = TableStore(spark, run_folder(spark, "snapshot"))
    return Rep.snapshot_counts(load_snapshot_into(d, store))


def ingest_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed log ordered by seq, with malformed bodies quarantined aside.

    Tokens, and the bodies of signups and logins, are not written.
    """
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "request-log")
    typed = R.without_secrets(d.typed).select("seq", "ts", "method", "path", "route_path", "action", "target_id",
                                              "needs_token", "body_kind", "content_type", "body")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = typed.repartitionByRange(n, "seq").sortWithinPartitions("seq")
    write_table(ordered, f"{root}/requests")
    written = _read(spark, f"{root}/requests")
    write_table(written.where(F.col("body_kind") == "malformed"), f"{root}/quarantine")
    return R.ingest_request_log(written)


def mask_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the log that analysts may read, one row per request."""
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "masked-log")
    write_table(R.mask_requests(d.typed, config.mask_secret(spark)), f"{root}/requests")
    return _read(spark, f"{root}/requests")


def import_document_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three collections from the JSON dumps ``<data_dir>/<name>.json``.

    Typed tables and the quarantined lines are written; the result lists every
    loaded document with its fields, but no passwords.
    """
    root = run_folder(spark, "import")
    loaded = []
    for collection, (name, _) in schemas.COLLECTIONS.items():
        documents, unreadable = tables.import_document_dump(spark, f"{data_dir.rstrip('/')}/{name}.json", collection,
                                                            f"{root}/{collection}")
        write_table(unreadable.select(F.lit(collection).alias("collection"), "line"), f"{root}/quarantine", "append")
        loaded.append(documents.select(F.lit(collection).alias("collection"), *documents.columns))
    everything = loaded[0].unionByName(loaded[1], allowMissingColumns=True).unionByName(loaded[2], allowMissingColumns=True)
    return everything.select("collection", "_id", "name", "price", "productImage", "product", "quantity", "email")


def create_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create products from authorised requests; keep images of created ones only.

    Inserts never rewrite the collection: the new products and their image
    files are written beside the outcomes, and the collection after the job
    is the snapshot plus ``created``.
    """
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "create-products")
    outcomes, new_products, new_images = P.create_products(d.requests("create_products"), d.parts)
    write_table(outcomes, f"{root}/outcomes")
    written = _read(spark, f"{root}/outcomes")
    created = written.where(F.col("outcome") == "created").select(*schemas.PRODUCTS.fieldNames())
    write_table(created, f"{root}/created")
    write_table(new_images, f"{root}/uploads")
    return written


def create_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create orders from authorised requests against the stored products.

    The new orders are written beside the outcomes as ``created``; the order
    collection, the largest table, is never copied to insert them.
    """
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "create-orders")
    outcomes, _ = O.create_orders(d.requests("create_orders"), d.products)
    write_table(outcomes, f"{root}/outcomes")
    written = _read(spark, f"{root}/outcomes")
    created = written.where(F.col("outcome") == "created").select(
        "_id", F.col("product_id").alias("product"), "quantity")
    write_table(created, f"{root}/created")
    return written


def update_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply authorised patches and write the updated table to a new version."""
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "update-products")
    store = TableStore(spark, f"{root}/store")
    snap = _collections(d)
    write_table(P.patch_outcomes(d.requests("update_products")), f"{root}/outcomes")
    written = _read(spark, f"{root}/outcomes")
    store.write("products", P.apply_patches(snap["products"], P.latest_patches(written)), 1)
    return store.read("products", schemas.PRODUCTS, 1)


def _delete_job(spark: SparkSession, data_dir: str, collection: str, action: str, op) -> DataFrame:
    d = ShopData(spark, data_dir)
    root = run_folder(spark, f"delete-{collection}")
    store = TableStore(spark, f"{root}/store")
    snap = _collections(d)
    table, outcomes = op(snap[collection], d.requests(action))
    write_table(outcomes, f"{root}/outcomes")
    store.write(collection, table, 1)
    return store.read(collection, schemas.COLLECTIONS[collection][1], 1)


def delete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delete_job(spark, data_dir, "products", "delete_products", P.delete_products)


def delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delete_job(spark, data_dir, "shop_orders", "delete_orders", O.delete_orders)


def delete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delete_job(spark, data_dir, "users", "delete_users", U.delete_users).select("_id", "email")


def hash_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the plaintext passwords of the signup import; written once, then read."""
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "hash-passwords")
    write_table(U.hash_passwords(d.credentials("signup_users"), config.scrypt_n(spark)), f"{root}/accounts")
    return _read(spark, f"{root}/accounts")


def _write_accounts(d: ShopData, path: str, accounts: DataFrame, mode: str) -> None:
    """Write new accounts (seq, _id, email) with hashes of the passwords they signed up with."""
    known = U.with_passwords(accounts, d.credentials("signup_users"))
    hashed = U.hash_accounts(known.select("_id", "email", "password"), config.scrypt_n(d.spark), accounts.count())
    write_table(hashed.select(*schemas.USERS.fieldNames()), path, mode)


def _write_users(d: ShopData, store: TableStore, version: int, root: str, users: UserReplay) -> None:
    """Write the account table as one version: accounts that remain and new ones."""
    _write_accounts(d, f"{root}/accounts_added", users.created, "overwrite")
    added = d.spark.read.schema(schemas.USERS).parquet(f"{root}/accounts_added")
    store.write("users", users.table.unionByName(added), version)


def signup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create accounts with unique e-mails; only scrypt hashes are stored.

    The new accounts are written beside the outcomes as ``created``.
    """
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "signup-users")
    outcomes, created = U.signup_users(d.requests("signup_users"), d.users, Materialiser(f"{root}/work"))
    write_table(outcomes, f"{root}/outcomes")
    _write_accounts(d, f"{root}/created", created, "overwrite")
    return _read(spark, f"{root}/outcomes")


def export_order_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order listing as JSON documents and return the parsed documents."""
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "order-listing")
    rows = O.list_orders(d.orders, d.products, d.base_url)
    docs = rows.select(
        F.col("order_id").alias("_id"),
        F.when(F.col("product_id").isNotNull(),
               F.struct(F.col("product_id").alias("_id"), F.col("product_name").alias("name")))
        .alias("product"),
        "quantity",
        F.struct(F.lit("GET").alias("type"), F.col("url").alias("url")).alias("request"))
    export_documents(docs, f"{root}/orders")
    back = spark.read.schema(docs.schema).json(f"{root}/orders")
    return back.select(F.col("_id").alias("order_id"), F.col("product._id").alias("product_id"),
                       F.col("product.name").alias("product_name"), "quantity",
                       F.col("request.url").alias("url"))


def export_product_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product listing and its count as JSON documents; return the parsed listing."""
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "product-listing")
    rows = P.list_products(d.products, d.base_url)
    docs = rows.select("name", "price", "productImage", "_id",
                       F.struct(F.col("request_type").alias("type"),
                                F.col("request_url").alias("url")).alias("request"))
    export_documents(docs, f"{root}/products")
    back = spark.read.schema(docs.schema).json(f"{root}/products")
    export_documents(P.count_rows(back), f"{root}/count")
    return back.select("_id", "name", "price", "productImage",
                       F.col("request.url").alias("request_url"))


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an index of all product names by word, each word's rows together.

    Rows are sorted in ranges, so a word that very many names hold spans
    several files that follow each other.
    """
    path = f"{run_folder(spark, 'search-index')}/words"
    index = P.index_names(ShopData(spark, data_dir).products).select("word", "product_id", "positions", "products")
    write_table(index.repartitionByRange("word", "product_id").sortWithinPartitions("word", "product_id"), path)
    return _read(spark, path)


# Replay of the whole log ----------------------------------------------------

def replay_into(spark: SparkSession, d: ShopData, typed: DataFrame, store: TableStore,
                base: dict[str, DataFrame], version: int, root: str) -> DataFrame:
    """Apply every mutation of ``typed`` to ``base`` and write ``version`` of all
    three tables plus the outcomes; returns the written outcomes."""
    prod = replay_products(base["products"], typed, d.parts, f"{root}/work/products")
    orders = replay_orders(base["shop_orders"], typed, prod.lifetimes, f"{root}/work/orders")
    users = replay_users(base["users"], typed, f"{root}/claims")
    store.write("products", prod.table, version)
    store.write("shop_orders", orders.table, version)
    _write_users(d, store, version, root, users)
    write_table(prod.new_images, f"{root}/uploads", "append")
    outcomes = prod.outcomes.unionByName(orders.outcomes).unionByName(users.outcomes)
    write_table(outcomes, f"{root}/outcomes/v{version:010d}")
    return _read(spark, f"{root}/outcomes/v{version:010d}")


def replay_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every logged mutation in seq order; returns one outcome per request."""
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "replay")
    store = TableStore(spark, f"{root}/store")
    base = _collections(d)
    return replay_into(spark, d, d.typed_mutations, store, base, 1, root)


def products_after_log(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "products-after-log")
    store = TableStore(spark, f"{root}/store")
    base = _collections(d)
    prod = replay_products(base["products"], d.typed_mutations, d.parts, f"{root}/work/products")
    store.write("products", prod.table, 1)
    return store.read("products", schemas.PRODUCTS, 1)


def orders_after_log(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "orders-after-log")
    store = TableStore(spark, f"{root}/store")
    base = _collections(d)
    typed = d.typed_mutations
    prod = replay_products(base["products"], typed, d.parts, f"{root}/work/products")
    orders = replay_orders(base["shop_orders"], typed, prod.lifetimes, f"{root}/work/orders")
    store.write("shop_orders", orders.table, 1)
    return store.read("shop_orders", schemas.SHOP_ORDERS, 1)


def users_after_log(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "users-after-log")
    store = TableStore(spark, f"{root}/store")
    base = _collections(d)
    users = replay_users(base["users"], d.requests(*ACCOUNT_CHANGES), f"{root}/claims")
    _write_users(d, store, 1, root, users)
    return store.read("users", schemas.USERS, 1).select("_id", "email")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price a product had over the log, with the requests that began and ended it.

    Patches that set the price already in force, or other fields, start no new
    version.
    """
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "price-history")
    prod = replay_products(d.products, d.requests("create_products", "update_products", "delete_products"), d.parts,
                           f"{root}/work/products")
    return history.price_history(prod, Materialiser(f"{root}/work/prices"))


def invoice_logged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value of every order the log created, at the product's name and price
    when it was placed, and the customer named by the request's token."""
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "invoices")
    typed = d.requests("create_products", "update_products", "delete_products", "create_orders")
    prod = replay_products(d.products, typed, d.parts, f"{root}/work/products")
    created, _, _ = order_changes(typed, prod.lifetimes, f"{root}/work/orders")
    customers = typed.select("seq", "ts", "access.user_id", "access.email")
    orders = created.select(F.col("_id").alias("order_id"), F.col("product").alias("product_id"), "quantity", "seq").join(customers, "seq")
    return history.invoice_orders(orders, prod).select(
        "order_id", "seq", "ts", "user_id", "email", "product_id", "product_name", "unit_price", "quantity", "amount")


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product up to five others that most of its customers also ordered in the log."""
    d = ShopData(spark, data_dir)
    cut = Materialiser(run_folder(spark, "also-bought"))
    typed = d.requests("create_orders")
    created = O.create_orders(typed, d.products)[0].where(F.col("outcome") == "created").select("seq", "product_id")
    bought = created.join(typed.select("seq", F.col("access.user_id").alias("customer")), "seq")
    names = d.products.select(F.col("_id").alias("companion_id"), F.col("name").alias("companion_name"))
    return demand.also_bought(bought, cut).join(names, "companion_id", "left") \
        .select("product_id", "rank", "companion_id", "companion_name", "customers")


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's expected orders in the next 28 days, and how the forecast did on the last 28."""
    d = ShopData(spark, data_dir)
    return demand.forecast_demand(d.products, d.orders, Materialiser(run_folder(spark, "forecast")))


# Lifetimes: when each stored item existed, once the log is replayed --------

def _seq_or_null(c: str):
    return F.when(F.col(c) != NEVER, F.col(c))


def _write_lifetimes(spark: SparkSession, root: str, life: DataFrame, *cols) -> DataFrame:
    out = life.select(*cols, _seq_or_null("birth").alias("created_seq"),
                      F.col("death").alias("deleted_seq"))
    write_table(out, f"{root}/lifetimes")
    return _read(spark, f"{root}/lifetimes")


def product_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product stored or created by the log, with the seq of the
    request that created it (null when it was in the snapshot) and of the
    first authorised delete that removed it (null while it exists)."""
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "product-lifetimes")
    prod = replay_products(d.products, d.typed_mutations, d.parts, f"{root}/work/products")
    return _write_lifetimes(spark, root, prod.lifetimes, F.col("_id").alias("product_id"))


def order_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order stored or created by the log, with its product id and the
    seq range in which it existed, checked against products as of each request."""
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "order-lifetimes")
    typed = d.typed_mutations
    prod = replay_products(d.products, typed, d.parts, f"{root}/work/products")
    orders = replay_orders(d.orders, typed, prod.lifetimes, f"{root}/work/orders")
    return _write_lifetimes(spark, root, orders.lifetimes, F.col("_id").alias("order_id"),
                            F.col("product").alias("product_id"))


def account_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account stored or signed up in the log, with its e-mail and the
    seq range in which it held that e-mail, including accounts created and
    deleted within the log."""
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "account-lifetimes")
    users = replay_users(d.users, d.requests(*ACCOUNT_CHANGES), f"{root}/claims")
    return _write_lifetimes(spark, root, users.lifetimes, F.col("_id").alias("user_id"), "email")


def request_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HTTP status and outcome of every logged request, one row per seq.

    Mutations take their outcome from the replay of the log; product and
    order reads, logins and static files are answered against the items,
    accounts and files that exist at the request's seq.
    """
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "request-statuses")
    # Every request gets a status, so the whole log is typed, in one pass.  A
    # token matters only where the endpoint needs one.
    typed = d.requests(every_token=False)
    # Signups and logins are read again for their passwords, in one shuffle that both sides share.
    submitted = d.credentials("signup_users", "verify_logins")
    prod = replay_products(d.products, typed, d.parts, f"{root}/work/products")
    orders = replay_orders(d.orders, typed, prod.lifetimes, f"{root}/work/orders")
    users = replay_users(d.users, typed, f"{root}/claims")
    accounts = St.accounts_with_hashes(users.lifetimes, d.users)
    handled = prod.outcomes.unionByName(orders.outcomes).unionByName(users.outcomes) \
        .select("seq", "outcome") \
        .unionByName(St.item_reads(typed, "get_products", prod.lifetimes)) \
        .unionByName(St.item_reads(typed.where(F.col("access.allowed")), "get_orders",
                                   orders.lifetimes)) \
        .unionByName(St.logins_at_seq(typed, accounts, submitted, submitted))
    write_table(handled, f"{root}/handled")
    served = St.served_files(typed, St.files_with_birth(d.store, prod.lifetimes))
    out = St.request_statuses(typed, _read(spark, f"{root}/handled"), served)
    write_table(out, f"{root}/statuses")
    return _read(spark, f"{root}/statuses")


def statuses_per_action_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC day, endpoint action and HTTP status: the error rate
    of each endpoint over the log."""
    return St.statuses_per_action_daily(request_statuses(spark, data_dir))


# Receipts: the replies sent for created items ------------------------------

# Messages of the shop's creation replies.
ORDER_RECEIPT_MESSAGE = "Order stored"
PRODUCT_RECEIPT_MESSAGE = "Created product successfully"

RECEIPT_SCHEMA = "seq long, action string, status int, body string"


def export_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reply of every order and product the replayed log created,
    one JSON line ``{seq, action, status, body}`` each, nulls kept; returns
    the written lines with ``body`` as JSON text.

    An order receipt holds the message, ``createdOrder`` (``_id``, product,
    quantity) and a GET link to the order; a product receipt holds the
    message and ``createdProduct`` (name, price, ``_id`` and its GET link).
    """
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "receipts")
    typed = d.typed_mutations
    prod = replay_products(d.products, typed, d.parts, f"{root}/work/products")
    orders = replay_orders(d.orders, typed, prod.lifetimes, f"{root}/work/orders")

    def link(resource: str):
        return F.struct(F.lit("GET").alias("type"),
                        F.concat(F.lit(f"{d.base_url}/{resource}/"), F.col("_id")).alias("url"))

    order_docs = orders.lifetimes.where(F.col("birth") != NEVER).select(
        F.col("birth").alias("seq"), F.lit("create_orders").alias("action"),
        F.lit(201).alias("status"),
        F.struct(F.lit(ORDER_RECEIPT_MESSAGE).alias("message"),
                 F.struct("_id", "product", "quantity").alias("createdOrder"),
                 link("orders").alias("request")).alias("body"))
    product_docs = prod.lifetimes.where(F.col("birth") != NEVER).select(
        F.col("birth").alias("seq"), F.lit("create_products").alias("action"),
        F.lit(201).alias("status"),
        F.struct(F.lit(PRODUCT_RECEIPT_MESSAGE).alias("message"),
                 F.struct("name", "price", "_id", link("products").alias("request"))
                 .alias("createdProduct")).alias("body"))
    export_documents(order_docs, f"{root}/orders")
    export_documents(product_docs, f"{root}/products")
    lines = spark.read.text([f"{root}/orders", f"{root}/products"])
    return lines.select(F.from_json("value", RECEIPT_SCHEMA).alias("r")).select(
        "r.seq", "r.action", "r.status", "r.body")


def export_change_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reply to every update and delete that succeeded, one JSON document
    per line; returns the written lines as seq, action, message, request_type, request_url."""
    d = ShopData(spark, data_dir)
    root = run_folder(spark, "change-replies")
    typed = d.requests("update_products", *replies.DELETE_REPLIES)
    write_table(P.patch_outcomes(typed), f"{root}/patches")
    # Documents leave out the request where there is none, as the shop does.
    replies.change_replies(typed, _read(spark, f"{root}/patches"), d.base_url) \
        .write.option("ignoreNullFields", "true").json(f"{root}/replies")
    return spark.read.schema(replies.REPLY_SCHEMA).json(f"{root}/replies").select(
        "seq", "action", "message", F.col("request.type").alias("request_type"), F.col("request.url").alias("request_url"))
