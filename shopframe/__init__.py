"""shopframe: the data work of a small shop back end, as Spark jobs.

The shop stores products, orders and user accounts, screens image uploads,
checks credentials and serves an HTTP API.  shopframe re-expresses every
piece of that data work as DataFrame and Structured Streaming jobs that run
over whole tables: a lookup becomes a join, a validator becomes a column,
an HTTP status becomes an outcome column, and the request log becomes a
change feed that keeps the tables current.

Subpackages:

* ``sources``   -- typed reads of the stored collections and the request log,
                   table sinks, JSON export and a small versioned table store.
* ``functions`` -- column expressions: ids, routes, request bodies, numbers,
                   e-mail pattern, tokens, password hashes, image signatures.
* ``operators`` -- DataFrame-to-DataFrame operators for products, orders,
                   users, images, the request log, reports and log replay.
* ``plans``     -- complete jobs taking ``(spark, data_dir)``.
* ``streaming`` -- the streaming jobs over the request log.
"""

__version__ = "0.1.0"
