"""Lazy typed inputs of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopframe import config
from shopframe.functions import routes
from shopframe.operators import requests as R
from shopframe.session import run_folder
from shopframe.sources import tables


class ShopData:
    """The tables of one data folder, read on first use with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._written: dict[tuple[str, ...], DataFrame] = {}

    @cached_property
    def products(self) -> DataFrame:
        return tables.read_products(self.spark, self.data_dir)

    @cached_property
    def orders(self) -> DataFrame:
        return tables.read_orders(self.spark, self.data_dir)

    @cached_property
    def users(self) -> DataFrame:
        return tables.read_users(self.spark, self.data_dir)

    @cached_property
    def store(self) -> DataFrame:
        return tables.read_upload_store(self.spark, self.data_dir)

    @cached_property
    def parts(self) -> DataFrame:
        return tables.read_upload_parts(self.spark, self.data_dir)

    @cached_property
    def raw_requests(self) -> DataFrame:
        return tables.read_requests(self.spark, self.data_dir)

    @cached_property
    def typed(self) -> DataFrame:
        """Distinct requests with routing, parsed bodies and token decisions."""
        return R.typed_requests(self.raw_requests, config.token_key(self.spark))

    def requests(self, *actions: str, every_token: bool = True) -> DataFrame:
        """The typed requests routed to ``actions`` (all requests when none
        are named), written once under the checkpoint folder and read back.

        The routing filter runs on the scan, before the dedupe shuffle, so a
        job about one endpoint shuffles, parses and writes only that
        endpoint's requests.  Later filters on parsed bodies or token
        decisions then read stored columns: a filter on a derived column is
        otherwise evaluated from the column's definition, which would parse
        each body and check each signature a second time.  The written table
        also cuts the lineage back to the raw log.  It holds no tokens and no
        passwords; ``credentials`` has those.  ``every_token`` is as for
        ``typed_requests``.
        """
        actions = tuple(sorted(actions))
        key = actions if every_token else ("needed-tokens",) + actions
        if key not in self._written:
            typed = R.typed_requests(self.raw_requests, config.token_key(self.spark),
                                     actions=actions or None, every_token=every_token)
            path = run_folder(self.spark, "typed-requests") + "/requests"
            R.without_secrets(typed).write.parquet(path)
            self._written[key] = self.spark.read.parquet(path)
        return self._written[key]

    def credentials(self, *actions: str) -> DataFrame:
        """The typed signups, logins or both with their submitted passwords, never written."""
        return R.typed_requests(self.raw_requests, actions=actions)

    def token_decisions(self, *actions: str) -> DataFrame:
        """seq, ts, action, needs_token and access of the requests routed to
        ``actions`` (all when none are named), written once and read back:
        the narrow table token reports filter and group, without bodies."""
        key = ("token-decisions",) + tuple(sorted(actions))
        if key not in self._written:
            typed = R.typed_requests(self.raw_requests, config.token_key(self.spark),
                                     actions=tuple(sorted(actions)) or None)
            path = run_folder(self.spark, "token-decisions") + "/requests"
            typed.select("seq", "ts", "action", "needs_token", "access").write.parquet(path)
            self._written[key] = self.spark.read.parquet(path)
        return self._written[key]

    @property
    def base_url(self) -> str:
        return config.base_url(self.spark)

    @cached_property
    def typed_mutations(self) -> DataFrame:
        """The written typed requests of every action that changes a stored
        collection: the input of the replay, which reads creates, patches
        and deletes separately."""
        return self.requests(*routes.MUTATION_ACTIONS)
