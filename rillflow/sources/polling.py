"""Polling sources: key-value hashes and HTTP endpoints, one round per trigger.

Both are Python data sources.  A stream offset is a poll round number
derived from the clock (``interval`` seconds per round), so it keeps
rising across restarts; each trigger polls once, for its newest round,
split into partitions of keys (or URLs) fetched in parallel by the
executors.
Clients are created inside the tasks from options, never on the driver.

* ``hash_poll``: reads whole hashes from a Redis-compatible server
  (``redis`` package, imported only when used), or from ``static_data``
  (a JSON object of hash key -> field map) for offline runs.
* ``http_poll``: GETs each URL and emits the body on one line, ``""`` on
  error, with the status.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)

from rillflow.sources.http import urllib_transport
from rillflow.workers import ship_by_value

HASH_SCHEMA = "round bigint, hash_key string, polled_at timestamp, data map<string,string>"
HTTP_SCHEMA = "round bigint, url string, polled_at timestamp, status int, body string"


class _RoundPartition(InputPartition):
    def __init__(self, round_no: int, items: list[str]):
        super().__init__(round_no)
        self.round_no = round_no
        self.items = items


def _groups(items: list[str], size: int) -> list[list[str]]:
    return [items[i:i + size] for i in range(0, len(items), size)] or [[]]


class _PollingStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict, items: list[str], fetch):
        self.items = items
        self.group_size = int(options.get("items_per_partition", 64))
        self.interval = float(options.get("interval", 1))
        self.fetch = fetch
        self.last = 0

    def initialOffset(self):
        return {"round": 0}

    def latestOffset(self):
        now_round = int(time.time() // self.interval)
        self.last = max(self.last + 1, now_round)
        return {"round": self.last}

    def partitions(self, start, end):
        if end["round"] <= start["round"]:
            return []
        return [_RoundPartition(end["round"], g) for g in _groups(self.items, self.group_size)]

    def commit(self, end):
        pass

    def read(self, partition):
        now = dt.datetime.now(dt.timezone.utc)
        for item in partition.items:
            yield (partition.round_no, item, now, *self.fetch(item))


class _PollingBatchReader(DataSourceReader):
    def __init__(self, options: dict, items: list[str], fetch):
        self.items = items
        self.group_size = int(options.get("items_per_partition", 64))
        self.fetch = fetch

    def partitions(self):
        return [_RoundPartition(1, g) for g in _groups(self.items, self.group_size)]

    def read(self, partition):
        now = dt.datetime.now(dt.timezone.utc)
        for item in partition.items:
            yield (1, item, now, *self.fetch(item))


def _hash_fetcher(options: dict):
    static = options.get("static_data")
    if static is not None:
        table = json.loads(static)
        return lambda key: (table.get(key, {}),)
    host, port = options.get("host", "localhost"), int(options.get("port", 6379))

    def fetch(key: str):
        import redis
        client = redis.Redis(host=host, port=port, decode_responses=True)
        return (client.hgetall(key),)
    return fetch


class HashPollSource(DataSource):
    """Options: ``keys`` (comma-separated hash keys), ``host``, ``port`` or
    ``static_data``; ``items_per_partition``."""

    @classmethod
    def name(cls):
        return "hash_poll"

    def schema(self):
        return HASH_SCHEMA

    def _keys(self):
        return [k for k in self.options.get("keys", "").split(",") if k]

    def reader(self, schema):
        return _PollingBatchReader(self.options, self._keys(), _hash_fetcher(self.options))

    def streamReader(self, schema):
        return _PollingStreamReader(self.options, self._keys(), _hash_fetcher(self.options))


def _http_fetcher(options: dict):
    timeout = float(options.get("timeout", 10))

    def fetch(url: str):
        resp = urllib_transport("GET", url, {}, None, timeout)
        if resp.status == 200 and resp.body is not None:
            return resp.status, resp.body.replace("\r", "").replace("\n", "")
        return resp.status, ""
    return fetch


class HttpPollSource(DataSource):
    """Options: ``urls`` (comma-separated), ``timeout`` seconds,
    ``items_per_partition``.  The poll interval is the query's trigger."""

    @classmethod
    def name(cls):
        return "http_poll"

    def schema(self):
        return HTTP_SCHEMA

    def _urls(self):
        return [u for u in self.options.get("urls", "").split(",") if u]

    def reader(self, schema):
        return _PollingBatchReader(self.options, self._urls(), _http_fetcher(self.options))

    def streamReader(self, schema):
        return _PollingStreamReader(self.options, self._urls(), _http_fetcher(self.options))


def register_polling_sources(spark) -> None:
    spark.dataSource.register(HashPollSource)
    spark.dataSource.register(HttpPollSource)


ship_by_value(__name__)
