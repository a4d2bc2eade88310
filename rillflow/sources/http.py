"""Calling HTTP services from Spark tasks.

Requests are rows; ``call_service`` runs them inside ``mapInPandas`` with a
bounded thread pool per task, a per-call timeout and a fixed number of
retries after a 5xx or a timeout.  Failures become ``status`` / ``error``
columns instead of failing the job.  The transport is pluggable: the
default uses the standard library, tests inject a fake one.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Callable, Protocol

import pandas as pd
from pyspark.sql import DataFrame

from rillflow.workers import ship_by_value

RESPONSE_SCHEMA = "status int, body string, error string, attempts int"


@dataclass
class Response:
    status: int | None
    body: str | None
    error: str | None = None


class Transport(Protocol):
    def __call__(self, method: str, url: str, headers: dict, body: str | None,
                 timeout: float) -> Response: ...


def urllib_transport(method: str, url: str, headers: dict, body: str | None,
                     timeout: float) -> Response:
    """Plain standard-library HTTP call.

    A time-out has status 0; other network errors have none, and say what went wrong.
    """
    data = body.encode("utf-8") if body is not None else None
    req = urllib.request.Request(url, data=data, headers=headers or {}, method=method)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return Response(resp.status, resp.read().decode("utf-8", "replace"))
    except urllib.error.HTTPError as exc:
        return Response(exc.code, exc.read().decode("utf-8", "replace"))
    except OSError as exc:
        reason = getattr(exc, "reason", exc)
        if isinstance(reason, TimeoutError):
            return Response(0, None)
        return Response(None, None, f"{type(reason).__name__}: {reason}")


def call_with_retries(transport: Transport, method: str, url: str, headers: dict,
                      body: str | None, timeout: float, retries: int) -> tuple:
    attempts = 0
    resp = Response(0, None)
    while attempts <= retries:
        attempts += 1
        try:
            resp = transport(method, url, headers, body, timeout)
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}", attempts
        if resp.status and resp.status < 500:
            break
    error = resp.error
    if resp.status == 0:
        error = "timeout"
    elif resp.status and resp.status >= 400:
        error = f"http {resp.status}"
    return resp.status, resp.body, error, attempts


def call_service(requests: DataFrame, url_col: str, body_col: str | None,
                 transport_factory: Callable[[], Transport] = lambda: urllib_transport,
                 method: str = "POST", headers: dict | None = None,
                 concurrency: int = 10, timeout: float = 10.0, retries: int = 2,
                 keep: list[str] | None = None) -> DataFrame:
    """One response row per request row, keeping the ``keep`` columns.

    Concurrency is bounded per task; overall parallelism is the number of
    partitions, so repartition the requests to size the load on the service.
    """
    keep = list(keep or [])
    schema_fields = [f for f in requests.schema.fields if f.name in keep]
    keep_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema_fields)
    out_schema = f"{keep_ddl}, {RESPONSE_SCHEMA}" if keep_ddl else RESPONSE_SCHEMA
    hdrs = dict(headers or {})

    def run(batches):
        transport = transport_factory()
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                urls = pdf[url_col].tolist()
                bodies = pdf[body_col].tolist() if body_col else [None] * len(urls)
                results = list(pool.map(
                    lambda ub: call_with_retries(transport, method, ub[0], hdrs, ub[1],
                                                 timeout, retries), zip(urls, bodies)))
                out = pdf[keep].copy() if keep else pd.DataFrame(index=range(len(urls)))
                out = out.reset_index(drop=True)
                out["status"] = pd.array([r[0] for r in results], dtype="Int32")
                out["body"] = [r[1] for r in results]
                out["error"] = [r[2] for r in results]
                out["attempts"] = pd.array([r[3] for r in results], dtype="Int32")
                yield out

    cols = list(dict.fromkeys(keep + [url_col] + ([body_col] if body_col else [])))
    return requests.select(*cols).mapInPandas(run, out_schema)


ship_by_value(__name__)
