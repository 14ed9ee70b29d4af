"""Fetching a table of URLs from the weather service, one response row per URL.

Each Spark task fetches the URLs of its partition with a small thread pool, so the
number of partitions times ``max_concurrency`` caps the requests in flight. A
failed request affects only its own row: the status is NULL on a transport error
(timeouts included) and the error text is kept. Because a lazy plan would fetch
again on every action or task retry, callers should write the responses out once
(``fetch_to_table``) and derive everything from the written table.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

DEFAULT_HEADERS = {"User-Agent": "gustline weather poller", "Accept": "application/geo+json"}

# (url, headers, timeout seconds) -> (status, body); raises on transport failure.
Transport = Callable[[str, dict, float], tuple[int, str]]


def urllib_transport(url: str, headers: dict, timeout: float) -> tuple[int, str]:
    """GET with the standard library; HTTP error statuses are returned, transport errors raised."""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]


def _fetch_one(transport: Transport, url, headers: dict, timeout: float):
    fetched = dt.datetime.now(dt.timezone.utc)
    if url is None:
        return None, None, "no url", fetched
    try:
        status, body = transport(url, headers, timeout)
        error = None if 200 <= status < 300 else f"HTTP {status}"
        return int(status), body, error, fetched
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}", fetched


def fetch_urls(
    urls: DataFrame,
    url_col: str = "url",
    timeout: float = 10.0,
    headers: dict | None = None,
    transport: Transport | None = None,
    max_concurrency: int = 20,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``status``, ``body``, ``error`` and ``fetched_at`` to every row of ``urls``."""
    # Ship this module's functions with the task, so executors need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    send = transport or urllib_transport
    hdrs = dict(DEFAULT_HEADERS if headers is None else headers)
    out_schema = T.StructType(urls.schema.fields + RESPONSE_FIELDS)
    source = urls.repartition(partitions) if partitions else urls

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=max_concurrency) as pool:
            for batch in batches:
                results = list(pool.map(lambda u: _fetch_one(send, u, hdrs, timeout), batch[url_col].tolist()))
                out = batch.copy()
                out["status"] = pd.array([r[0] for r in results], dtype="Int32")
                out["body"] = [r[1] for r in results]
                out["error"] = [r[2] for r in results]
                out["fetched_at"] = pd.to_datetime([r[3] for r in results], utc=True)
                yield out

    return source.mapInPandas(fetch_partition, out_schema)


def fetch_to_table(urls: DataFrame, folder: str, **options) -> DataFrame:
    """Fetch once, write the responses to ``folder`` and return them read back."""
    fetch_urls(urls, **options).write.mode("errorifexists").parquet(folder)
    return urls.sparkSession.read.parquet(folder)
