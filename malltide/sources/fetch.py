"""Fetching JSON documents from rate-limited web services, landed before use.

Keys are spread over a fixed number of tasks; each task calls the injected
``fetch`` function for its keys one after another, respecting a minimum
interval between calls, and retries throttled answers (HTTP 429) up to a
limit. Every attempt is returned as a row (key, attempt, status, body, time),
to be written to the landed-responses table and used from there, so task
retries never decide anything twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Fetch = Callable[[str], tuple[int | None, str | None]]

LANDED_SCHEMA = ("request_key string, attempt int, http_status int, body string, "
                 "requested_at timestamp_ntz")


@dataclass(frozen=True)
class FetchSettings:
    tasks: int = 4
    min_interval_s: float = 0.0
    max_attempts: int = 5
    backoff_s: Callable[[int], float] = lambda attempt: 0.0


def keyed_fetch(keys: DataFrame, key: str, fetch: Fetch,
                settings: FetchSettings = FetchSettings()) -> DataFrame:
    """One row per attempt of fetching each distinct key with ``fetch``.

    A key whose fetch raises is recorded with a null status and the error as
    body; it never stops the other keys.
    """

    from malltide.session import ship_package

    ship_package(keys.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_call = 0.0
        for pdf in batches:
            rows = []
            for k in pdf[key]:
                for attempt in range(1, settings.max_attempts + 1):
                    wait = settings.min_interval_s - (time.monotonic() - last_call)
                    if wait > 0:
                        time.sleep(wait)
                    last_call = time.monotonic()
                    at = datetime.now()
                    try:
                        status, body = fetch(k)
                    except Exception as exc:
                        status, body = None, f"error: {exc}"
                    rows.append((k, attempt, status, body, at))
                    if status != 429:
                        break
                    time.sleep(settings.backoff_s(attempt))
            yield pd.DataFrame(rows, columns=["request_key", "attempt", "http_status", "body",
                                              "requested_at"])

    distinct = keys.select(F.col(key).cast("string").alias(key)).where(F.col(key).isNotNull()).distinct()
    return distinct.repartition(settings.tasks, key).mapInPandas(run, LANDED_SCHEMA)


PAGES_SCHEMA = ("request_key string, page_offset int, http_status int, body string, "
                "complete boolean, requested_at timestamp_ntz")

FetchPage = Callable[[str, int], tuple[int | None, str | None]]


def paged_fetch(keys: DataFrame, key: str, fetch_page: FetchPage, page_size: int,
                has_more: Callable[[str], tuple[bool, int]],
                settings: FetchSettings = FetchSettings()) -> DataFrame:
    """One row per fetched page of each distinct key, following offset paging.

    ``fetch_page(key, offset)`` returns (status, body); ``has_more(body)``
    returns (more pages?, items on this page). Paging stops when a page says
    there is no more, is empty, fails or raises; pages fetched before a
    failure are kept. The last row of a key carries ``complete``: true when
    paging ended on a page that said there was no more (or was empty).
    """
    from malltide.session import ship_package

    ship_package(keys.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for k in pdf[key]:
                offset = 0
                while True:
                    at = datetime.now()
                    try:
                        status, body = fetch_page(k, offset)
                    except Exception as exc:
                        rows.append((k, offset, None, f"error: {exc}", False, at))
                        break
                    more, n = has_more(body) if status == 200 else (False, 0)
                    done = status == 200 and (not more or n == 0)
                    rows.append((k, offset, status, body, done, at))
                    if status != 200 or done:
                        break
                    offset += page_size
                    if settings.min_interval_s:
                        time.sleep(settings.min_interval_s)
            yield pd.DataFrame(rows, columns=["request_key", "page_offset", "http_status", "body",
                                              "complete", "requested_at"])

    distinct = keys.select(F.col(key).cast("string").alias(key)).where(F.col(key).isNotNull()).distinct()
    return distinct.repartition(settings.tasks, key).mapInPandas(run, PAGES_SCHEMA)
