"""Per-key enrichment from a remote service, fetched on executors in parallel batches.

The fetch function is injected: it takes an id and returns ``(status, body)``. A 404 drops the
row, a 502 is retried at once and a 500 after a pause, up to a bounded number of attempts; any
other failure is kept as an error text instead of failing the job. Ids that wait after a 500 share
their pauses: the others of a batch are fetched meanwhile. The default fetcher issues
HTTPS GETs with certificate checks on.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ENRICHED = T.StructType([T.StructField("id", T.StringType()), T.StructField("document", T.StringType()),
                         T.StructField("status", T.IntegerType()), T.StructField("error", T.StringType())])


def url_fetcher(base_url: str, timeout: float = 10.0) -> Callable[[str], tuple[int, str | None]]:
    """A fetcher for ``<base_url>/<id>`` using the standard library (TLS verified)."""
    def fetch(entity_id: str) -> tuple[int, str | None]:
        import urllib.error
        import urllib.parse
        import urllib.request
        url = base_url.rstrip("/") + "/" + urllib.parse.quote(entity_id)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as exc:
            return exc.code, None
    return fetch


def _ask(fetch: Callable[[str], tuple[int, str | None]], entity_id: str, attempts: int, error: str | None):
    """Ask until an answer comes, a pause is due or no attempts are left: ``(answered, status, body, error, attempts left)``."""
    status = None
    while attempts:
        attempts -= 1
        try:
            status, body = fetch(entity_id)
        except Exception as exc:
            status, error = None, f"{type(exc).__name__}: {exc}"
            continue
        if status == 500:
            break
        if status != 502:
            return True, status, body, None if status == 200 else f"status {status}", attempts
    return False, status, None, error, attempts


def fetch_all(fetch: Callable[[str], tuple[int, str | None]], entity_ids: Sequence[str], max_attempts: int = 5,
              pause_on_500: float = 0.1) -> list[tuple[int | None, str | None, str | None]]:
    """``(status, body, error)`` for each id. Those that got a 500 are asked again together, after one pause for all."""
    found: list = [None] * len(entity_ids)
    waiting = [(i, max_attempts, None) for i in range(len(entity_ids))]
    while waiting:
        again = []
        for i, attempts, error in waiting:
            answered, status, body, error, left = _ask(fetch, entity_ids[i], attempts, error)
            if answered:
                found[i] = status, body, error
            elif left:
                again.append((i, left, error))
            else:
                found[i] = status, None, error or f"gave up after {max_attempts} attempts (last status {status})"
        waiting = again
        if waiting:
            time.sleep(pause_on_500)
    return found


def enrich(ids: DataFrame, id_col: str, fetch_factory: Callable[[], Callable], partitions: int,
           max_attempts: int = 5) -> DataFrame:
    """``(id, document, status, error)`` per distinct id; ids the service does not know are dropped.

    The ids are spread over ``partitions`` tasks, which bounds the number of concurrent clients.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = fetch_factory()
        for pdf in batches:
            rows = []
            for entity_id, (status, body, error) in zip(pdf[id_col], fetch_all(fetch, pdf[id_col].tolist(), max_attempts)):
                if status == 404:
                    continue
                rows.append((entity_id, body, status, error))
            yield pd.DataFrame(rows, columns=["id", "document", "status", "error"])

    distinct = ids.select(id_col).where(ids[id_col].isNotNull()).distinct().repartition(partitions)
    return distinct.mapInPandas(run, ENRICHED)
