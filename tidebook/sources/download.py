"""Executor-side HTTP fetching."""

import sys
from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HttpResponse = tuple[int | None, str | None]
Transport = Callable[[str, float], HttpResponse]

# Maximum number of response bodies buffered in memory before yielding a batch to Spark.
_ANSWERS_PER_BATCH = 64


def http_get(url: str, timeout: float) -> HttpResponse:
    """GET a URL and return its status and body, or ``(None, None)`` if there is no response."""
    try:
        with urlopen(url, timeout=timeout) as response:
            charset = response.headers.get_content_charset("utf-8")
            return response.status or 200, response.read().decode(
                charset, errors="replace"
            )
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, LookupError):
        return None, None


def fetch_urls(
    batches: Iterator[pa.RecordBatch], transport: Transport, timeout: float
) -> Iterator[pa.RecordBatch]:
    """Fetch each row's ``url`` once and append ``http_status`` and ``body`` columns."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _ANSWERS_PER_BATCH):
            chunk = batch.slice(offset, _ANSWERS_PER_BATCH)
            statuses, bodies = zip(
                *(transport(url, timeout) for url in chunk["url"].to_pylist())
            )
            chunk = chunk.append_column("http_status", pa.array(statuses, pa.int32()))
            yield chunk.append_column("body", pa.array(bodies, pa.string()))
