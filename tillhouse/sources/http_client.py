"""HTTP client for fetching pages. This is the only code in the shop's jobs that runs in Python on the executors."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib import request
from urllib.error import HTTPError

import pyarrow as pa

RESPONSE_SCHEMA = pa.schema(
    [("http_status", pa.int32()), ("body", pa.string()), ("error", pa.string())]
)
# Yield responses to Spark after this many requests to bound memory usage per task.
PAGES_PER_BATCH = 64


class FetchResult(NamedTuple):
    """A response body or an error message. The status is None if no response was received."""

    http_status: int | None
    body: str | None
    error: str | None


def get(url: str, timeout: float) -> FetchResult:
    """Fetch a URL without retries. Failures are returned in the result rather than raised."""
    try:
        with request.urlopen(url, timeout=timeout) as response:
            return FetchResult(
                response.status or HTTPStatus.OK.value, response.read().decode(), None
            )
    except HTTPError as error:
        return FetchResult(error.code, None, str(error))
    except (OSError, HTTPException, ValueError) as error:
        return FetchResult(None, None, f"{type(error).__name__}: {error}")


def get_all(
    batches: Iterator[pa.RecordBatch], timeout: float, connections: int
) -> Iterator[pa.RecordBatch]:
    """Fetch each row's ``url`` and append the response columns, with up to ``connections`` concurrent requests."""
    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, PAGES_PER_BATCH):
                pages = batch.slice(offset, PAGES_PER_BATCH)
                responses = pool.map(
                    partial(get, timeout=timeout), pages["url"].to_pylist()
                )
                for field, values in zip(
                    RESPONSE_SCHEMA, zip(*responses, strict=True), strict=True
                ):
                    pages = pages.append_column(field, pa.array(values, field.type))
                yield pages
